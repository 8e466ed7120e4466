"""Rule-based quality filtering: two fixed thresholds plus robust outlier detection per language and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import IDENTITY_COLUMNS, select_with_identity
from ordermill.llm.robust import RobustEstimator, chi_square_quantile
from ordermill.operators.lookup import Lookup
from ordermill.operators.ranking import top_n_per_group
from ordermill.sources.workspace import checkpoint_eagerly

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
NGRAM_SIZE = 3
_WORD, _SYMBOL = r"[^\x20\x09-\x0D]+", r"[#*$%&|<>]"

# Maps each feature expression to the spread allowed for normal prose, even when a source has zero variance. The log
# and square root are variance-stabilising transforms: they make a feature's spread roughly independent of its mean.
_TOLERANCES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.18,
}
# Features are quantised to this many steps per tolerance. This makes their sums exact, and thus order-independent,
# and bounds the number of distinct values in the median computation.
_GRID_RESOLUTION = 16


def compute_text_counts(texts_df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with :data:`COUNT_COLUMNS`, in ``O(n log n)`` time and without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once.
    """
    words = F.col("words")
    lines = F.col("lines")
    starts = F.col("starts")
    tokenized_df = texts_df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    covered_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(NGRAM_SIZE)),
    )
    counts = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count("text", F.lit(_SYMBOL)),
        F.size(lines) - F.size(F.array_distinct(lines)),
        F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x),
        F.regexp_count("text", F.lit(r"\p{Lu}")),
    )
    passthrough_cols = [name for name in texts_df.columns if name != "text"]
    return _with_repeated_ngrams(tokenized_df).select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in zip(COUNT_COLUMNS, counts)),
    )


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    quantile: float = 0.999,
    support: float = 0.75,
    min_peers: int = 30,
) -> DataFrame:
    """Return each document's identity columns, :data:`COUNT_COLUMNS`, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated n-grams. The rest are fitted per ``lang`` and ``source`` by minimum covariance determinant,
    which tolerates an outlier fraction of up to ``1 - support``. Texts are deduplicated first so that copies cannot
    skew the fit. A document is kept if its Mahalanobis ``distance`` is within the ``quantile`` expected for normal data.

    A group with fewer than ``min_peers`` texts falls back to the fit for its language or, if that is also too small,
    for the whole corpus. A null language or source forms its own group. Null and empty texts have zero counts and
    fail the base rules; failed documents have a null distance. Duplicate rows and rows with null ids are preserved.
    Other columns are ignored. Empty input gives an empty result.
    """
    base_failed = (F.col("n_words") < max(min_words, 1)) | F.expr(
        f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    group_keys = {
        "group": _peer_group_key("lang", "source"),
        "language": _peer_group_key("lang"),
        "corpus": _peer_group_key(),
    }
    texts_df = select_with_identity(
        docs, *(key.alias(name) for name, key in group_keys.items())
    )
    counts_df = checkpoint_eagerly(compute_text_counts(texts_df)).withColumn(
        "base_failed", base_failed
    )
    features = {
        f"x{axis}": F.when(
            ~F.col("base_failed"),
            F.rint(F.expr(statistic) / tolerance * _GRID_RESOLUTION) / _GRID_RESOLUTION,
        )
        for axis, (statistic, tolerance) in enumerate(_TOLERANCES.items())
    }

    deduped_df = counts_df.where("NOT base_failed").drop("doc_id").distinct()
    deduped_df = checkpoint_eagerly(
        deduped_df.withColumns(features).select(*group_keys, *features)
    )
    group_levels = F.posexplode(F.array(*group_keys)).alias("width", "group")
    estimator = RobustEstimator(len(features), support)
    fits = estimator.fit(deduped_df.select(group_levels, *features).drop("width"))

    candidate_fits_df = fits.attach(
        deduped_df.select(*group_keys)
        .distinct()
        .select(F.col("group").alias("own"), group_levels),
        "inner",
    )
    candidate_fits_df = candidate_fits_df.where(
        (F.col("size") >= min_peers) | (F.col("width") == len(group_keys) - 1)
    )
    selected_fits_df = top_n_per_group(candidate_fits_df, ["own"], ["width"], 1).drop(
        "group", "size", "width", "position"
    )
    joined_df = Lookup.of(
        selected_fits_df.withColumnRenamed("own", "group"), "group"
    ).attach(counts_df.withColumns(features))
    return estimator.with_distance(joined_df).select(
        *IDENTITY_COLUMNS,
        *COUNT_COLUMNS,
        "base_failed",
        F.sqrt("distance2").alias("distance"),
        F.coalesce(
            F.col("distance2") <= chi_square_quantile(quantile, len(features)),
            F.lit(False),
        ).alias("kept"),
    )


def _peer_group_key(*columns: str) -> Column:
    """Hash the given columns into a null-safe grouping key."""
    return F.xxhash64(
        F.to_json(F.array(F.lit(""), *(F.col(name).cast("string") for name in columns)))
    )


def _with_repeated_ngrams(tokenized_df: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted start positions of the n-grams in ``words`` that occur more than once.

    Sorting integers is much faster than sorting strings, so each n-gram is first packed into a long, with its hash in
    the high bits and its position in the low bits. Only n-grams with matching hashes are then compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get("words", start + offset) for offset in range(NGRAM_SIZE)]

    def unpack_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicates(sorted_col: str, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_col, i - 1))) | (
                key(item) == key(F.get(sorted_col, i + 1))
            )

        return F.filter(sorted_col, is_duplicate)

    positions = F.when(
        F.size("words") >= NGRAM_SIZE,
        F.sequence(F.lit(0), F.size("words") - NGRAM_SIZE),
    ).otherwise(F.array())
    codes = F.transform(
        positions, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    return (
        tokenized_df.withColumn("codes", F.sort_array(codes))
        .withColumn(
            "suspects",
            F.sort_array(
                F.transform(
                    find_duplicates("codes", lambda code: F.shiftright(code, 32)),
                    unpack_ngram,
                )
            ),
        )
        .withColumn(
            "starts",
            F.sort_array(
                find_duplicates("suspects", lambda candidate: candidate["text"])[
                    "start"
                ]
            ),
        )
    )
