"""Find all pairs of strings within an edit distance of one or two, without a cross join.

Each string is split into a fixed number of segments. Two edits can affect at most two segments, leaving the parts
before, between and after them unchanged. A string is indexed by a hash of the unchanged parts for every choice of
edited segments, so its number of signatures is independent of its length, and only strings that agree on most of their
length are compared. There are no false negatives.
"""

import json
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.columns import evaluate_once
from ordermill.session import get_shuffle_partitions

NUM_SEGMENTS = 6
_SHORT_TEXT_LENGTH = 32


def fuzzy_join(
    probe_df: DataFrame,
    target_df: DataFrame,
    max_edits: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each probe ``text`` and target string (``other``) at most ``max_edits`` apart, with their ``distance``.

    Both DataFrames must have a ``text`` column. The ``within`` columns are blocking keys and must match exactly.
    """
    return _matches(
        probe_df, target_df, max_edits, range(-max_edits, max_edits + 1), within
    )


def fuzzy_self_join(
    df: DataFrame, max_edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` to itself like :func:`fuzzy_join`, but return each pair of distinct strings only once."""
    return _matches(df, df, max_edits, range(max_edits + 1), within, once=True)


def _matches(
    probe_df: DataFrame,
    target_df: DataFrame,
    max_edits: int,
    length_diffs: range,
    within: Sequence[str],
    once: bool = False,
) -> DataFrame:
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    index_df = _generate_signatures(
        target_df, _enumerate_edit_layouts(max_edits, range(1), shifted=False), within
    )
    # Force a sort-merge join: the planner assumes the signatures are no larger than their input and may broadcast them.
    candidates = _generate_signatures(
        probe_df, _enumerate_edit_layouts(max_edits, length_diffs, shifted=True), within
    ).join(
        index_df.withColumnRenamed("text", "other").hint("merge"),
        ["signature", *within],
    )
    if once:
        candidates = candidates.where(
            (F.length("text") > F.length("other")) | (F.col("text") > F.col("other"))
        )
    distances_df = _with_distance(
        candidates.select(*within, "text", "other").distinct(), max_edits
    )
    return evaluate_once(distances_df, "distance").where(F.col("distance") >= 0)


def _with_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Add ``distance`` (-1 above ``max_edits``). Levenshtein is quadratic, so common affixes are stripped first."""
    min_length = F.least(F.length("text"), F.length("other"))
    prefix_length = F.col("head")
    suffix_length = F.col("tail")
    affixes_df = pairs.withColumn(
        "head", _common_affix_length(F.left, min_length)
    ).withColumn("tail", _common_affix_length(F.right, min_length - prefix_length))
    text, other = (
        F.substring(
            name, prefix_length + 1, F.length(name) - prefix_length - suffix_length
        )
        for name in ("text", "other")
    )
    return affixes_df.select(
        *pairs.columns, F.levenshtein(text, other, max_edits).alias("distance")
    )


def _common_affix_length(
    get_affix: Callable[[str, Column], Column], max_length: Column
) -> Column:
    """Binary search for the common prefix or suffix length of ``text`` and ``other``.

    Returns 0 for short strings, where the search is not worth its cost.
    """

    def extend_match(matched_length: Column, exponent: Column) -> Column:
        candidate_length = F.least(
            matched_length + F.pow(2, exponent), max_length
        ).cast("int")
        return F.when(
            get_affix("text", candidate_length) == get_affix("other", candidate_length),
            candidate_length,
        ).otherwise(matched_length)

    exponents = F.sequence(F.floor(F.log2(max_length)), F.lit(0))
    return F.when(
        max_length > _SHORT_TEXT_LENGTH, F.aggregate(exponents, F.lit(0), extend_match)
    ).otherwise(0)


def _enumerate_edit_layouts(
    max_edits: int, length_diffs: range, shifted: bool
) -> list[dict[str, int]]:
    """List the ways a probe string can differ from an indexed string.

    ``first`` and ``last`` are the edited segments, ``growth`` is how much longer the probe is, and ``shift`` is how far
    the edit in the first segment has moved the substring between the two.
    """
    layouts = []
    for edited_segments in combinations(range(NUM_SEGMENTS), max_edits):
        first, last = edited_segments[0], edited_segments[-1]
        # Two edits in one segment are covered by pairing it with an adjacent segment, so the shift is at most one.
        shifts = (-1, 0, 1) if shifted and last - first > 1 else (0,)
        layouts += [
            {"first": first, "last": last, "growth": length_diff, "shift": shift}
            for length_diff in length_diffs
            for shift in shifts
            if len(shifts) == 1 or abs(length_diff - shift) <= 1
        ]
    return layouts


def _generate_signatures(
    df: DataFrame, layouts: list[dict[str, int]], within: Sequence[str]
) -> DataFrame:
    layout_array = F.from_json(
        F.lit(json.dumps(layouts)),
        "array<struct<first: int, last: int, growth: int, shift: int>>",
    )
    text = F.col("text")
    first = F.col("first")
    last = F.col("last")
    indexed_length = F.col("length") - F.col("growth")
    first_start, first_end, last_start, last_end = (
        F.floor(indexed_length.cast("long") * boundary / NUM_SEGMENTS).cast("int")
        for boundary in (first, first + 1, last, last + 1)
    )
    signature = F.xxhash64(
        indexed_length,
        first,
        last,
        F.left(text, first_start),
        F.substring(text, first_end + F.col("shift") + 1, last_start - first_end),
        F.right(text, indexed_length - last_end),
    )
    repartitioned_df = df.select(*within, "text").repartition(
        get_shuffle_partitions(df.sparkSession), *within, "text"
    )
    exploded_df = (
        repartitioned_df.distinct()
        .withColumn("length", F.length(text))
        .select("*", F.inline(layout_array))
    )
    return exploded_df.where(indexed_length >= 0).select(
        *within, "text", signature.alias("signature")
    )
