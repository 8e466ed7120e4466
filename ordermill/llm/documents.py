"""Shared helpers for corpus operators: document identity, filtering, and processing in small Arrow batches.

A corpus has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty throughout the package.
"""

import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from ordermill.functions.cells import as_column
from ordermill.operators.lookup import Lookup
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.sampling import explode_copies
from ordermill.sources.workspace import checkpoint_with_metrics

# Per-document results include both columns, so they join back to the right row even if ids are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

MEGABYTE = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MEGABYTE

BatchFunction = Callable[[pa.Array], Sequence[Sequence]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def identity_columns() -> list[Column]:
    """Return the expressions that compute a document's :data:`IDENTITY_COLUMNS`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_with_identity(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only :data:`IDENTITY_COLUMNS`, ``text`` and ``extra_cols``."""
    return docs.select(*identity_columns(), text_or_empty().alias("text"), *extra_cols)


def pack_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct, so that ``extra_cols`` can be added without column name collisions."""
    return docs.select(
        F.struct(*map(as_column, docs.columns)).alias("row"), *extra_cols
    )


def pack_with_tiebreaker(docs: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`pack_rows`, selecting ``columns`` and a ``mark`` tiebreaker for rows that share an id.

    ``mark`` is null for unique ids and does not depend on partitioning: identical rows are counted and then exploded
    into numbered copies. If all ids are unique, only the ids are shuffled.
    """
    duplicate_ids = Lookup.of(
        docs.groupBy("doc_id").count().where("count > 1"), "doc_id"
    ).select()
    packed = pack_rows(docs, "doc_id", F.lit(None).cast("long").alias("mark"))
    if duplicate_ids.measured["num_rows"]:
        row_counts = (
            duplicate_ids.attach(packed, "left_semi")
            .groupBy("row")
            .agg(F.count("*").alias("_copies"))
        )
        with_tiebreaker = explode_copies(row_counts).select(
            "row", "row.doc_id", F.xxhash64(F.to_json("row"), "_copy")
        )
        packed = duplicate_ids.attach(packed, "left_anti").union(with_tiebreaker)
    return packed.select(
        "row", "mark", *(F.col("row")[name].alias(name) for name in columns)
    )


def unpack_rows(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse :func:`pack_rows`, keeping ``extra_cols``, which replace any original columns with the same names."""
    original_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on :data:`IDENTITY_COLUMNS`."""
    rejected_keys = Lookup.of(
        rejected.select(*IDENTITY_COLUMNS).distinct(), *IDENTITY_COLUMNS
    )
    return unpack_rows(
        rejected_keys.attach(pack_rows(docs, *identity_columns()), "left_anti")
    )


def sample_by_hash(df: DataFrame, key: str, limit: int, out_of: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``key`` hashes. ``out_of`` is the approximate input row count.

    Rows with hashes far above the expected cutoff are filtered out before the shuffle, so the final task reads few
    more rows than it keeps.
    """
    key_hash = F.xxhash64(key)
    return (
        df.where((key_hash / 2.0**64 + 0.5) * out_of <= 2 * limit + 100)
        .orderBy(key_hash, key)
        .limit(limit)
    )


def sample_labelled_examples(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows, joined to their 0/1 ``label`` by id. ``df`` must have :data:`IDENTITY_COLUMNS`.

    Null ids and other label values are ignored. Duplicate texts become one example, labelled 1 if any label is 1.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .dropna()
        .where("label IN (0, 1)")
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_ids = sample_by_hash(
        deduped_labels,
        "doc_id",
        limit,
        out_of=valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0],
    )
    examples = top_n_per_group(
        df.join(F.broadcast(sampled_ids), "doc_id"),
        ["text_hash"],
        [F.desc("label"), "doc_id"],
        1,
    )
    examples, metrics = checkpoint_with_metrics(
        examples.drop("position"), rows=F.count("*")
    )
    # Sample again, because one id can map to any number of texts.
    sampled_hashes = sample_by_hash(
        examples.select("text_hash"), "text_hash", limit, out_of=metrics["rows"]
    )
    return examples.join(F.broadcast(sampled_hashes), "text_hash", "left_semi")


def map_column(
    df: DataFrame,
    column: str,
    make_batch_fn: Callable[[], BatchFunction],
    result_ddl: str,
    slice_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Replace ``column`` with the columns in ``result_ddl``, computed from it row for row by a Python function.

    Each task calls ``make_batch_fn`` once to get a function that maps an Arrow array to one sequence per result column.
    To bound worker memory, that function receives about ``slice_bytes`` at a time, or a single larger value. For the
    same reason, a small Arrow batch size is set on the session unless one is already configured. Invalid UTF-8 bytes in
    a string column are replaced with U+FFFD.
    """
    if df.schema[column].dataType == StringType():
        df = df.withColumn(column, F.make_valid_utf8(column))
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for chunk in _slice_batch(batch, column, slice_bytes):
                result = chunk.drop_columns([column])
                for field, values in zip(
                    arrow_schema, batch_fn(chunk[column]), strict=True
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result
        # Release this task's memory explicitly, because the Python worker is reused for later tasks.
        del batch_fn
        gc.collect()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_partition,
        StructType(
            [field for field in df.schema if field.name != column]
            + result_schema.fields
        ),
    )


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphanumeric tokens of all texts in order, and the index of each token's text."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    return (
        tokens.filter(is_non_empty),
        pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy(),
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_budget(costs: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` ranges that each cost at most ``budget``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(costs)]))


def _slice_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    values = batch[column]
    if values.type in (pa.string(), pa.large_string()):
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    else:
        sizes = np.full(len(values), values.nbytes // max(len(values), 1))
    return (batch[start:stop] for start, stop in split_by_budget(sizes, slice_bytes))
