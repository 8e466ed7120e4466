"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.operators.running import sum_before, with_running_aggregates
from ordermill.session import get_shuffle_partitions
from ordermill.sources.workspace import checkpoint_eagerly

_DIGEST_COLUMNS = ("_digest_high", "_digest_low")
_COPIES_PER_ROW = 10_000
# Oversampling margin, in standard deviations of the number of rows below the hash threshold.
_MARGIN = 8


def stratified_sample(
    df: DataFrame,
    stratum: str,
    size_fn: Callable[[Column], Column],
    copies: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size_fn(num_rows)`` rows per stratum without replacement, and add the stratum's ``num_rows``.

    Every row, including each copy of a duplicate, gets a hash-based sort key, and the lowest keys are selected. The
    sample therefore depends only on the row values and the seed. ``copies`` names an optional frequency weight column.
    Sampling runs on row digests, and a second scan fetches the selected rows.
    """
    value_columns = [name for name in df.columns if name != copies]
    # Hashing skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*value_columns, *(F.isnull(name) for name in value_columns)]
    df = df.withColumns(
        {name: F.xxhash64(F.lit(name), *hash_inputs) for name in _DIGEST_COLUMNS}
    )
    distinct_df = checkpoint_eagerly(
        df.groupBy(stratum, *_DIGEST_COLUMNS).agg(
            F.sum(copies or F.lit(1)).alias("_copies")
        )
    )
    strata = distinct_df.groupBy(stratum).agg(F.sum("_copies").alias("num_rows"))
    strata = Lookup.of(strata.withColumn("_size", size_fn(F.col("num_rows"))), stratum)

    sort_key = F.xxhash64(F.lit(seed), "_copy", *_DIGEST_COLUMNS)
    hashed_df = strata.attach(
        explode_copies(distinct_df).withColumn("_ticket", sort_key), "inner"
    )
    ranked_df = with_running_aggregates(
        _contenders(hashed_df, strata),
        [stratum],
        ["_ticket"],
        _ahead=sum_before(F.lit(1)),
    )
    selected = ranked_df.where(F.col("_ahead") < F.col("_size")).groupBy(
        *_DIGEST_COLUMNS, "num_rows"
    )
    selected = Lookup.of(selected.agg(F.count("*").alias("_copies")), *_DIGEST_COLUMNS)
    sampled_df = selected.attach(
        df.select(*value_columns, *_DIGEST_COLUMNS),
        "inner",
        HotKeys(hashed_df, _DIGEST_COLUMNS),
    ).distinct()
    return explode_copies(checkpoint_eagerly(sampled_df)).select(
        *value_columns, "num_rows"
    )


def explode_copies(distinct_df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, numbered in ``_copy``. Rows with many copies are split across tasks."""
    num_copies = F.col("_copies")
    first_copy = F.col("_first")
    low_count_df = distinct_df.where(num_copies <= _COPIES_PER_ROW).withColumn(
        "_first", F.lit(1)
    )
    high_count_df = distinct_df.where(num_copies > _COPIES_PER_ROW)
    high_count_df = high_count_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_ROW)))
    )
    high_count_df = high_count_df.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "_first", "_copies"
    )
    copy_numbers = F.sequence(
        first_copy, F.least(num_copies, first_copy + _COPIES_PER_ROW - 1)
    )
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn("_copy", F.explode(copy_numbers))
        .drop("_first", "_copies")
    )


def _contenders(hashed_df: DataFrame, strata: Lookup) -> DataFrame:
    """Prefilter to rows below the expected hash threshold plus a margin. Keep all rows if any stratum has too few."""
    sample_size = F.col("_size")
    candidates_df = checkpoint_eagerly(
        hashed_df.where(
            F.col("_ticket") / 2.0**64 + 0.5
            <= (sample_size + _MARGIN * F.sqrt(sample_size)) / F.col("num_rows")
        )
    )
    counts_df = strata.table.join(
        candidates_df.groupBy(*strata.keys).count(), list(strata.keys), "left"
    )
    return (
        candidates_df
        if counts_df.where(
            F.zeroifnull("count") < F.least(sample_size, "num_rows")
        ).isEmpty()
        else hashed_df
    )
