"""Top-N selection and deduplication per group.

Spark also applies a row-number limit on the map side, so each task shuffles at most ``limit`` rows per group and a
hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order_by``, numbered from 1 in the column ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= limit)


def dedupe_latest(
    df: DataFrame, keys: Sequence[Column | str], precedence: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` per key. Null keys form one group, and null values rank lowest."""
    return top_n_per_group(
        df, keys, [F.desc(column) for column in precedence], 1, rank="_place"
    ).drop("_place")
