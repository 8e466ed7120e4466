"""Join a large, possibly skewed fact table to a lookup table of unknown size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from ordermill.functions.cells import as_column
from ordermill.operators.key_filter import split_by_keys
from ordermill.session import get_shuffle_partitions
from ordermill.sources.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.ordermill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_HASHABLE_TYPES = (*_FIXED_WIDTH_TYPES, StringType, BinaryType)
_ROW_OVERHEAD_BYTES = 32
_SKEW_SAMPLE_FRACTION = 0.05
# A key is salted once it would fill more than a sixteenth of an average shuffle partition.
_SALTS_PER_PARTITION = 16


class HotKeys:
    """Skewed join keys that are too frequent for one task, detected lazily in one scan when a join first needs them.

    A hot key fills at least a fixed fraction of a shuffle partition, so there are only a few per partition at any
    table size. Frequencies are estimated from a sample, which affects a join's balance but never its result. ``rows``
    can therefore be any cheap DataFrame with roughly the fact table's key distribution. One instance can serve several
    joins, one per key list in ``join_keys``.
    """

    def __init__(self, rows: DataFrame, *join_keys: Sequence[str]):
        self._rows = rows
        self._joins = [tuple(keys) for keys in join_keys]

    def salts(self, keys: Sequence[str]) -> DataFrame:
        """Return the hot values of ``keys``, each with its required number of salt buckets in ``_salts``."""
        counts, num_sampled = self._counts
        num_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
        counts = counts.where(F.col("_join") == self._joins.index(tuple(keys)))
        return counts.select(
            *keys, F.ceil(F.col("count") * num_buckets / num_sampled).alias("_salts")
        ).where("_salts > 1")

    @cached_property
    def _counts(self) -> tuple[DataFrame, float]:
        key_cols = list(dict.fromkeys(name for keys in self._joins for name in keys))
        key_structs = (
            F.struct(
                *(
                    F.when(F.lit(name in keys), F.col(name)).alias(name)
                    for name in key_cols
                )
            )
            for keys in self._joins
        )
        sample_df = self._rows.select(*key_cols).sample(_SKEW_SAMPLE_FRACTION, seed=0)
        sample_df = sample_df.select(
            F.posexplode(F.array(*key_structs)).alias("_join", "_keys")
        ).select("_join", "_keys.*")
        counts, metrics = checkpoint_with_metrics(
            sample_df.groupBy("_join", *key_cols).count(), rows=F.sum("count")
        )
        return counts, (metrics["rows"] or 1) / len(self._joins)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size that can be joined to any number of fact tables.

    Within the broadcast limit it is broadcast, so the fact table is never shuffled. Above the limit both sides are
    shuffled, and the fact table's hot keys are salted to spread them across tasks.

    Join keys must have the same names on both sides and are compared null-safely.
    """

    table: DataFrame
    keys: Sequence[str]
    measured: Mapping[str, Any]
    hot: HotKeys | None = None

    @classmethod
    def of(cls, table: DataFrame, *keys: str, **extra_metrics: Column) -> "Lookup":
        """Eagerly checkpoint ``table``, computing its size and any extra numeric aggregates in the same pass."""
        size_metrics = {
            "num_rows": F.count("*"),
            "size_in_bytes": _size_in_bytes(table),
        }
        checkpointed_df, metrics = checkpoint_with_metrics(
            table, **size_metrics, **extra_metrics
        )
        return cls(checkpointed_df, keys, metrics)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.measured["size_in_bytes"] <= self._limit

    @property
    def _limit(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    def keyed_by(self, *keys: str) -> "Lookup":
        """Return a copy with different join keys."""
        return replace(self, keys=keys, hot=None)

    def expecting(self, hot: HotKeys) -> "Lookup":
        """Return a copy that uses the given hot keys for the fact table."""
        return replace(self, hot=hot)

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a copy with only the join keys and the given columns."""
        return replace(self, table=self.table.select(*self.keys, *columns))

    def where(self, condition: Column) -> "Lookup":
        """Return a copy filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def attach(
        self, fact_df: DataFrame, how: str = "left", hot: HotKeys | None = None
    ) -> DataFrame:
        """Join ``fact_df`` (left) to the lookup table; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        Above the broadcast limit, ``fact_df`` is evaluated an extra time to detect hot keys, unless they are provided.
        """
        if self.is_broadcast:
            return join_null_safe(fact_df, F.broadcast(self.table), self.keys, how)
        return _salted_join(
            fact_df,
            self.table,
            self.keys,
            how,
            hot or self.hot or HotKeys(fact_df, self.keys),
        )

    def sift(self, fact_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``fact_df`` into possible matches to pass to :meth:`attach` and definite non-matches.

        When few rows match, this keeps most of them out of the shuffle. A broadcast join has no shuffle, so in that
        case every row is returned as a possible match.
        """
        if self.is_broadcast:
            return fact_df, fact_df.limit(0)
        return split_by_keys(
            fact_df,
            self.table.select(*self.keys),
            self.measured["num_rows"],
            self._limit,
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salted_join(
    fact_df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    salt_counts = F.broadcast(hot_keys.salts(keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Hashing row values spreads a hot key that comes from a single file, and hashing the partition ID spreads duplicate
    # rows. The salt is deterministic across task retries.
    hashable_cols = (
        field.name
        for field in fact_df.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    )
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *map(as_column, hashable_cols)), num_salts
    )
    salted_df = join_null_safe(fact_df, salt_counts, keys).withColumn(
        "_salt", F.when(num_salts > 1, salt).otherwise(0)
    )
    replicated_df = join_null_safe(table, salt_counts, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = join_null_safe(
        salted_df.drop("_salts"),
        replicated_df.drop("_salts").hint("merge"),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def _size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's uncompressed size in bytes."""
    variable_width_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    fixed_bytes = F.count("*") * (_ROW_OVERHEAD_BYTES + 8 * len(table.columns))
    variable_bytes = (
        F.zeroifnull(F.sum(F.octet_length(as_column(name).cast("string"))))
        for name in variable_width_cols
    )
    return reduce(add, variable_bytes, fixed_bytes)
