"""A versioned Parquet table with atomic overwrite, append and upsert."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.operators.lookup import Lookup
from ordermill.sources import filesystem
from ordermill.sources.workspace import checkpoint_eagerly

_BUCKETS, _PAGE_ROWS = 2**20, 256
# Parquet prunes pages for a few equality predicates and row groups for an IN list. Longer lists prune almost nothing.
_FEW_BUCKETS, _LISTED_BUCKETS = 100, 10_000
# Recent segments are compacted once their total size reaches this multiple of the largest among them.
_COMPACTION_FACTOR = 4


class _Segment(NamedTuple):
    """A directory of rows written by versions ``first`` to ``last``. It is a full snapshot if ``first`` is 0."""

    last: int
    first: int
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.attempt}"


class VersionedTable:
    """A table with numbered versions that supports one writer at a time.

    Each write goes to a new directory and becomes visible only once it has a marker in ``_commits``. Writing an already
    committed version is a no-op, so a job can replay its last step after a crash. An upsert writes only the changed
    rows, as a new segment that is merged on read. Segments of similar size are compacted, so the segment count and
    write amplification grow logarithmically with table size. Nothing is ever deleted: :meth:`superseded` lists the
    directories that a retention job may remove.

    Files are sorted by a hash bucket of ``keys``, or by the ``sorted_by`` column if there are no keys, which enables
    data skipping for key lookups or range scans on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._sorted_by = "_bucket" if keys else sorted_by
        markers = (
            entry.name.split("-")
            for entry in filesystem.list_status(
                spark, filesystem.join(path, "_commits")
            )
        )
        self._layers = [
            _Segment(int(parts[0]), int(parts[1]), parts[2])
            for parts in markers
            if parts[0].isdigit()
        ]
        self._replaced: dict[int, DataFrame | None] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return self._layers[-1].last if self._layers else -1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        segments = self._live(version)
        return self._uppermost(self._scan(segments), segments)

    def rows_of(self, keys: Lookup, version: int | None = None) -> DataFrame:
        """Look up and checkpoint the rows for the given keys. Fewer keys mean less of the table is scanned."""
        segments = self._live(version)
        candidates_df, _ = keys.sift(
            self._scan(segments).where(self._in_buckets_of(keys))
        )
        return self._uppermost(
            checkpoint_eagerly(keys.select().attach(candidates_df, "left_semi")),
            segments,
        )

    def difference(self, version: int) -> DataFrame:
        """Return the changelog of an upsert: written rows with ``sign`` 1 and replaced rows with ``sign`` -1."""
        added = self._scan(
            sorted(segment for segment in self._layers if segment.last == version)[-1:]
        )
        replaced = self._replaced.get(version)
        if replaced is None:
            replaced = self.rows_of(
                Lookup.of(added.select(*self.keys).distinct(), *self.keys), version - 1
            )
        changes = (
            df.select(*self.schema.names, F.lit(sign).alias("sign"))
            for df, sign in ((added, 1), (replaced, -1))
        )
        return reduce(DataFrame.union, changes)

    def replace(self, df: DataFrame, version: int, sort: bool = True) -> None:
        """Overwrite the table with ``df``. Without ``sort``, rows are written as is and lookups need a full scan."""
        if version > self.version:
            self._commit(df, 0, version, placed=not sort, sort=sort)

    def upsert(
        self,
        df: DataFrame,
        version: int,
        replaced: DataFrame | None = None,
        placed: bool = False,
    ) -> None:
        """Write ``df``, replacing all stored rows with the same keys. If the table has no keys, this appends.

        Pass the ``replaced`` rows, if already available, so that :meth:`difference` does not have to look them up.
        Set ``placed`` if ``df`` has just been partitioned by key, to avoid another shuffle.
        """
        if version <= self.version:
            return
        self._commit(df, self.version + 1, version, placed)
        self._replaced = {version: replaced}
        segments = self._live(version)
        sizes = [
            filesystem.total_size(self.spark, self._folder(segment))
            for segment in segments
        ]
        for i, segment in enumerate(segments):
            if sum(sizes[i:]) >= _COMPACTION_FACTOR * max(sizes[i:]):
                self._commit(
                    self._uppermost(self._scan(segments[i:]), segments[i:]),
                    segment.first,
                    version,
                )
                break

    def superseded(self) -> list[str]:
        """List the directories that are no longer needed to read or replay the latest version."""
        required = self._live(self.version - 1)
        return [
            self._folder(seg)
            for seg in self._layers
            if seg.last < self.version and seg not in required
        ]

    def _live(self, version: int | None) -> list[_Segment]:
        """Return the minimal list of segments that make up ``version``, oldest first."""
        segments = []
        target_version = self.version if version is None else version
        for segment in sorted(
            self._layers, key=lambda segment: (-segment.last, segment.first)
        ):
            if segment.last <= target_version:
                segments = [segment, *segments]
                target_version = segment.first - 1
        return segments

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        """Read all rows of the segments, including ``_bucket`` and ``_layer`` (the segment's last version)."""
        file_schema = schemas.schema(self.schema, _bucket=schemas.LONG)
        scans = {
            seg.last: self.spark.read.schema(file_schema).parquet(self._folder(seg))
            for seg in segments
        }
        scans = scans or {
            0: self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in file_schema)
            )
        }
        return reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(version)) for version, df in scans.items()),
        )

    def _uppermost(self, df: DataFrame, segments: list[_Segment]) -> DataFrame:
        """Keep each key's rows from the latest segment containing it. Rows that cannot be stale are not shuffled."""
        if self.keys and len(segments) > 1:
            row_version = F.col("_layer")
            latest = (
                df.where(row_version > segments[0].last)
                .groupBy(*self.keys)
                .agg(F.max(row_version).alias("_top"))
            )
            latest = Lookup.of(latest, *self.keys)
            candidates_df, unmatched_df = latest.sift(
                df.where(row_version < segments[-1].last)
            )
            current_df = (
                latest.attach(candidates_df)
                .where(row_version == F.coalesce("_top", row_version))
                .drop("_top")
            )
            df = (
                df.where(row_version == segments[-1].last)
                .unionByName(unmatched_df)
                .unionByName(current_df)
            )
        return df.select(*self.schema.names)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(_BUCKETS))

    def _in_buckets_of(self, keys: Lookup) -> str:
        """Build a bucket-pruning SQL predicate that matches at least the rows for the given keys."""
        if keys.measured["num_rows"] > _LISTED_BUCKETS:
            return "true"
        buckets = sorted(
            {f"{bucket}L" for bucket, in keys.table.select(self._bucket()).collect()}
        )
        if len(buckets) > _FEW_BUCKETS:
            return f"_bucket IN ({', '.join(buckets)})"
        return " OR ".join(f"_bucket = {bucket}" for bucket in buckets) or "false"

    def _folder(self, segment: _Segment) -> str:
        return filesystem.join(self.path, segment.name)

    def _commit(
        self,
        df: DataFrame,
        first: int,
        last: int,
        placed: bool = False,
        sort: bool = True,
    ) -> None:
        segment = _Segment(last, first, uuid.uuid4().hex)
        df = df.to(self.schema)
        if self.keys:
            df = df.withColumn("_bucket", self._bucket())
            df = df if placed else df.hint("rebalance", "_bucket")
        writer = df.write
        if sort and self._sorted_by:
            writer = df.sortWithinPartitions(self._sorted_by).write.option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        writer.parquet(self._folder(segment))
        filesystem.touch(
            self.spark, filesystem.join(self.path, "_commits", segment.name)
        )
        self._layers.append(segment)
