"""Base class for streaming jobs, providing table storage, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermill.operators.lookup import Lookup
from ordermill.operators.medians import MedianFill
from ordermill.schemas import LONG, MONEY, STRING, schema
from ordermill.shop import Shop
from ordermill.sources import filesystem
from ordermill.sources.stored_table import VersionedTable
from ordermill.sources.workspace import checkpoint_eagerly

# Late messages must never be dropped, so there are no watermarks. State is unbounded and has to be kept on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """A streaming job over a shop's feeds that stores its tables and checkpoint in ``output_dir``.

    Batch ``n`` writes version ``n + 1`` of the job's tables; version 0 holds the initial state. Spark replays an
    interrupted batch with the same rows, and table writes are idempotent per version, so a job restarted on the same
    directory resumes without data loss or duplicates.
    """

    output_mode = "append"

    def __init__(self, shop: Shop, output_dir: str):
        self.shop = shop
        self.spark = shop.spark
        self.folder = output_dir
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Open the job's tables and, on the first run, initialize those that are seeded from an export."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of :meth:`stream` as the given version of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, with an optional trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("stream"))
            # Checkpoint so stateful operators run exactly once, even if the job rereads the batch or skips it.
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    checkpoint_eagerly(batch_df), batch_id + 1
                )
            )
        )
        with _temporary_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available messages, stop, and return the :meth:`result`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        """Return a path under the job's output directory."""
        return filesystem.join(self.folder, name)

    def table(
        self,
        name: str,
        table_schema: StructType,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
    ) -> VersionedTable:
        """Open a versioned table under the job's output directory."""
        return VersionedTable(
            self.spark, self.path(name), table_schema, keys, sorted_by
        )

    def fixed_table(
        self,
        name: str,
        table_schema: StructType,
        build_df: Callable[[], DataFrame],
        keys: Sequence[str] = (),
    ) -> VersionedTable:
        """Open a static table, populating it from ``build_df`` on the job's first run only."""
        table = self.table(name, table_schema, keys)
        if table.version < 0:
            table.replace(build_df(), version=0)
        return table

    def fixed_medians(self) -> MedianFill:
        """Return the order export's medians, snapshotted on the job's first run. Restarts do not reread the export."""
        table_schema = schema(product=STRING, median=MONEY, num_values=LONG)
        snapshot = self.fixed_table(
            "medians", table_schema, lambda: self.shop.medians.medians.table
        )
        return MedianFill.restored(snapshot.read(), "amount", by="product")

    def fixed_listings(self) -> Lookup:
        """Return catalog listings snapshotted on the first run, so a sale is retracted as often as it was counted."""
        table_schema = schema(product=STRING, category=STRING, listings=LONG)
        return Lookup.of(
            self.fixed_table(
                "listings", table_schema, lambda: self.shop.listings.table
            ).read(),
            "product",
        )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A stream copies them at start, so can outlive them."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
