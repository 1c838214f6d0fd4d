"""Streaming file source for feeds, with trigger, checkpoint and state store configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hashmark.session import session_settings
from hashmark.sources.catalog import Namespace
from hashmark.sources.schemas import Feed
from hashmark.streaming.sinks import UpsertTable

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Inbox:
    """A streaming source for Parquet files arriving in ``<root>/<feed>``.

    With a trigger ``interval`` such as ``"1 minute"``, a query runs until stopped. Without one, it processes the
    available files and exits, which suits scheduled runs. ``state_partitions`` sets the number of aggregation state
    partitions; it is fixed at the query's first start and defaults to the session's shuffle partition count. Late rows
    are never dropped, so state is unbounded; the default ``state_store`` (RocksDB) keeps it on disk, off the heap.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    files_per_batch: int = 1_000
    state_partitions: int | None = None
    state_store: str = ROCKSDB_STATE_STORE_PROVIDER

    def path(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def read(self, feed: Feed) -> DataFrame:
        reader = self.spark.readStream.schema(feed.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.path(feed))

    def writer(
        self, df: DataFrame, namespace: Namespace, table_name: str
    ) -> DataStreamWriter:
        """Return a stream writer that checkpoints alongside its table so the query can resume after a restart."""
        writer = df.writeStream.queryName(f"{namespace.name}.{table_name}")
        writer = writer.option(
            "checkpointLocation", namespace.path(f"_checkpoints/{table_name}")
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def start_aggregation(
        self, agg_df: DataFrame, table: UpsertTable
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch's updated aggregates into ``table``."""
        writer = (
            self.writer(agg_df, table.namespace, table.name)
            .outputMode("update")
            .foreachBatch(table.upsert)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(
            self.spark,
            {
                "spark.sql.streaming.stateStore.providerClass": self.state_store,
                **shuffle_conf,
            },
        ):
            return writer.start()
