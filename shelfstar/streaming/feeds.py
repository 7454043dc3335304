"""File-based streaming sources and helpers for running queries on them."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfstar.model import Table
from shelfstar.sources import ParquetStore
from shelfstar.sources.scratch import new_scratch_path, scratch_scope

REPLAY_BATCHES = 3

# State grows with the number of ids seen, so keep it on disk and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = RLock()


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source and the checkpoint of the query that consumes it.

    Attributes:
        folder: Input folder to monitor for new files.
        checkpoint: Shared folder for the query's offsets and state. Must be reused on restart.
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the query processes the
            available files and stops.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the feed as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, df: DataFrame, write_fn: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a query that calls ``write_fn`` with each batch of new or updated rows and its id.

        The last batch may be reprocessed after a restart, so ``write_fn`` must be idempotent.
        """
        spark = df.sparkSession

        def write_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                write_fn(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").foreachBatch(write_in_scope)
        with _apply_default_settings(spark, _STATE_STORE_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


def replay(
    spark: SparkSession,
    location: str,
    table: Table,
    start_query: Callable[[Feed], StreamingQuery],
) -> None:
    """Replay a stored table through a streaming query in several micro-batches, as in a backfill.

    Batches consist of whole files. A table with enough files in a single folder is streamed in
    place; otherwise its rows are first repartitioned into files in scratch space.
    """
    store = ParquetStore(spark, location)
    df = store.read(table)
    folder = store.path(table)
    num_files = len(df.inputFiles())
    has_multiple_folders = (
        len({posixpath.dirname(file) for file in df.inputFiles()}) > 1
    )
    parallelism = spark.sparkContext.defaultParallelism
    with scratch_scope(spark):
        if num_files < REPLAY_BATCHES or has_multiple_folders:
            folder = new_scratch_path(spark, "feed")
            df.repartition(REPLAY_BATCHES * parallelism).write.parquet(folder)
            num_files = len(
                spark.read.schema(table.schema).parquet(folder).inputFiles()
            )
        files_per_batch = math.ceil(num_files / REPLAY_BATCHES)
        # State partitions are never coalesced, and each one adds overhead to every batch.
        with _apply_default_settings(
            spark, {"spark.sql.shuffle.partitions": str(parallelism)}
        ):
            query = start_query(
                Feed(folder, new_scratch_path(spark, "checkpoint"), files_per_batch)
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys so that a query started in the block inherits them."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
