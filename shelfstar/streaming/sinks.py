"""Streaming sinks whose write cost depends only on the size of the micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.model import Table
from shelfstar.operators.inserts import find_new_rows
from shelfstar.operators.joins import prefilter_by_key_hash
from shelfstar.sources import ParquetStore, Store
from shelfstar.sources.folders import (
    get_folder_size,
    get_or_create_folder_label,
    resolve_hadoop_path,
)
from shelfstar.sources.store import DelegatingStore
from shelfstar.streaming.feeds import Feed

# After COMPACT_FROM_BATCHES batches, compact once the changes reach half the base table's size.
# At COMPACT_AT_BATCHES batches, compact regardless of size.
COMPACT_FROM_BATCHES = 8
COMPACT_AT_BATCHES = 200


class MicroBatchStore(DelegatingStore):
    """A store wrapper that avoids shuffling stored tables or rescanning their ids in each batch.

    Maximum ids are read once and cached, so the store must have no other writers while in use.
    """

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._highest_ids: dict[Table, int] = {}

    def read_matching(self, table: Table, rows: DataFrame) -> DataFrame:
        return prefilter_by_key_hash(self.read(table), rows, table.key)

    def highest_id(self, table: Table) -> int:
        if table not in self._highest_ids:
            self._highest_ids[table] = super().highest_id(table)
        return self._highest_ids[table]

    def append(self, table: Table, rows: DataFrame) -> None:
        prev_max = self._highest_ids.pop(table, None)
        super().append(table, rows)
        if prev_max is not None:
            self._highest_ids[table] = max(
                prev_max, rows.agg(F.max(table.serial)).first()[0] or 0
            )


class OverwriteSink:
    """A sink that repeatedly overwrites a table and cleans up old versions.

    It deletes only folders that it wrote itself, one overwrite after they become obsolete. Readers
    therefore have the interval between two overwrites to finish.
    """

    def __init__(self, store: ParquetStore, table: Table) -> None:
        self._store = store
        self._table = table
        self._in_use: list[str] = []
        self._obsolete: list[str] = []
        store.create_if_absent(table)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        version_path = self._store.replace(self._table, rows)
        for folder in self._obsolete:
            fs, path = resolve_hadoop_path(self._store.spark, folder)
            fs.delete(path, True)
        self._obsolete, self._in_use = self._in_use, [version_path]


class UpsertSink(OverwriteSink):
    """A sink that upserts into a table. Reads through the store are up to date after each batch.

    Each batch writes only its changed rows, exactly once. The sink periodically compacts these
    changes into the base table.

    Raises:
        ValueError: If the table was written by a stream with a different checkpoint, and therefore
            different batch ids and state.
    """

    def __init__(self, store: ParquetStore, table: Table, feed: Feed) -> None:
        stream_id = get_or_create_folder_label(
            store.spark, f"{feed.checkpoint}/identity"
        )
        if (
            get_or_create_folder_label(
                store.spark, f"{store.root}/{table.name}.writer", stream_id
            )
            != stream_id
        ):
            raise ValueError(
                f"{table.name} belongs to a stream with another checkpoint."
            )
        super().__init__(store, table)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, which must contain at most one row per key."""
        change_paths = self._store.changes(self._table)
        if batch_id in change_paths:
            # The batch is already written, but must still be evaluated to advance streaming state.
            rows.write.format("noop").mode("append").save()
            return
        change_paths[batch_id] = self._store.upsert(self._table, rows, batch_id)
        self._in_use.append(change_paths[batch_id])
        if self._is_worth_compacting(list(change_paths.values())):
            self.replace(self._store.read(self._table))

    def _is_worth_compacting(self, change_paths: list[str]) -> bool:
        if len(change_paths) < COMPACT_FROM_BATCHES:
            return False
        spark = self._store.spark
        changes_size = sum(get_folder_size(spark, folder) for folder in change_paths)
        base_size = get_folder_size(spark, self._store.path(self._table)) - changes_size
        return len(change_paths) >= COMPACT_AT_BATCHES or 2 * changes_size >= base_size


class AppendSink:
    """An append-only sink for streams that emit each key once.

    Only the first batch after a restart can already be fully or partially written, so only that
    batch is deduplicated against the stored rows.
    """

    def __init__(self, store: Store, table: Table) -> None:
        self._store = store
        self._table = table
        self._may_repeat = not store.create_if_absent(table)

    def write(self, rows: DataFrame) -> None:
        """Append one micro-batch."""
        rows = self._table.conform(rows)
        if self._may_repeat:
            rows = find_new_rows(rows, self._store.read(self._table), self._table)
        self._store.append(self._table, rows)
        self._may_repeat = False
