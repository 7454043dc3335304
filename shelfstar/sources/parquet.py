"""Parquet-backed table store, and copy-on-write working copies of any store."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from shelfstar.model import Table
from shelfstar.operators.winners import last_per_key
from shelfstar.sources.folders import (
    list_entry_names,
    latest_version_path,
    path_exists,
    touch,
    write_version,
)
from shelfstar.sources.store import Store, DelegatingStore

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_CHANGES = "_changes"
_LOADS = "_loads"
_COMMITS = "_commits"


class ParquetStore(Store):
    """Tables stored at ``<root>/<name>.parquet``, or ``<root>/<name>.versions`` once rewritten.

    Within a table's folder, ``_loads`` holds transactional appends and ``_changes`` holds upserts.
    These are merged by ``read``; a plain Parquet reader skips both folders.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = root.rstrip("/")

    def path(self, table: Table) -> str:
        """Return the path of the table's current version."""
        return self._rewritten_path(table) or f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return path_exists(self.spark, self.path(table))

    def create(self, table: Table) -> None:
        table.empty(self.spark).write.parquet(self.path(table))

    def read(self, table: Table) -> DataFrame:
        return self.read_together(table)[0]

    def read_together(self, *tables: Table) -> list[DataFrame]:
        commits = self._commits()
        return [self._read_as_of(table, commits) for table in tables]

    def append(self, table: Table, rows: DataFrame) -> None:
        _append(table.conform(rows), self.path(table))

    def replace(self, table: Table, rows: DataFrame) -> str:
        """Overwrite the table with ``rows`` and return the new version's path.

        Readers see the previous version until the write completes.
        """
        return write_version(table.conform(rows), self._versions(table))

    def upsert(self, table: Table, rows: DataFrame, seq_num: int) -> str:
        """Atomically upsert ``rows`` by key and return the path they were written to.

        Existing data is neither read nor rewritten. If several upserts contain the same key, the
        one with the highest ``seq_num`` takes precedence.
        """
        return write_version(
            table.conform(rows), f"{self.path(table)}/{_CHANGES}/{seq_num}"
        )

    def changes(self, table: Table) -> dict[int, str]:
        """Return the paths of upserts since the last overwrite, keyed by sequence number."""
        return self._changes_in(self.path(table))

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Yield a store whose appends commit atomically across tables if the block succeeds.

        Committing creates a single empty marker file, so a crash cannot leave a partial commit.
        """
        load_id = uuid4().hex
        yield _PendingLoad(self, load_id)
        touch(self.spark, f"{self.root}/{_COMMITS}/{load_id}")

    def _commits(self) -> set[str]:
        return set(list_entry_names(self.spark, f"{self.root}/{_COMMITS}"))

    def _read_as_of(self, table: Table, commits: Collection[str]) -> DataFrame:
        path = self.path(table)
        reader = self.spark.read.schema(table.schema)
        load_ids = list_entry_names(self.spark, f"{path}/{_LOADS}") if commits else []
        df = reader.parquet(
            path, *(f"{path}/{_LOADS}/{n}/rows" for n in load_ids if n in commits)
        )
        if not (change_paths := self._changes_in(path)):
            return df
        seq_num = regexp_extract(
            "_metadata.file_path", r"([0-9]+)/[^/]+/[^/]+$", 1
        ).cast("bigint")
        changes_df = reader.parquet(*change_paths.values()).withColumn(
            "_number", seq_num
        )
        latest_df = table.conform(last_per_key(changes_df, table.key, ["_number"]))
        return table.conform(df.join(changes_df, list(table.key), "left_anti")).union(
            latest_df
        )

    def _changes_in(self, path: str) -> dict[int, str]:
        folder = f"{path}/{_CHANGES}"
        seq_nums = list_entry_names(self.spark, folder)
        paths = {
            int(seq): latest_version_path(self.spark, f"{folder}/{seq}")
            for seq in seq_nums
        }
        return {
            seq: committed_path
            for seq, committed_path in paths.items()
            if committed_path
        }

    def _rewritten_path(self, table: Table) -> str | None:
        return latest_version_path(self.spark, self._versions(table))

    def _versions(self, table: Table) -> str:
        return f"{self.root}/{table.name}.versions"


def _append(df: DataFrame, path: str) -> None:
    # Use a random attempt id. With the default, this job commit would also publish task output
    # left behind by a killed writer, duplicating those rows.
    df.write.option(_ATTEMPT_ID_KEY, 1 + secrets.randbits(30)).mode("append").parquet(
        path
    )


class _PendingLoad(DelegatingStore):
    """A view of a store that includes one transaction's uncommitted appends."""

    def __init__(self, store: ParquetStore, load_id: str) -> None:
        super().__init__(store)
        self._load = load_id
        self._written: dict[Table, str] = {}

    def read(self, table: Table) -> DataFrame:
        df = super().read(table)
        if table not in self._written:
            return df
        return df.union(
            self.spark.read.schema(table.schema).parquet(self._written[table])
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        path = f"{self._store.path(table)}/{_LOADS}/{self._load}/rows"
        _append(table.conform(rows), path)
        self._written[table] = path


class WorkingCopy(ParquetStore):
    """A copy-on-write view of selected ``source`` tables, for dry runs that leave them unchanged.

    No data is copied up front. Reads return the source rows plus any rows written to the copy.
    """

    def __init__(self, source: Store, tables: Iterable[Table], root: str) -> None:
        super().__init__(source.spark, root)
        tables = list(tables)
        self._original = dict(zip(tables, source.read_together(*tables)))

    def exists(self, table: Table) -> bool:
        return table in self._original or super().exists(table)

    def read_marked(self, table: Table, flag_col: str) -> DataFrame:
        """Read the table with a boolean ``flag_col`` that is true for rows written to the copy."""
        return self._marked_as_of(table, flag_col, self._commits())

    def _read_as_of(self, table: Table, commits: Collection[str]) -> DataFrame:
        return self._marked_as_of(table, "_written", commits).drop("_written")

    def _marked_as_of(
        self, table: Table, flag_col: str, commits: Collection[str]
    ) -> DataFrame:
        if table not in self._original or self._rewritten_path(table):
            return super()._read_as_of(table, commits).withColumn(flag_col, lit(True))
        base_df = self._original[table].withColumn(flag_col, lit(False))
        if not super().exists(table):
            return base_df
        return base_df.union(
            super()._read_as_of(table, commits).withColumn(flag_col, lit(True))
        )
