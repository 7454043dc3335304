"""The storage interface that jobs use to read and write tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.model import STAR_TABLES, STORE_TABLES, Table
from shelfstar.session import run_concurrently


class Store(ABC):
    """A collection of tables that supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create an empty table."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table."""

    def create_if_absent(self, *tables: Table) -> list[Table]:
        """Create any ``tables`` that do not exist and return the ones created."""
        missing = [table for table in tables if not self.exists(table)]
        run_concurrently(
            self.spark, *(partial(self.create, table) for table in missing)
        )
        return missing

    def unconstrained(self) -> Store:
        """Return a view of this store whose new tables enforce at most a primary key."""
        return self

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables, from one snapshot if the store supports multi-table commits."""
        return [self.read(table) for table in tables]

    def read_matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose key appears in ``rows``. May return a superset."""
        return self.read(table)

    def highest_id(self, table: Table) -> int:
        """Return the maximum serial id in the table or in foreign keys to it, or 0 if none.

        Orphaned foreign keys count too: reusing such an id would link the orphan to the new row.
        """
        child_tables = [
            child
            for child in STORE_TABLES + STAR_TABLES
            if table in child.parents and self.exists(child)
        ]
        id_dfs = (
            self.read(source).select(table.serial) for source in [table, *child_tables]
        )
        return reduce(DataFrame.union, id_dfs).agg(F.max(table.serial)).first()[0] or 0


class DelegatingStore(Store):
    """Base class that delegates to another store so subclasses can override selected methods."""

    def __init__(self, store: Store) -> None:
        super().__init__(store.spark)
        self._store = store

    def exists(self, table: Table) -> bool:
        return self._store.exists(table)

    def create(self, table: Table) -> None:
        self._store.create(table)

    def create_if_absent(self, *tables: Table) -> list[Table]:
        return self._store.create_if_absent(*tables)

    def read(self, table: Table) -> DataFrame:
        return self._store.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        self._store.append(table, rows)
