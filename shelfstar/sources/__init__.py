"""Table storage: Parquet folders, relational databases, working copies and scratch space."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfstar.model import Table
from shelfstar.sources.jdbc import JdbcStore, credentials_from_env
from shelfstar.sources.parquet import ParquetStore, WorkingCopy
from shelfstar.sources.scratch import new_scratch_path
from shelfstar.sources.store import Store


def open_store(
    spark: SparkSession, location: str, jdbc_properties: Mapping[str, str] | None = None
) -> Store:
    """Open the store at ``location``, which is a folder or a ``jdbc:`` URL.

    If ``jdbc_properties`` is omitted, database credentials are read from environment variables.
    """
    if not location.startswith("jdbc:"):
        return ParquetStore(spark, location)
    if jdbc_properties is None:
        jdbc_properties = credentials_from_env(os.environ)
    return JdbcStore(spark, location, jdbc_properties)


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read one table at ``location`` with its declared schema."""
    return open_store(spark, location).read(table)


def create_working_copy(
    spark: SparkSession, location: str, *tables: Table
) -> WorkingCopy:
    """Create a working copy of ``tables`` at ``location``; writes do not affect the source."""
    return WorkingCopy(
        open_store(spark, location), tables, new_scratch_path(spark, "copy")
    )


def create_scratch_store(spark: SparkSession) -> ParquetStore:
    """Create an empty store in scratch space."""
    return ParquetStore(spark, new_scratch_path(spark, "store"))


def get_output_store(spark: SparkSession, location: str | None) -> Store:
    """Return the output store at ``location``, or a new scratch store if no location is given."""
    return open_store(spark, location) if location else create_scratch_store(spark)
