"""Insert-only writes that keep the first row per key and assign sequential surrogate keys.

New rows are always identified against the target table, so loads are idempotent: a rerun or a
restart after an interruption inserts only the rows that are still missing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfstar.model import Table
from shelfstar.operators.numbering import number_and_count
from shelfstar.operators.winners import first_per_key
from shelfstar.sources.scratch import materialize, scratch_scope
from shelfstar.sources.store import Store

log = logging.getLogger(__name__)


def insert_if_absent(
    store: Store, table: Table, df: DataFrame, order_by: Sequence[str] = ()
) -> int:
    """Insert one row for each key not yet in the table and return the inserted row count.

    ``order_by`` determines which row is kept per key and the order in which ids are assigned.
    Omit it if rows that share a key are exact duplicates.
    """
    existing = store.read_matching(table, df)
    return insert_all(
        store, table, find_new_rows(df, existing, table, order_by), order_by
    )


def find_new_rows(
    df: DataFrame, existing: DataFrame, table: Table, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of ``df`` by ``order_by`` for each key not in ``existing``."""
    key = list(table.key)
    deduplicated = (
        first_per_key(df, key, order_by) if order_by else df.dropDuplicates(key)
    )
    return deduplicated.join(existing.select(*key).distinct(), key, "left_anti")


def insert_all(
    store: Store,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str] = (),
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Append all rows, assigning ids by ``order_by`` or else by key, and return the row count.

    The rows and their ids are materialized in scratch space before the table is modified.
    ``enrich`` can then join in large columns, which avoids sorting them or writing them twice.
    """
    with scratch_scope(store.spark):
        if table.serial:
            max_id = store.highest_id(table)
            staged, row_count = number_and_count(
                df, order_by or table.key, table.serial, max_id
            )
        else:
            staged = materialize(df)
            row_count = staged.count()
        if row_count:
            store.append(table, enrich(staged))
    log.info("Added %d rows to %s", row_count, table.name)
    return row_count
