"""Recovery drills: inject a failure between a load's writes, restart it, and report the result.

The restart runs the regular job, which relies only on persisted state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from shelfstar.functions.money import potential_revenue
from shelfstar.model import (
    BOOK,
    BOOK_CATEGORY,
    BOOK_FIELDS,
    CRAWLS,
    DIM_CATEGORY,
    FACT_BOOK,
    STAR_TABLES,
    Table,
)
from shelfstar.plans.analysis.star import StarSchema
from shelfstar.plans.loads.ingest import ingest
from shelfstar.plans.loads.star import load_star, load_star_atomically
from shelfstar.sources import (
    Store,
    open_store,
    create_scratch_store,
    create_working_copy,
)
from shelfstar.sources.store import DelegatingStore

SECOND_BATCH_FROM = datetime(2024, 4, 15, tzinfo=UTC)


class _InjectedFailure(Exception):
    """Raised to simulate a job failure during a recovery drill."""


class _FaultInjectingStore(DelegatingStore):
    def __init__(self, store: Store, stop_at: Table, last_rows: Column | None) -> None:
        super().__init__(store)
        self._stop_at = stop_at
        self._last_rows = last_rows

    def append(self, table: Table, rows: DataFrame) -> None:
        if table is not self._stop_at:
            return super().append(table, rows)
        if self._last_rows is not None:
            super().append(table, rows.filter(self._last_rows))
        raise _InjectedFailure(table.name)


@contextmanager
def stopping_before(store: Store, table: Table) -> Iterator[Store]:
    """Yield a wrapper of ``store`` that aborts the block before the first append to ``table``."""
    with suppress(_InjectedFailure):
        yield _FaultInjectingStore(store, table, last_rows=None)


def ingest_resume(
    spark: SparkSession, location: str, second_batch_from: datetime = SECOND_BATCH_FROM
) -> DataFrame:
    """Ingest two batches, failing the second before its bridge table write and restarting it.

    Returns each book in the final store with its category count and the batch that inserted it.
    """
    archive = open_store(spark, location)
    store = create_scratch_store(spark)
    crawls = archive.read(CRAWLS)
    is_first_batch = col("started_at") < second_batch_from
    ingest(archive, store, crawls.filter(is_first_batch))
    first_batch_max_id = store.highest_id(BOOK)
    with stopping_before(store, BOOK_CATEGORY) as failing_store:
        ingest(archive, failing_store, crawls.filter(~is_first_batch))
    ingest(archive, store, crawls.filter(~is_first_batch))

    link_counts = store.read(BOOK_CATEGORY).groupBy("book_id").count()
    books = store.read(BOOK).join(link_counts, "book_id", "left")
    return books.select(
        "upc",
        *BOOK_FIELDS,
        zeroifnull("count").alias("category_count"),
        when(col("book_id") <= first_batch_max_id, 1).otherwise(2).alias("batch"),
        "book_id",
    )


def star_load_resume(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a copy of the star schema, failing between dimensions and facts and restarting.

    Returns each category in the final state with its fact count, new fact count and total stock.
    """
    source = open_store(spark, location)
    star = create_working_copy(spark, location, *STAR_TABLES)
    with stopping_before(star, FACT_BOOK) as failing_store:
        load_star(source, failing_store)
    load_star(source, star)

    metrics = {
        "fact_count": count("*"),
        "added": count_if("is_new"),
        "total_stock": F.sum("stock"),
    }
    facts = star.read_marked(FACT_BOOK, "is_new").groupBy("category_key")
    per_category = facts.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return (
        star.read_marked(DIM_CATEGORY, "is_new")
        .join(per_category, "category_key", "left")
        .select("category_id", "name", "is_new", *metrics)
        .fillna(0, list(metrics))
    )


def star_load_atomic(spark: SparkSession, location: str) -> DataFrame:
    """Atomically append facts to a copy of the star schema, failing mid-write and retrying.

    Returns each category as readers see it after the ``stopped`` and the ``committed`` attempt.
    """
    source = open_store(spark, location)
    star = create_working_copy(spark, location, *STAR_TABLES)
    partial_write_filter = (col("fact_id") - star.highest_id(FACT_BOOK)) % 2 == 1
    with suppress(_InjectedFailure), star.transaction() as txn:
        load_star(
            source,
            _FaultInjectingStore(txn, FACT_BOOK, partial_write_filter),
            append_facts=True,
        )
        raise _InjectedFailure("A load without facts stops just before its commit.")
    after_failure = _snapshot_category_counts(StarSchema.read(star), "stopped")
    load_star_atomically(source, star, append_facts=True)
    return after_failure.union(
        _snapshot_category_counts(StarSchema.read(star), "committed")
    )


def _snapshot_category_counts(star: StarSchema, stage: str) -> DataFrame:
    per_category = star.facts.groupBy("category_key").agg(
        count("*").alias("facts"), F.sum(potential_revenue()).alias("value")
    )
    return star.categories.join(per_category, "category_key", "left").select(
        lit(stage).alias("stage"),
        "category_id",
        "name",
        zeroifnull("facts").alias("fact_count"),
        zeroifnull("value").alias("stock_value"),
        star.books.agg(count("*")).scalar().alias("book_rows"),
        star.facts.agg(count("*")).scalar().alias("fact_rows"),
    )
