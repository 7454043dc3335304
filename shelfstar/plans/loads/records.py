"""Load previously scraped records into the normalized store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from shelfstar.model import (
    BOOK,
    BOOK_CATEGORY,
    BOOK_FIELDS,
    CATEGORY,
    RAW_PRODUCTS,
    STORE_TABLES,
)
from shelfstar.operators.inserts import insert_if_absent
from shelfstar.operators.joins import look_up
from shelfstar.operators.numbering import number_rows
from shelfstar.operators.winners import last_per_key
from shelfstar.plans.loads.links import PAIR, insert_links, loaded_links, sighted_pairs
from shelfstar.plans.records.cleaning import (
    SIGHTING_ORDER,
    filter_valid,
    read_valid_records,
    quarantine_records,
    validate,
    validate_and_materialize,
)
from shelfstar.session import run_concurrently
from shelfstar.sources import (
    ParquetStore,
    Store,
    open_store,
    read_table,
    create_working_copy,
)
from shelfstar.sources.scratch import materialize, scratch_scope


def load_records(records: DataFrame, store: Store) -> None:
    """Load scraped records into the normalized store with first-write-wins semantics.

    Invalid records are quarantined in ``rejected_records``. They produce no book or link rows, but
    their categories are still inserted.
    """
    store.create_if_absent(*STORE_TABLES)
    with scratch_scope(store.spark):
        validated = validate_and_materialize(records)
        categories = validated.selectExpr(
            "category_name AS name", "category_url AS url", *SIGHTING_ORDER
        )
        run_concurrently(
            store.spark,
            lambda: insert_if_absent(store, CATEGORY, categories, SIGHTING_ORDER),
            lambda: _load_books(store, validated),
        )
        insert_links(store, filter_valid(validated))


def _load_books(store: Store, validated: DataFrame) -> None:
    run_concurrently(
        store.spark,
        lambda: insert_if_absent(
            store, BOOK, _book_sightings(validated), SIGHTING_ORDER
        ),
        lambda: quarantine_records(store, validated),
    )


def _book_sightings(validated: DataFrame) -> DataFrame:
    return filter_valid(validated).select("upc", *SIGHTING_ORDER, *BOOK_FIELDS)


def merge_latest_books(records: DataFrame, store: ParquetStore) -> DataFrame:
    """Upsert the latest valid record per UPC into the book table, preserving existing ids.

    A new table version is written only if there are changes.

    Returns:
        The ``book_id`` and ``action`` ('inserted' or 'updated') of each changed book.
    """
    store.create_if_absent(BOOK)
    books = store.read(BOOK)
    latest = last_per_key(_book_sightings(validate(records)), ["upc"], SIGHTING_ORDER)
    existing = books.select("upc", "book_id", struct(*BOOK_FIELDS).alias("stored"))
    upserts = materialize(
        latest.join(existing, "upc", "left")
        .filter(~col("stored").eqNullSafe(struct(*BOOK_FIELDS)))
        .drop("stored")
    )
    new_books = upserts.filter("book_id IS NULL").drop("book_id")
    inserted = number_rows(new_books, SIGHTING_ORDER, "book_id", store.highest_id(BOOK))
    updated = upserts.filter("book_id IS NOT NULL")
    changes = inserted.withColumn("action", lit("inserted")).unionByName(
        updated.withColumn("action", lit("updated"))
    )
    if not upserts.isEmpty():
        unchanged = books.join(updated, "book_id", "left_anti")
        store.replace(BOOK, unchanged.unionByName(BOOK.conform(changes)))
    return changes.select("book_id", "action")


def load_scraped_records(spark: SparkSession, location: str) -> DataFrame:
    """Load all scraped records into a copy of the store; return every link with new-row flags."""
    store = create_working_copy(spark, location, *STORE_TABLES)
    load_records(read_table(spark, location, RAW_PRODUCTS), store)
    return loaded_links(store)


def load_book(spark: SparkSession, location: str) -> DataFrame:
    """Insert the first valid record of each new UPC into a copy of the book table."""
    store = create_working_copy(spark, location, BOOK)
    with scratch_scope(spark):
        _load_books(
            store, validate_and_materialize(read_table(spark, location, RAW_PRODUCTS))
        )
    return store.read_marked(BOOK, "is_new").select(
        "upc", *BOOK_FIELDS, "is_new", "book_id"
    )


def load_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Insert new links between existing books and categories into a copy of the bridge table."""
    store = create_working_copy(spark, location, *STORE_TABLES)
    insert_links(store, read_valid_records(spark, location))
    return store.read_marked(BOOK_CATEGORY, "is_new").distinct()


def upsert_latest_books(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the latest records into a copy of the book table; return each book and its action."""
    store = create_working_copy(spark, location, BOOK)
    changes = merge_latest_books(read_table(spark, location, RAW_PRODUCTS), store)
    books = (
        store.read(BOOK)
        .join(changes, "book_id", "left")
        .fillna({"action": "unchanged"})
    )
    return books.select("upc", *BOOK_FIELDS, "action", "book_id")


def resolve_ids(spark: SparkSession, location: str) -> DataFrame:
    """Look up each valid record's existing book, category and link, without modifying the store.

    A null id or a false ``link_stored`` marks what a load would insert.
    """
    store = open_store(spark, location)
    records = materialize(
        read_valid_records(spark, location).select("record_id", *PAIR).distinct()
    )
    ids = materialize(sighted_pairs(records, store, "left"))
    # Exclude pairs with a missing id from this join to avoid skew on null join keys.
    existing_links = ids.dropna().join(
        store.read(BOOK_CATEGORY), list(BOOK_CATEGORY.key), "left_semi"
    )
    resolved = ids.join(
        existing_links.selectExpr(*PAIR, "true AS link_stored"), list(PAIR), "left"
    )
    return look_up(records, resolved.fillna({"link_stored": False}), PAIR).select(
        "record_id", *PAIR, *BOOK_CATEGORY.key, "link_stored"
    )
