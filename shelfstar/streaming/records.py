"""Streaming jobs over scraped records, which may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from shelfstar.functions.money import total_price
from shelfstar.model import BOOK_FIELDS, RAW_PRODUCTS, TOTAL_PRICE_TYPE, Table
from shelfstar.operators.winners import first_per_key, last_per_key
from shelfstar.plans.records.cleaning import (
    REJECTED_RECORDS,
    SIGHTING_ORDER,
    filter_valid,
    quarantine_records,
    rejected,
    validate,
)
from shelfstar.sources import ParquetStore, create_scratch_store
from shelfstar.sources.scratch import materialize
from shelfstar.streaming.feeds import Feed, replay
from shelfstar.streaming.sinks import MicroBatchStore, UpsertSink

EARLIEST_BOOKS = Table(
    "earliest_books",
    {"upc": "string", "record_id": "bigint", "seen_at": "timestamp", **BOOK_FIELDS},
    key=("upc",),
)
CURRENT_OFFERS = Table(
    "current_offers",
    {
        "host": "string",
        "upc": "string",
        "total_price": TOTAL_PRICE_TYPE,
        "stock": "int",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "lowest_price": TOTAL_PRICE_TYPE,
        "sightings": "bigint",
    },
    key=("host", "upc"),
)


def start_book_load(feed: Feed, store: ParquetStore) -> StreamingQuery:
    """Upsert each UPC's earliest valid record into ``earliest_books`` and quarantine invalid ones.

    A late-arriving record with an earlier event time replaces the stored one.
    """
    book_sink = UpsertSink(store, EARLIEST_BOOKS, feed)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        book_sink.write(updates.filter("book IS NOT NULL").select("book.*"), batch_id)
        quarantine_records(MicroBatchStore(store), updates.select("reject.*"))

    # Both tables share one checkpoint, but only books are kept in the state store.
    records = validate(feed.read(store.spark, RAW_PRODUCTS))
    earliest = first_per_key(
        EARLIEST_BOOKS.conform(filter_valid(records)), ["upc"], SIGHTING_ORDER
    )
    books = earliest.select(struct("*").alias("book"))
    rejects = rejected(records).select(
        struct(*REJECTED_RECORDS.columns).alias("reject")
    )
    return feed.start(books.unionByName(rejects, allowMissingColumns=True), write_batch)


def start_offer_tracking(feed: Feed, store: ParquetStore) -> StreamingQuery:
    """Upsert the latest price and stock for each host and UPC into ``current_offers``.

    A late-arriving record updates the offer's aggregates but never overwrites a newer price.
    """
    observations = filter_valid(validate(feed.read(store.spark, RAW_PRODUCTS))).select(
        *CURRENT_OFFERS.key,
        *SIGHTING_ORDER,
        total_price().alias("total_price"),
        "stock",
    )
    offers = last_per_key(
        observations.dropDuplicates(["record_id"]),
        CURRENT_OFFERS.key,
        SIGHTING_ORDER,
        F.min("seen_at").alias("first_seen"),
        F.min("total_price").alias("lowest_price"),
        count("*").alias("sightings"),
    ).withColumnRenamed("seen_at", "last_seen")
    return feed.start(offers, UpsertSink(store, CURRENT_OFFERS, feed).write)


def stream_load_books(spark: SparkSession, location: str) -> DataFrame:
    """Replay the scraped records through the book load and return the earliest record per UPC."""
    store = create_scratch_store(spark)
    replay(spark, location, RAW_PRODUCTS, lambda feed: start_book_load(feed, store))
    return store.read(EARLIEST_BOOKS)


def stream_current_offers(spark: SparkSession, location: str) -> DataFrame:
    """Replay the scraped records through offer tracking and return the final offers."""
    store = create_scratch_store(spark)
    replay(
        spark, location, RAW_PRODUCTS, lambda feed: start_offer_tracking(feed, store)
    )
    return store.read(CURRENT_OFFERS)
