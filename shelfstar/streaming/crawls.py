"""Streaming jobs over crawler output: ingestion, product extraction and health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from shelfstar.functions.money import total_price
from shelfstar.functions.times import utc_hour
from shelfstar.model import (
    BOOK,
    BOOK_CATEGORY,
    BOOK_FIELDS,
    CATEGORY,
    CRAWLS,
    PAGE_FETCHES,
    STORE_TABLES,
    Table,
)
from shelfstar.operators.joins import look_up
from shelfstar.plans.crawl.monitoring import fetch_attempt_metrics
from shelfstar.plans.crawl.pages import scrape_products
from shelfstar.plans.loads.ingest import ingest
from shelfstar.plans.loads.links import linked_books
from shelfstar.plans.records.cleaning import filter_valid, rejected, validate
from shelfstar.sources import ParquetStore, Store, open_store, create_scratch_store
from shelfstar.sources.scratch import materialize
from shelfstar.streaming.feeds import Feed, replay
from shelfstar.streaming.sinks import MicroBatchStore, AppendSink, UpsertSink

_FETCH_COLUMNS = {"fetch_id": "bigint", "crawl_id": "bigint", "url": "string"}

FETCHED_PRODUCTS = Table(
    "fetched_products",
    {**_FETCH_COLUMNS, "upc": "string", **BOOK_FIELDS},
    key=("fetch_id",),
)
REJECTED_FETCHES = Table(
    "rejected_fetches", {**_FETCH_COLUMNS, "reason": "string"}, key=("fetch_id",)
)
HOURLY_FETCHES = Table(
    "hourly_fetches",
    {
        "host": "string",
        "hour_start": "timestamp",
        "attempts": "bigint",
        "retry_statuses": "bigint",
        "no_answer": "bigint",
        "body_bytes": "bigint",
    },
    key=("host", "hour_start"),
)


def start_ingest(feed: Feed, archive: Store, store: Store) -> StreamingQuery:
    """Ingest each crawl from the feed. Its fetches must already be in the archive.

    Ingestion inserts only missing rows, so reprocessing a batch is idempotent.
    """
    store.create_if_absent(*STORE_TABLES)
    target = MicroBatchStore(store)
    return feed.start(
        feed.read(store.spark, CRAWLS),
        lambda crawls, _: ingest(archive, target, materialize(crawls)),
    )


def start_product_extraction(feed: Feed, store: Store) -> StreamingQuery:
    """Parse each incoming product page into ``fetched_products`` or ``rejected_fetches``.

    Fetches without attribute rows are not product pages and are skipped.
    """
    product_sink = AppendSink(store, FETCHED_PRODUCTS)
    reject_sink = AppendSink(store, REJECTED_FETCHES)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        records = materialize(batch_df)
        product_sink.write(filter_valid(records))
        reject_sink.write(rejected(records))

    pages = scrape_products(feed.read(store.spark, PAGE_FETCHES)).filter(
        "size(attrs) > 0"
    )
    records = validate(pages).select(*FETCHED_PRODUCTS.columns, "reason")
    return feed.start(records.dropDuplicates(["fetch_id"]), write_batch)


def start_fetch_watch(feed: Feed, store: ParquetStore) -> StreamingQuery:
    """Sum attempts, retries, failures and bytes by host and UTC hour into ``hourly_fetches``."""
    metrics = fetch_attempt_metrics()
    fetches = feed.read(store.spark, PAGE_FETCHES).withColumns(
        {"hour_start": utc_hour(col("fetched_at")), **metrics}
    )
    hourly_metrics = (
        fetches.select("fetch_id", *HOURLY_FETCHES.columns)
        .dropDuplicates(["fetch_id"])
        .groupBy(*HOURLY_FETCHES.key)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return feed.start(hourly_metrics, UpsertSink(store, HOURLY_FETCHES, feed).write)


def stream_ingest_crawls(spark: SparkSession, location: str) -> DataFrame:
    """Replay the crawls into an empty store and return one row per book and category."""
    archive = open_store(spark, location)
    store = create_scratch_store(spark)
    replay(spark, location, CRAWLS, lambda feed: start_ingest(feed, archive, store))
    links = store.read(BOOK_CATEGORY)
    per_category = links.groupBy("category_id").agg(count("*").alias("category_books"))
    per_book = links.groupBy("book_id").agg(count("*").alias("book_categories"))
    links_with_counts = look_up(
        look_up(links, per_category, "category_id"), per_book, "book_id"
    )
    return linked_books(
        store.read(CATEGORY), store.read(BOOK), links_with_counts
    ).select(
        "upc",
        "category_name",
        "category_books",
        "book_categories",
        "title",
        total_price().alias("total_price"),
        "stock",
    )


def stream_extract_products(spark: SparkSession, location: str) -> DataFrame:
    """Replay the fetches through product extraction and return the typed records."""
    store = create_scratch_store(spark)
    replay(
        spark,
        location,
        PAGE_FETCHES,
        lambda feed: start_product_extraction(feed, store),
    )
    return store.read(FETCHED_PRODUCTS)


def stream_fetch_health(spark: SparkSession, location: str) -> DataFrame:
    """Replay the fetches through the monitoring job and return metrics by host and hour."""
    store = create_scratch_store(spark)
    replay(spark, location, PAGE_FETCHES, lambda feed: start_fetch_watch(feed, store))
    return store.read(HOURLY_FETCHES)
