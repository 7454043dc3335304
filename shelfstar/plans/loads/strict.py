"""Strict ingestion that discards everything in a crawl from its first error onward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from shelfstar.model import BOOK_FIELDS, Table
from shelfstar.operators.inserts import insert_if_absent
from shelfstar.operators.winners import first_per_key
from shelfstar.plans.crawl.navigation import POSITION_COLUMNS, CrawlTraversal
from shelfstar.plans.crawl.pages import PAGE_KEY
from shelfstar.plans.records.cleaning import filter_valid, rejected
from shelfstar.session import run_concurrently
from shelfstar.sources import Store, open_store, create_scratch_store
from shelfstar.sources.scratch import materialize, scratch_scope

_COUNT_COLUMNS = ("sightings_loaded", "books_loaded", "links_loaded")

CRAWL_BOOKS = Table(
    "crawl_books",
    {"crawl_id": "bigint", "upc": "string", **BOOK_FIELDS},
    key=("crawl_id", "upc"),
)
CRAWL_LINKS = Table(
    "crawl_links",
    {"crawl_id": "bigint", "upc": "string", "category_name": "string"},
    key=("crawl_id", "upc", "category_name"),
)
CRAWL_OUTCOMES = Table(
    "crawl_outcomes",
    {
        "crawl_id": "bigint",
        "stop_reason": "string",
        "stop_url": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
    key=("crawl_id",),
)


def ingest_strictly(archive: Store, store: Store) -> None:
    """Load each crawl independently, up to its first missing page or malformed product.

    Records before the error are written to ``crawl_books`` and ``crawl_links``.
    ``crawl_outcomes`` is written last and records where each crawl stopped.
    """
    store.create_if_absent(CRAWL_BOOKS, CRAWL_LINKS, CRAWL_OUTCOMES)
    with scratch_scope(store.spark):
        traversal = CrawlTraversal.of_archive(archive, products=True)
        sightings = materialize(traversal.sightings)
        first_errors = materialize(_find_first_errors(traversal, sightings))
        cutoffs = first_errors.select(
            "crawl_id", struct(*POSITION_COLUMNS).alias("stop")
        )
        loaded = materialize(
            filter_valid(sightings)
            .join(cutoffs, "crawl_id", "left")
            .filter(col("stop").isNull() | (struct(*POSITION_COLUMNS) < col("stop")))
            .select(*CRAWL_LINKS.key, "fetch_id", *POSITION_COLUMNS)
        )
        deduped = first_per_key(
            loaded.drop("category_name"), CRAWL_BOOKS.key, POSITION_COLUMNS
        )
        books = traversal.with_book_fields(deduped)
        run_concurrently(
            store.spark,
            lambda: insert_if_absent(store, CRAWL_BOOKS, CRAWL_BOOKS.conform(books)),
            lambda: insert_if_absent(store, CRAWL_LINKS, CRAWL_LINKS.conform(loaded)),
        )
        insert_if_absent(
            store,
            CRAWL_OUTCOMES,
            _build_crawl_outcomes(traversal.crawls, first_errors, loaded),
        )


def _find_first_errors(traversal: CrawlTraversal, sightings: DataFrame) -> DataFrame:
    """Return each crawl's first error in visit order; position -1 sorts a page before its links."""
    home_errors = (
        traversal.crawls.selectExpr("crawl_id", "base_url AS url")
        .join(traversal.pages, list(PAGE_KEY), "left_anti")
        .selectExpr("crawl_id", "-1", "-1", "-1", "'no_page'", "url")
    )
    listing_errors = traversal.listings.filter("NOT found").selectExpr(
        "crawl_id", "cat_pos", "page_depth", "-1", "'no_page'", "url"
    )
    product_errors = rejected(sightings).selectExpr(
        "crawl_id",
        *POSITION_COLUMNS,
        "if(reason = 'no_page', reason, 'bad_product')",
        "book_url",
    )
    errors = product_errors.union(listing_errors).union(home_errors)
    renamed = errors.toDF("crawl_id", *POSITION_COLUMNS, "stop_reason", "stop_url")
    return first_per_key(renamed, ["crawl_id"], POSITION_COLUMNS)


def _build_crawl_outcomes(
    crawls: DataFrame, first_errors: DataFrame, loaded: DataFrame
) -> DataFrame:
    book_counts = loaded.groupBy("crawl_id", "upc").agg(
        count("*").alias("sightings"), count_distinct("category_name").alias("links")
    )
    counts = book_counts.groupBy("crawl_id").agg(
        F.sum("sightings"), count("*"), F.sum("links")
    )
    return CRAWL_OUTCOMES.conform(
        crawls.join(first_errors, "crawl_id", "left")
        .join(counts.toDF("crawl_id", *_COUNT_COLUMNS), "crawl_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )


def ingest_stop_on_error(spark: SparkSession, location: str) -> DataFrame:
    """Run strict ingestion and return each crawl's stopping point and loaded row counts."""
    store = create_scratch_store(spark)
    ingest_strictly(open_store(spark, location), store)
    return store.read(CRAWL_OUTCOMES)
