"""Audits of stored tables for stale, duplicate or orphaned rows left by insert-only loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when, zeroifnull

from shelfstar.functions.money import total_price
from shelfstar.model import BOOK, BOOK_CATEGORY, CATEGORY, FACT_BOOK, MEASURES
from shelfstar.operators.joins import can_share_shuffle
from shelfstar.operators.medians import lower_medians
from shelfstar.operators.winners import last_per_key
from shelfstar.plans.analysis.star import StarSchema
from shelfstar.plans.records.cleaning import SIGHTING_ORDER, read_valid_records
from shelfstar.sources import open_store, read_table
from shelfstar.sources.scratch import materialize


def stale_book_values(spark: SparkSession, location: str) -> DataFrame:
    """Return stored books whose price, tax or stock differs from their latest sighting."""
    values = struct("price_no_tax", "tax", "stock", total_price().alias("total"))
    sightings = read_valid_records(spark, location).select(
        "upc", *SIGHTING_ORDER, values.alias("latest")
    )
    books = read_table(spark, location, BOOK).select(
        "book_id", "upc", values.alias("stored")
    )
    return (
        books.join(last_per_key(sightings, ["upc"], SIGHTING_ORDER), "upc")
        .filter("stored IS DISTINCT FROM latest")
        .selectExpr(
            "book_id",
            "upc",
            "record_id",
            "seen_at",
            "stored.total AS stored_total",
            "latest.total AS latest_total",
            "stored.stock AS stored_stock",
            "latest.stock AS latest_stock",
        )
    )


def reconcile_store_star(
    spark: SparkSession, location: str, star: str | None = None
) -> DataFrame:
    """Return book-category pairs whose facts are missing, orphaned, stale or duplicated.

    The star schema is read from ``star``, which defaults to ``location``.
    """
    store = open_store(spark, location)
    warehouse = StarSchema.at(spark, star or location)
    key_cols = list(BOOK_CATEGORY.key)
    books = store.read(BOOK).select("book_id", struct(*MEASURES).alias("in_store"))
    pairs = _reconcile_book_category_pairs(store.read(BOOK_CATEGORY), warehouse)
    issue_expr = """CASE
        WHEN in_star IS NULL THEN 'missing_in_star'
        WHEN in_store IS NULL THEN 'missing_in_store'
        WHEN in_star IS DISTINCT FROM in_store THEN 'values_differ'
        WHEN fact_count > 1 THEN 'repeated'
    END AS issue"""
    return (
        pairs.join(
            books, (pairs["book_id"] == books["book_id"]) & col("linked"), "left"
        )
        .drop(books["book_id"])
        .filter("in_store IS NOT NULL OR fact_count IS NOT NULL")
        .selectExpr(*key_cols, issue_expr, "coalesce(fact_count, 0) AS fact_count")
        .filter("issue IS NOT NULL")
    )


def _reconcile_book_category_pairs(links: DataFrame, star: StarSchema) -> DataFrame:
    """Return ``fact_count`` and the latest ``in_star`` per pair that is ``linked`` or has facts.

    When safe, rows are partitioned by book alone so that the downstream join reuses the shuffle.
    """
    key_cols = BOOK_CATEGORY.key
    facts = star.facts.dropna(subset=list(FACT_BOOK.key))
    if can_share_shuffle(facts, FACT_BOOK.key, "book_key"):
        facts = facts.repartition("book_key")
    latest_facts = last_per_key(
        facts, FACT_BOOK.key, ["fact_id"], count("*").alias("facts")
    )
    star_pairs = star.with_dimensions(latest_facts).select(
        *key_cols, "fact_id", "facts", struct(*MEASURES).alias("in_star")
    )

    combined = star_pairs.unionByName(
        links.withColumn("linked", lit(True)), allowMissingColumns=True
    )
    book_refs = links.unionByName(
        star.books.select("book_id"), allowMissingColumns=True
    )
    if can_share_shuffle(book_refs, key_cols, "book_id"):
        combined = combined.repartition("book_id")
    # A duplicate source id in a dimension spreads a pair's facts over multiple surrogate keys,
    # whereas a link with a null category matches no fact.
    null_category_link = when(col("category_id").isNull(), col("linked"))
    return combined.groupBy(*key_cols, null_category_link).agg(
        F.max("linked").alias("linked"),
        F.sum("facts").alias("fact_count"),
        max_by("in_star", "fact_id").alias("in_star"),
    )


def uncategorized_books(spark: SparkSession, location: str) -> DataFrame:
    """Return books with no category, which get no fact rows and are missing from all analyses.

    ``broken_links`` counts a book's links to categories that do not exist.
    """
    store = open_store(spark, location)
    categories = store.read(CATEGORY).select("category_id", lit(True).alias("known"))
    link_stats = (
        store.read(BOOK_CATEGORY)
        .join(categories, "category_id", "left")
        .groupBy("book_id")
        .agg(count("*").alias("links"), F.max("known").alias("categorized"))
    )
    return (
        store.read(BOOK)
        .join(link_stats, "book_id", "left")
        .filter("categorized IS NULL")
        .select(
            "book_id",
            "upc",
            "title",
            total_price().alias("total_price"),
            "stock",
            zeroifnull("links").alias("broken_links"),
        )
    )


def price_outliers(spark: SparkSession, location: str, factor: int = 10) -> DataFrame:
    """Return facts priced more than ``factor`` times above or below their category's exact median.

    This catches defaulted zeros and misparsed decimal commas, both of which distort price analyses.
    """
    facts = read_table(spark, location, FACT_BOOK).select(
        "fact_id", "book_key", "category_key", total_price().alias("total_price")
    )
    medians = materialize(
        lower_medians(facts, "category_key", "total_price", "median_price")
    )
    total = col("total_price")
    median = col("median_price")
    direction = when(total > median * factor, "high").when(
        total * factor < median, "low"
    )
    return (
        facts.join(medians, "category_key")
        .select(*facts.columns, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
