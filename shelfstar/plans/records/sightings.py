"""Queries over all sightings of a book, not just the first one that a load keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, zeroifnull

from shelfstar.functions.money import total_price
from shelfstar.model import BOOK_FIELDS
from shelfstar.operators.components import find_connected_components
from shelfstar.operators.joins import look_up, with_group_aggregates
from shelfstar.operators.runs import collapse_runs
from shelfstar.operators.winners import first_per_key, last_per_key
from shelfstar.plans.records.cleaning import SIGHTING_ORDER, read_valid_records
from shelfstar.sources.scratch import materialize

OFFER_KEY = ("host", "upc")


def first_sighting_per_upc(spark: SparkSession, location: str) -> DataFrame:
    """Return each book's earliest valid record (the one a load stores) and its sighting count."""
    records = read_valid_records(spark, location).select(
        "upc", "record_id", "seen_at", "host", "category_name", *BOOK_FIELDS
    )
    # Count separately from the deduplication to avoid shuffling every record's text by record id.
    counts = records.groupBy("upc").agg(count_distinct("record_id").alias("sightings"))
    return first_per_key(records, ["upc"], SIGHTING_ORDER).join(counts, "upc")


def cheapest_shop_per_book(spark: SparkSession, location: str) -> DataFrame:
    """Return the shops whose latest offer for a book is the cheapest in stock, including ties.

    Zero-priced offers are excluded because 0 means the price was missing. ``offers`` and
    ``highest_price`` cover all eligible offers for the book, including the cheapest.
    """
    records = read_valid_records(spark, location).select(
        *OFFER_KEY, *SIGHTING_ORDER, total_price().alias("total_price"), "stock"
    )
    offers = materialize(
        last_per_key(records, OFFER_KEY, SIGHTING_ORDER)
        .filter("stock > 0 AND total_price > 0")
        .select("upc", "host", "total_price", "stock")
    )
    offers_with_stats = with_group_aggregates(
        offers,
        "upc",
        F.min("total_price").alias("lowest_price"),
        count("*").alias("offers"),
        F.max("total_price").alias("highest_price"),
    )
    return offers_with_stats.filter("total_price = lowest_price").drop("lowest_price")


def price_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the price history per shop and book as numbered versions with validity intervals.

    A version is a run of consecutive sightings with the same price and tax, so reverting to an
    earlier price starts a new version. ``valid_to`` is null for the current version.
    """
    price_cols = ("price_no_tax", "tax")
    records = (
        read_valid_records(spark, location)
        .select(*OFFER_KEY, *SIGHTING_ORDER, *price_cols)
        .distinct()
    )
    return collapse_runs(records, OFFER_KEY, SIGHTING_ORDER, price_cols).selectExpr(
        *OFFER_KEY,
        "CAST(run AS int) AS version",
        "values.*",
        "start.seen_at AS valid_from",
        "next_start.seen_at AS valid_to",
        "length AS sightings",
    )


def link_reissued_books(spark: SparkSession, location: str) -> DataFrame:
    """Group UPCs into connected components, linked transitively by shared product pages.

    The store treats a reissue as an unrelated book. This returns each UPC with its group's minimum
    UPC and size; a UPC that never shared a page forms a singleton group.
    """
    page_upcs = materialize(
        read_valid_records(spark, location).select("url", "upc").distinct()
    )
    # Linking each UPC to its page's minimum UPC gives the same components as linking all pairs.
    edges = look_up(
        page_upcs, page_upcs.groupBy("url").agg(F.min("upc").alias("lowest")), "url"
    )
    roots = find_connected_components(edges, "upc", "lowest")
    members = (
        page_upcs.select("upc")
        .distinct()
        .join(roots.withColumnRenamed("node", "upc"), "upc", "left")
        .select("upc", coalesce("root", "upc").alias("group_upc"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_upc")).agg(
        count("*").alias("others")
    )
    return look_up(members, non_root_counts, "group_upc", "left").select(
        "upc", "group_upc", (zeroifnull("others") + 1).alias("group_size")
    )
