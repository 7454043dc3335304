"""Category-level breakdowns: stock value, rating distribution and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    min_by,
    posexplode,
    sort_array,
    zeroifnull,
)

from shelfstar.functions.money import potential_revenue, total_price
from shelfstar.model import BOOK_CATEGORY
from shelfstar.operators.joins import look_up
from shelfstar.plans.analysis.star import StarSchema
from shelfstar.sources import read_table
from shelfstar.sources.scratch import materialize


def stock_value_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the potential revenue of each category's stock, alongside the catalogue total.

    A book counts towards each of its categories but only once towards ``catalogue_value``, so the
    total can be less than the sum across categories.
    """
    star = StarSchema.at(spark, location)
    facts = star.first_facts.withColumn("revenue", potential_revenue())
    per_category = facts.groupBy("category_key").agg(
        count("*").alias("books"),
        F.sum("stock").alias("units"),
        F.sum("revenue").alias("stock_value"),
    )
    matched = facts.join(star.categories, "category_key", "left_semi")
    per_book = matched.groupBy("book_key").agg(
        min_by("revenue", "fact_id").alias("revenue")
    )
    metrics = {name: col(name) for name in ("books", "units", "stock_value")}
    metrics["catalogue_value"] = per_book.agg(F.sum("revenue")).scalar()
    return star.categories.join(per_category, "category_key", "left").select(
        "category_key",
        "name",
        *(zeroifnull(metric).alias(name) for name, metric in metrics.items()),
    )


def rating_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return book count, share, reviews and mean price per category and rating (0 if unrated)."""
    star = StarSchema.at(spark, location)
    stats = materialize(
        star.first_facts.groupBy(
            "category_key", zeroifnull("rating").alias("stars")
        ).agg(
            count("*").alias("books"),
            zeroifnull(F.sum("number_of_reviews")).alias("reviews"),
            F.sum(total_price()).cast("double").alias("price_sum"),
            count(total_price()).alias("priced"),
        )
    )
    sizes = stats.groupBy("category_key").agg(F.sum("books").alias("category_books"))
    return look_up(
        stats, sizes.join(star.categories, "category_key"), "category_key"
    ).selectExpr(
        "category_key",
        "stars",
        "name",
        "books",
        "books / category_books AS share",
        "reviews",
        "try_divide(price_sum, priced) AS avg_price",
    )


def category_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Return the category pairs that share books, with the Jaccard similarity of their book sets.

    Books are pre-aggregated by category set, so each set's pairs are generated once regardless of
    its book count. Every such pair is an output row, so the size of a set is bounded by roughly
    the square root of the output row count.
    """
    book_categories = read_table(spark, location, BOOK_CATEGORY)
    category_sets = materialize(
        book_categories.groupBy("book_id")
        .agg(sort_array(collect_set("category_id")).alias("categories"))
        .groupBy("categories")
        .agg(count("*").alias("books"))
    )
    exploded = category_sets.select(
        "*", posexplode("categories").alias("pos", "category_a")
    )
    sizes = exploded.groupBy("category_a").agg(F.sum("books").alias("books_a"))
    pairs = (
        exploded.selectExpr(
            "category_a",
            "books",
            "slice(categories, pos + 2, size(categories)) AS later",
        )
        .filter("size(later) > 0")
        # Spread a large set's rows across tasks before exploding them into pairs.
        .hint("rebalance")
        .select("category_a", explode("later").alias("category_b"), "books")
        .groupBy("category_a", "category_b")
        .agg(F.sum("books").alias("shared_books"))
    )
    pairs_with_sizes = look_up(
        look_up(pairs, sizes, "category_a"),
        sizes.toDF("category_b", "books_b"),
        "category_b",
    )
    return pairs_with_sizes.selectExpr(
        "category_a",
        "category_b",
        "shared_books",
        "books_a",
        "books_b",
        "shared_books / (books_a + books_b - shared_books) AS jaccard",
    )
