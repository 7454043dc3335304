"""Book-level queries that, unlike the standard ones, distinguish books with the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    collect_list,
    count,
    count_distinct,
    desc,
    row_number,
    sort_array,
)

from shelfstar.functions.money import total_price
from shelfstar.plans.analysis.star import StarSchema


def dearest_books(spark: SparkSession, location: str, places: int = 100) -> DataFrame:
    """Rank the top ``places`` books by price including tax, breaking ties by lowest book key."""
    order = [desc("max_price"), asc("book_key")]
    star = StarSchema.at(spark, location)
    max_prices = star.facts.groupBy("book_key").agg(
        F.max(total_price()).alias("max_price")
    )
    priced = max_prices.filter("max_price IS NOT NULL").join(star.books, "book_key")
    top = (
        priced.select("book_key", "upc", "title", "max_price")
        .orderBy(*order)
        .limit(places)
    )
    # The unpartitioned window only processes the rows left after the limit.
    return top.select(
        row_number().over(Window.orderBy(*order)).alias("place"), *top.columns
    )


def books_in_several_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the individual books in more than one category, with their category names."""
    star = StarSchema.at(spark, location)
    book_categories = star.facts.select("book_key", "category_key").dropna().distinct()
    names = array_join(sort_array(collect_list("name")), " | ")
    multi_category_books = (
        book_categories.join(star.categories, "category_key")
        .groupBy("book_key")
        .agg(count("*").alias("category_count"), names.alias("category_names"))
        .filter("category_count > 1")
    )
    return star.books.select("book_key", "upc", "title").join(
        multi_category_books, "book_key"
    )


def shared_titles(spark: SparkSession, location: str) -> DataFrame:
    """Return the titles shared by multiple books.

    ``merged_only`` flags titles that standard query 4 reports even though none of their books is
    in more than one category.
    """
    star = StarSchema.at(spark, location)
    book_titles = star.books.filter("title IS NOT NULL").select("book_key", "title")
    book_categories = star.facts.select("book_key", "category_key").dropna().distinct()
    per_title = (
        book_titles.join(
            book_categories.groupBy("book_key").count(), "book_key", "left"
        )
        .groupBy("title")
        .agg(count("*").alias("books"), F.max("count").alias("max_book_categories"))
        .filter("books > 1")
    )
    category_counts = (
        book_titles.join(book_categories, "book_key")
        .groupBy("title")
        .agg(count_distinct("category_key").alias("category_count"))
    )
    return (
        per_title.join(category_counts, "title", "left")
        .fillna(0)
        .selectExpr(
            "title",
            "books",
            "category_count",
            "max_book_categories",
            "category_count > 1 AND max_book_categories = 1 AS merged_only",
        )
    )
