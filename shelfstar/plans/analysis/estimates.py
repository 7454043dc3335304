"""Low-cost approximate aggregates using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from shelfstar.functions.money import total_price
from shelfstar.functions.times import utc_date
from shelfstar.model import DIM_BOOK, RAW_PRODUCTS
from shelfstar.plans.analysis.star import StarSchema
from shelfstar.plans.records.cleaning import with_attribute_texts
from shelfstar.sources import read_table

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = [10, 25, 50, 75, 90, 99]


def _distinct_sketch(col_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_agg(hashed, HLL_BITS)


def approx_titles_per_category(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct book and title counts per category, unaffected by duplicate facts."""
    facts = StarSchema.at(spark, location).flattened
    return facts.groupBy("category_key", col("category_name").alias("name")).agg(
        count("*").alias("facts"),
        hll_sketch_estimate(_distinct_sketch("book_key")).alias("approx_books"),
        hll_sketch_estimate(_distinct_sketch("title")).alias("approx_titles"),
    )


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate price percentiles per category, as a baseline that is robust to outliers."""
    star = StarSchema.at(spark, location)
    fractions = [percentile / 100 for percentile in PERCENTILES]
    priced = star.facts.select("category_key", total_price().alias("total")).dropna()
    quantiles = priced.groupBy("category_key").agg(
        count("*").alias("priced_facts"),
        percentile_approx("total", fractions, QUANTILE_ACCURACY).alias("prices"),
    )
    price_by_percentile = explode(map_from_arrays(lit(PERCENTILES), "prices"))
    return (
        quantiles.join(star.categories, "category_key")
        .select("*", price_by_percentile.alias("pct", "price"))
        .select("category_key", "pct", "name", "priced_facts", "price")
    )


def approx_books_seen(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct books scraped, to show diminishing returns."""
    records = (
        with_attribute_texts(read_table(spark, location, RAW_PRODUCTS))
        .select("record_id", utc_date(col("seen_at")).alias("seen_date"), "upc")
        .filter("upc IS NOT NULL")
        .distinct()
    )
    daily_sketches = records.groupBy("seen_date").agg(
        count("*").alias("records"), _distinct_sketch("upc").alias("books")
    )
    # The unpartitioned window holds only one sketch per day, regardless of the record count.
    window = Window.orderBy("seen_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "seen_date",
        "records",
        hll_sketch_estimate("books").alias("approx_books"),
        hll_sketch_estimate(hll_union_agg("books").over(window)).alias(
            "approx_books_so_far"
        ),
    )


def approx_frequent_titles(
    spark: SparkSession, location: str, support: float = 0.001
) -> DataFrame:
    """Return the titles whose relative frequency among non-null titles exceeds ``support``.

    The first pass finds at most ``1 / support`` candidates, with no false negatives. The second
    counts only those candidates, so the long tail of rare titles is never shuffled.
    """
    titles = read_table(spark, location, DIM_BOOK).select("title").dropna()
    candidates = titles.freqItems(["title"], support).selectExpr(
        "explode(title_freqItems) AS title"
    )
    return (
        titles.join(broadcast(candidates), "title", "left_semi")
        .groupBy("title")
        .agg(count("*").alias("approx_books"))
        .withColumn("titled_books", titles.agg(count("*")).scalar())
        .filter(col("approx_books") > support * col("titled_books"))
    )
