"""Crawl monitoring reports: fetch failures, missing or unreached pages, and catalog changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    is_valid_utf8,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from shelfstar.functions.money import total_price
from shelfstar.model import CRAWLS, PAGE_FETCHES
from shelfstar.operators.numbering import number_rows, with_offset_row
from shelfstar.operators.winners import first_per_key, last_per_key
from shelfstar.plans.crawl.navigation import CrawlTraversal
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    deduplicate_fetches,
    read_fetches,
    scrape_products,
)
from shelfstar.plans.records.cleaning import filter_valid, validate
from shelfstar.sources import Store, open_store, read_table
from shelfstar.sources.scratch import materialize

# HTTP status codes that the crawler retries.
RETRY_STATUSES = [500, 502, 503, 504]


def fetch_attempt_metrics() -> dict[str, Column]:
    """Return the per-attempt metric columns that health reports sum."""
    status = col("status")
    return {
        "attempts": lit(1),
        "retry_statuses": _indicator(status.isin(RETRY_STATUSES)),
        "no_answer": _indicator(status.isNull()),
        "body_bytes": zeroifnull(octet_length("body")),
    }


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def fetch_health(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate attempts, retries, failures, plain HTTP fallbacks and bytes per crawl.

    ``error_pages`` counts bodies returned with an error status; ingestion does not filter them out.
    """
    has_body = col("body").isNotNull()
    metrics = {
        **fetch_attempt_metrics(),
        "bodies": _indicator(has_body),
        "error_pages": _indicator(has_body & (col("status") >= 400)),
        "fallbacks": _indicator(col("plain_http")),
    }
    sums = [F.sum(name).alias(name) for name in metrics]
    fetches = read_table(spark, location, PAGE_FETCHES).withColumns(metrics)
    per_url = (
        fetches.select("fetch_id", *PAGE_KEY, *metrics)
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(*sums)
    )
    per_crawl = per_url.groupBy("crawl_id").agg(
        *sums,
        count("*").alias("urls"),
        count_if(col("bodies") == 0).alias("urls_without_page"),
    )
    return per_crawl.select(
        "crawl_id",
        "attempts",
        "urls",
        "urls_without_page",
        "retry_statuses",
        "no_answer",
        "error_pages",
        "fallbacks",
        "body_bytes",
    )


def encoding_damage(spark: SparkSession, location: str) -> DataFrame:
    """Report hosts that return invalid UTF-8, grouped by declared content type.

    Ingestion decodes every body as UTF-8, so titles from these pages get replacement characters.
    """
    bodies = (
        read_table(spark, location, PAGE_FETCHES)
        .filter("body IS NOT NULL")
        .withColumn("is_damaged", ~is_valid_utf8(col("body").cast("string")))
        .select("fetch_id", "host", "content_type", "is_damaged")
        .distinct()
    )
    return (
        bodies.groupBy("host", "content_type")
        .agg(count("*").alias("bodies"), count_if("is_damaged").alias("damaged"))
        .filter("damaged > 0")
    )


def shadowed_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return pages whose first body was empty or an error, although a later fetch succeeded.

    Ingestion reads only the first body, so it misses the content of ``sound_fetch_id``.
    """
    is_successful = (col("status") < 400) & (octet_length("body") > 0)
    bodies = (
        read_table(spark, location, PAGE_FETCHES)
        .filter("body IS NOT NULL")
        .select(
            *PAGE_KEY,
            "fetch_id",
            "status",
            when(is_successful, col("fetch_id")).alias("sound"),
        )
    )
    pages = first_per_key(
        bodies, PAGE_KEY, ["fetch_id"], F.min("sound").alias("sound_fetch_id")
    )
    return pages.filter("sound_fetch_id > fetch_id").drop("sound")


def listing_chain_ends(spark: SparkSession, location: str) -> DataFrame:
    """Report why each category's pagination ends, with its page and product counts.

    Only ``last_page`` means the category was fully crawled. The other values are ``missing_page``
    and ``loop``, a cycle in which a crawler that just follows next links would never terminate.
    """
    end_reason = """CASE
        WHEN NOT found THEN 'missing_page'
        WHEN next_link.href IS NULL THEN 'last_page'
        ELSE 'loop'
    END AS ending"""
    listings = CrawlTraversal.of_archive(
        open_store(spark, location)
    ).listings.selectExpr(
        "crawl_id",
        "cat_pos",
        "category_name",
        "page_depth",
        "url AS last_url",
        end_reason,
        "array_size(array_compact(product_links.href)) AS links",
    )
    aggregates = (
        count("links").alias("pages"),
        zeroifnull(F.sum("links")).alias("products"),
    )
    chains = last_per_key(
        listings, ["crawl_id", "cat_pos"], ["page_depth"], *aggregates
    )
    return chains.drop("page_depth", "links")


def _requested_urls(traversal: CrawlTraversal) -> DataFrame:
    """Return one row per URL request in the traversal, including duplicates."""
    return (
        traversal.crawls.selectExpr("crawl_id", "'home' AS kind", "base_url AS url")
        .union(traversal.listings.selectExpr("crawl_id", "'listing'", "url"))
        .union(
            traversal.listed_products.selectExpr("crawl_id", "'product'", "book_url")
        )
    )


def missing_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return the URLs that have no archived page and must be fetched to complete each crawl.

    ``needed`` counts the traversal's requests for the URL, and ``attempts`` its fetch attempts.
    """
    archive = open_store(spark, location)
    traversal = CrawlTraversal.of_archive(archive)
    missing = materialize(
        _requested_urls(traversal)
        .groupBy(*PAGE_KEY, "kind")
        .agg(count("*").alias("needed"))
        .join(traversal.pages, list(PAGE_KEY), "left_anti")
    )
    attempts = (
        archive.read(PAGE_FETCHES)
        .join(missing, list(PAGE_KEY), "left_semi")
        .dropDuplicates(["fetch_id"])
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("attempts"))
    )
    return missing.join(attempts, list(PAGE_KEY), "left").select(
        "crawl_id", "kind", "url", "needed", zeroifnull("attempts").alias("attempts")
    )


def unreached_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return archived pages that ingestion never reaches, e.g. because of broken pagination."""
    traversal = CrawlTraversal.of_archive(open_store(spark, location))
    reached = _requested_urls(traversal).select(*PAGE_KEY).distinct()
    unreached = traversal.pages.join(reached, list(PAGE_KEY), "left_anti")
    return unreached.select(*PAGE_KEY, "fetch_id", "host", "status")


def crawl_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return books added, removed, or changed in price or stock since a shop's previous crawl.

    All valid product pages of a crawl are included, whether or not a listing links to them.
    """
    archive = open_store(spark, location)
    books = materialize(_books_per_crawl(archive))
    crawl_pairs = materialize(_pair_consecutive_crawls(archive.read(CRAWLS)))
    old = books.toDF("previous_crawl_id", "upc", "old_total", "old_stock")
    new = books.toDF("crawl_id", "upc", "new_total", "new_stock")
    join_keys = ["crawl_id", "upc", "previous_crawl_id"]
    change_type = """CASE
        WHEN old_total IS NULL THEN 'added'
        WHEN new_total IS NULL THEN 'removed'
        WHEN old_total != new_total OR old_stock != new_stock THEN 'changed'
    END AS change_type"""
    return (
        old.join(crawl_pairs, "previous_crawl_id")
        .join(new.join(crawl_pairs, "crawl_id"), join_keys, "full")
        .selectExpr(
            *join_keys, change_type, "old_total", "new_total", "old_stock", "new_stock"
        )
        .filter("change_type IS NOT NULL")
    )


def _books_per_crawl(archive: Store) -> DataFrame:
    products = validate(scrape_products(read_fetches(archive))).select(
        *PAGE_KEY, "fetch_id", "reason", "upc", total_price().alias("total"), "stock"
    )
    valid = filter_valid(deduplicate_fetches(products)).drop("url", "reason")
    return first_per_key(valid, ["crawl_id", "upc"], ["fetch_id"]).drop("fetch_id")


def _pair_consecutive_crawls(crawls: DataFrame) -> DataFrame:
    numbered = number_rows(crawls, ["base_url", "started_at", "crawl_id"], "turn")
    return (
        with_offset_row(numbered, "turn", ["base_url"], -1, ["crawl_id"], "previous")
        .selectExpr("crawl_id", "previous.crawl_id AS previous_crawl_id")
        .dropna()
    )
