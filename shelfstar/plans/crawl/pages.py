"""Parse fetch attempts into pages and product records.

For each crawl and URL, the page is the first fetch that returned a body, regardless of status.
Bodies make up most of the archive's size, so they are parsed as they are read, and deduplication
runs on the much smaller parsed results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from shelfstar.functions.markup import Field, ExtractionRule
from shelfstar.functions.text import decode_utf8, tokens
from shelfstar.model import PAGE_FETCHES, WEB_PAGES
from shelfstar.operators.extraction import ensure_min_partitions, extract_elements
from shelfstar.operators.winners import first_per_key
from shelfstar.plans.crawl import layout
from shelfstar.sources import Store, open_store, read_table

PAGE_KEY = ("crawl_id", "url")


def read_fetches(archive: Store) -> DataFrame:
    """Read the archive's fetch attempts with enough partitions for parsing."""
    return ensure_min_partitions(archive.read(PAGE_FETCHES))


def parse_fetches(fetches: DataFrame, rules: Mapping[str, ExtractionRule]) -> DataFrame:
    """Apply the extraction rules to every fetch that has a body."""
    bodies = fetches.select(*PAGE_KEY, "fetch_id", "host", "status", "body")
    return extract_elements(bodies, "body", rules)


def scrape_products(
    fetches: DataFrame, also: Mapping[str, ExtractionRule] | None = None
) -> DataFrame:
    """Parse every fetch with a body as a product page, into the text columns of a scraped record.

    Additional extraction rules in ``also`` are applied in the same pass over the page.
    """
    return parse_fetches(fetches, {**layout.PRODUCT_RULES, **(also or {})}).withColumns(
        {
            "title": col("title.text"),
            "description": col("description.text"),
            "rating_class": array_join(tokens(col("rating_class.classes")), " "),
        }
    )


def deduplicate_fetches(fetches_with_body: DataFrame) -> DataFrame:
    """Keep the first fetch per crawl and URL. Expects only fetches that returned a body."""
    return first_per_key(fetches_with_body, PAGE_KEY, ["fetch_id"])


def decode_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return one UTF-8 decoded page per crawl and URL, with its fetch id and status."""
    fetches_with_body = read_table(spark, location, PAGE_FETCHES).filter(
        "body IS NOT NULL"
    )
    pages = deduplicate_fetches(
        fetches_with_body.select(*PAGE_KEY, "fetch_id", "status", "body")
    )
    return pages.withColumn("html", decode_utf8(col("body"))).drop("body")


def extract_products(spark: SparkSession, location: str) -> DataFrame:
    """Extract the title, description, rating class and attribute row count of every page."""
    records = scrape_products(read_fetches(open_store(spark, location))).select(
        *PAGE_KEY,
        "fetch_id",
        "title",
        "description",
        "rating_class",
        size("attrs").alias("attribute_rows"),
    )
    return deduplicate_fetches(records).drop("fetch_id")


def extract_attribute_rows(spark: SparkSession, location: str) -> DataFrame:
    """Extract the position, header and value of each attribute table row on every page."""
    fetches = read_fetches(open_store(spark, location))
    tables = parse_fetches(fetches, {"attrs": layout.ATTRIBUTE_ROWS}).drop(
        "host", "status"
    )
    rows = deduplicate_fetches(tables).select(
        *PAGE_KEY, posexplode("attrs").alias("row_pos", "row")
    )
    return rows.select(*PAGE_KEY, "row_pos", "row.k", "row.v")


def element_text(
    spark: SparkSession, location: str, selectors: Sequence[str] = ("h1", "nav ul li a")
) -> DataFrame:
    """Extract the text of each element that matches one of ``selectors``, on pages of any site.

    Use this to preview what the scraper would extract before adding a site's layout to ingestion.
    """
    rules = {
        f"matches_{i}": ExtractionRule(selector, {"text": Field()})
        for i, selector in enumerate(selectors)
    }
    pages = ensure_min_partitions(read_table(spark, location, WEB_PAGES)).select(
        "page_id", "html"
    )
    by_selector = array(
        *(
            struct(
                lit(rule.selector).alias("selector"), col(name)["text"].alias("texts")
            )
            for name, rule in rules.items()
        )
    )
    return (
        extract_elements(pages, "html", rules)
        .select("page_id", inline(by_selector))
        .select("page_id", "selector", posexplode("texts").alias("pos", "text"))
    )
