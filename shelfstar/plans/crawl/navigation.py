"""Replay the scraper's site traversal over the archive, for all crawls at once.

The traversal goes from the home page menu to each category's paginated listings, and from those
to the product pages. Each hop is a join on crawl and URL.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    expr,
    left,
    lit,
    posexplode,
    right,
)

from shelfstar.functions.urls import category_url, listing_base_url, product_url
from shelfstar.model import BOOK_FIELDS, CRAWLS
from shelfstar.operators.chains import follow_chains
from shelfstar.operators.joins import look_up
from shelfstar.plans.crawl import layout
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    deduplicate_fetches,
    parse_fetches,
    read_fetches,
    scrape_products,
)
from shelfstar.plans.records.cleaning import filter_valid, validate
from shelfstar.sources import Store, open_store
from shelfstar.sources.scratch import materialize

POSITION_COLUMNS = ("cat_pos", "page_depth", "link_pos")
MENU_ORDER = ("started_at", "crawl_id", "cat_pos")
VISIT_ORDER = ("started_at", "crawl_id", *POSITION_COLUMNS)


class CrawlTraversal:
    """The categories, listing pages and product sightings of a set of crawls.

    The archive is read and parsed once into the scratch table ``pages``, which every hop reuses.
    With ``products``, pages also include their typed book fields or a rejection ``reason``.
    """

    def __init__(
        self, crawls: DataFrame, fetches: DataFrame, products: bool = False
    ) -> None:
        self.crawls = crawls
        self._verdict = ["upc", "reason"] if products else []
        if products:
            parsed = validate(
                scrape_products(fetches, also=layout.NAVIGATION_RULES)
            ).select(
                *PAGE_KEY,
                "fetch_id",
                *layout.NAVIGATION_RULES,
                *self._verdict,
                *BOOK_FIELDS,
            )
        else:
            parsed = parse_fetches(fetches, layout.NAVIGATION_RULES)
        self.pages = materialize(deduplicate_fetches(parsed))

    @classmethod
    def of_archive(cls, archive: Store, products: bool = False) -> CrawlTraversal:
        """Create a traversal of all crawls in an archive."""
        return cls(archive.read(CRAWLS), read_fetches(archive), products)

    @cached_property
    def categories(self) -> DataFrame:
        """One row per link in a crawl's home page menu."""
        return materialize(menu_entries(self.crawls, self.pages))

    @cached_property
    def listings(self) -> DataFrame:
        """One row per category and URL in its pagination chain; ``found`` flags archived pages."""
        chains = _resolve_pagination(self.categories, self.pages)
        categories = self.categories.withColumnsRenamed(
            {"name": "category_name", "url": "start"}
        )
        links = self.pages.select(*PAGE_KEY, "product_links", "next_link")
        return (
            categories.join(chains, ["crawl_id", "start"])
            .drop("start")
            .join(links, list(PAGE_KEY), "left")
            .withColumn("found", col("product_links").isNotNull())
        )

    @cached_property
    def listed_products(self) -> DataFrame:
        """One row per product link on a listing page."""
        return _explode_book_urls(self.listings).select(
            *VISIT_ORDER, "category_name", "book_url"
        )

    @cached_property
    def sightings(self) -> DataFrame:
        """The listed products, each with its page's ``fetch_id``, or null if the page is missing.

        With ``products``, also includes the page's ``upc`` and any rejection ``reason``.
        """
        product_pages = self.pages.select(
            "crawl_id", col("url").alias("book_url"), "fetch_id", *self._verdict
        )
        sightings = self.listed_products.join(
            product_pages, ["crawl_id", "book_url"], "left"
        )
        if not self._verdict:
            return sightings
        return sightings.withColumn(
            "reason", expr("if(fetch_id IS NULL, 'no_page', reason)")
        )

    def with_book_fields(self, sightings: DataFrame) -> DataFrame:
        """Join valid sightings to their page's typed book fields. Requires ``products=True``."""
        return sightings.join(
            filter_valid(self.pages).select("fetch_id", *BOOK_FIELDS), "fetch_id"
        )


def menu_entries(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the position, name and URL of each link in a crawl's home page ``menu``."""
    menus = pages.select("crawl_id", col("url").alias("base_url"), "menu")
    links = F.filter("menu", lambda link: link["href"].isNotNull())
    return (
        crawls.join(menus.filter("size(menu) > 0"), ["crawl_id", "base_url"])
        .select(*CRAWLS.columns, posexplode(links).alias("cat_pos", "link"))
        .select(
            *CRAWLS.columns,
            "cat_pos",
            "link.name",
            category_url(col("base_url"), col("link.href")).alias("url"),
        )
    )


def read_menus(archive: Store) -> DataFrame:
    """Return the menu entries of all crawls, parsing only candidate home pages."""
    crawls = archive.read(CRAWLS)
    # Joining to crawls would shuffle all bodies, so prefilter on the URL's last character, which
    # must match that of some base URL. The broadcast is bounded by the Unicode character count.
    suffixes = crawls.select(right("base_url", lit(1)).alias("ending")).distinct()
    candidates = read_fetches(archive).join(
        broadcast(suffixes), right("url", lit(1)) == col("ending"), "left_semi"
    )
    return menu_entries(
        crawls, deduplicate_fetches(parse_fetches(candidates, {"menu": layout.MENU}))
    )


def _explode_book_urls(pages: DataFrame) -> DataFrame:
    """Explode ``product_links`` into one row per link with a non-null href."""
    hrefs = posexplode(array_compact("product_links.href")).alias("link_pos", "href")
    book_url = product_url(col("base_url"), col("href"))
    return pages.select("*", hrefs).withColumn("book_url", book_url)


def _resolve_pagination(categories: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``url`` at each ``page_depth`` reached from every category URL (``start``).

    Next links are appended to the directory (``folder``) of the chain's first URL, so each crawl
    and directory has its own link graph.
    """
    start_urls = categories.select(
        "crawl_id",
        listing_base_url(col("url")).alias("folder"),
        col("url").alias("start"),
    ).distinct()
    chains = follow_chains(
        start_urls, _next_links(start_urls, pages), ["crawl_id", "folder"]
    )
    return chains.selectExpr("crawl_id", "start", "depth AS page_depth", "node AS url")


def _next_links(start_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolve each page's next link against every directory whose chains could reach the page."""
    next_hrefs = pages.selectExpr("crawl_id", "url AS node", "next_link.href").dropna()
    # After its start, a chain only visits URLs prefixed by its directory. To avoid testing every
    # directory against every URL, truncate the URL at each candidate prefix length and equi-join.
    prefix_lengths = start_urls.selectExpr(
        "crawl_id", "length(folder) AS cut", "right(folder, 1) AS ending"
    )
    inside_folder = (
        look_up(next_hrefs, prefix_lengths.distinct(), "crawl_id")
        .withColumn("folder", left("node", "cut"))
        .filter("right(folder, 1) = ending")
        .join(start_urls, ["crawl_id", "folder"], "left_semi")
    )
    outside_folder = (
        start_urls.filter("NOT startswith(start, folder)")
        .withColumnRenamed("start", "node")
        .join(next_hrefs, ["crawl_id", "node"])
    )
    edge_exprs = ("crawl_id", "folder", "node", "concat(folder, href) AS next")
    return inside_folder.selectExpr(*edge_exprs).unionByName(
        outside_folder.selectExpr(*edge_exprs)
    )


def extract_categories(spark: SparkSession, location: str) -> DataFrame:
    """Extract the categories in each crawl's home page menu, with their positions and URLs."""
    return read_menus(open_store(spark, location)).select(
        "crawl_id", "cat_pos", "name", "url"
    )


def extract_product_links(spark: SparkSession, location: str) -> DataFrame:
    """Extract product links from all pages of known crawls, as the URLs the scraper fetches."""
    archive = open_store(spark, location)
    parsed = parse_fetches(
        read_fetches(archive), {"product_links": layout.PRODUCT_LINKS}
    )
    pages = deduplicate_fetches(parsed.drop("host", "status")).filter(
        "size(product_links) > 0"
    )
    links = _explode_book_urls(pages.join(archive.read(CRAWLS), "crawl_id"))
    return links.select(*PAGE_KEY, "link_pos", "book_url")


def walk_pagination(spark: SparkSession, location: str) -> DataFrame:
    """Return every listing page of every category, with its depth in the pagination chain.

    A chain ends at a page that is missing or has no next link, or before it would revisit a page.
    """
    listings = CrawlTraversal.of_archive(open_store(spark, location)).listings
    return listings.select(
        "crawl_id", "cat_pos", "page_depth", "category_name", "url", "found"
    )


def crawl_sightings(spark: SparkSession, location: str) -> DataFrame:
    """Return every product listed under each crawl's categories, with its visit order position."""
    sightings = CrawlTraversal.of_archive(open_store(spark, location)).sightings
    has_page = col("fetch_id").isNotNull().alias("has_page")
    return sightings.select(
        "crawl_id", *POSITION_COLUMNS, "category_name", "book_url", has_page
    )
