"""Reconstruct the URLs that the crawler builds from links.

Archived pages are keyed by these exact strings, so URLs are concatenated the same way here and
never resolved or normalized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace

# Fixed components of a shop's URLs.
PRODUCT_PATH_PREFIX = "catalogue/"
RELATIVE_LINK_PREFIX = "../../../"
FIRST_LISTING_PAGE = "index.html"


def category_url(base_url: Column, href: Column) -> Column:
    """Build the URL of a category's first listing page from its home page menu link."""
    return concat(base_url, href)


def product_url(base_url: Column, href: Column) -> Column:
    """Build a product page URL from a link on a listing page."""
    return concat(
        base_url, lit(PRODUCT_PATH_PREFIX), replace(href, lit(RELATIVE_LINK_PREFIX))
    )


def listing_base_url(first_page_url: Column) -> Column:
    """Return a category's pagination base URL, to which next-page links are appended."""
    return replace(first_page_url, lit(FIRST_LISTING_PAGE))
