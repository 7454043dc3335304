"""Sequential, in-memory reference implementation of crawl archive processing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory

from shelfstar.functions.urls import (
    FIRST_LISTING_PAGE,
    PRODUCT_PATH_PREFIX,
    RELATIVE_LINK_PREFIX,
)
from shelfstar.model import BOOK_FIELDS, CRAWLS, PAGE_FETCHES, RAW_PRODUCTS
from shelfstar.plans.crawl import layout
from shelfstar.sql_forms import build_sql_form
from tests.support.plain_pages import ElementTree
from tests.support.tables import read_rows, run_sql, write_tables


class ReferenceArchive:
    """An archive's fetches, parsed pages, and traversal ``steps`` in visit order.

    A step has a ``kind`` (home, listing or product), a ``url`` and that URL's ``page`` or None.
    """

    def __init__(self, location: str) -> None:
        self.crawls = sorted(
            read_rows(location, CRAWLS),
            key=lambda crawl: (crawl["started_at"], crawl["crawl_id"]),
        )
        fetches_by_id = {
            row["fetch_id"]: row for row in read_rows(location, PAGE_FETCHES)
        }
        self.fetches = [fetches_by_id[fetch_id] for fetch_id in sorted(fetches_by_id)]
        self.answers = _validate_pages(
            [_parse_fetch(row) for row in self.fetches if row["body"] is not None]
        )
        self.pages = {
            (row["crawl_id"], row["url"]): row for row in reversed(self.answers)
        }
        self.steps = [step for crawl in self.crawls for step in self._walk(crawl)]

    def steps_of(self, kind: str) -> list[dict]:
        """Return the traversal steps of the given kind."""
        return [step for step in self.steps if step["kind"] == kind]

    def menu_entries(self) -> list[dict]:
        """Return the category menu entries of all crawls, in visit order."""
        first_listings = (
            step for step in self.steps_of("listing") if step["page_depth"] == 0
        )
        return [{**step, "name": step["category_name"]} for step in first_listings]

    def loadable(self) -> list[dict]:
        """Return one row per visit to a valid product page, with its category, in visit order."""
        return [
            step | step["page"]
            for step in self.steps_of("product")
            if step["reason"] is None
        ]

    def _walk(self, crawl: dict) -> Iterator[dict]:
        def visit(kind: str, url: str, **context: object) -> dict:
            page = self.pages.get((crawl["crawl_id"], url))
            validation_error = page["reason"] if page and kind == "product" else None
            reason = validation_error if page else "no_page"
            return {
                **crawl,
                **context,
                "kind": kind,
                "url": url,
                "page": page,
                "reason": reason,
            }

        base_url = crawl["base_url"]
        yield (home := visit("home", base_url))
        for cat_pos, (name, href) in enumerate(
            home["page"]["menu"] if home["page"] else ()
        ):
            listing_urls = [base_url + href]
            for depth in count():
                context = {
                    "cat_pos": cat_pos,
                    "page_depth": depth,
                    "category_name": name,
                }
                yield (listing := visit("listing", listing_urls[-1], **context))
                page = listing["page"] or {"products": [], "next": None}
                for link_pos, path in enumerate(page["products"]):
                    yield visit(
                        "product", base_url + path, link_pos=link_pos, **context
                    )
                if page["next"] is None:
                    break
                listing_urls.append(
                    listing_urls[0].replace(FIRST_LISTING_PAGE, "") + page["next"]
                )
                if listing_urls.count(listing_urls[-1]) > 1:
                    break


get_reference_archive = cache(ReferenceArchive)


def _parse_fetch(fetch: dict) -> dict:
    html = fetch["body"].decode("utf-8", "replace")
    tree = ElementTree(html)

    def extract_links(selector: str) -> list[tuple[str, str | None]]:
        return [
            (link.text, link.attributes.get("href")) for link in tree.select(selector)
        ]

    rating_classes = [
        element.attributes["class"].split()
        for element in tree.select(layout.RATING.selector)
    ]
    return {
        **fetch,
        "html": html,
        "menu": [
            (name, href)
            for name, href in extract_links(layout.MENU.selector)
            if href is not None
        ],
        "products": [
            PRODUCT_PATH_PREFIX + href.replace(RELATIVE_LINK_PREFIX, "")
            for _, href in extract_links(layout.PRODUCT_LINKS.selector)
            if href is not None
        ],
        "next": next(
            (href for _, href in extract_links(layout.NEXT_LINK.selector)), None
        ),
        "title": tree.first_text(layout.TITLE.selector),
        "description": tree.first_text(layout.DESCRIPTION.selector),
        "rating_class": " ".join(rating_classes[0]) if rating_classes else None,
        "attrs": [
            (tree.first_text("th", row), tree.first_text("td", row))
            for row in tree.select(layout.ATTRIBUTE_ROWS.selector)
        ],
    }


def _validate_pages(pages: list[dict]) -> list[dict]:
    """Cast and validate the extracted fields using the SQL version of the cleaning rules."""
    records = [{**page, "record_id": page["fetch_id"]} for page in pages]
    with TemporaryDirectory() as tmp_dir:
        location = write_tables(Path(tmp_dir), {RAW_PRODUCTS: records})
        validated_by_id = {
            row["record_id"]: row
            for row in run_sql(location, build_sql_form("validated_records"))
        }
    columns = ("upc", "reason", *BOOK_FIELDS)
    return [
        {**page, **{name: validated_by_id[page["fetch_id"]][name] for name in columns}}
        for page in pages
    ]
