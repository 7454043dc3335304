"""Builders for pages, fetches and scraped records. All shops and books are fictional."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

SHOP_URL = "https://shop.example/"


def at(day: int, second: int = 0) -> datetime:
    """Return a UTC timestamp for the given day and second, where day 1 is 1 April 2024."""
    return datetime(2024, 4, 1, tzinfo=UTC) + timedelta(days=day - 1, seconds=second)


def attributes(
    upc: str,
    price: str = "£10.00",
    tax: str = "£0.00",
    availability: str = "In stock (5 available)",
    reviews: str = "0",
) -> list[tuple[str, str]]:
    """Build a product's five attribute rows."""
    return [
        ("UPC", upc),
        ("Price (excl. tax)", price),
        ("Tax", tax),
        ("Availability", availability),
        ("Number of reviews", reviews),
    ]


def make_record(record_id: int, attrs: list | None, **overrides: object) -> dict:
    """Build a scraped record from ``attrs``, valid defaults and any column ``overrides``."""
    return {
        "record_id": record_id,
        "seen_at": at(1, record_id),
        "host": "shop.example",
        "category_name": "Travel",
        "category_url": f"{SHOP_URL}travel/index.html",
        "url": f"{SHOP_URL}catalogue/{record_id}",
        "title": f"Book {record_id}",
        "rating_class": "star-rating Three",
        "attrs": attrs,
        **overrides,
    }


def home_page(*links: tuple[str, str | None]) -> str:
    """Build a home page with a category menu of the given ``(name, href)`` links."""
    items = "".join(f"<li>{_link(href, name)}</li>" for name, href in links)
    return f'<div class="side_categories"><ul><li>{_link("all.html", "All")}<ul>{items}</ul></div>'


def listing_page(*products: str | None, next_page: str | None = None) -> str:
    """Build a listing page with links to the given products and an optional next page."""
    product_cards = "".join(
        f'<article class="product_pod"><h3>{_link(name and f"../../../{name}", "…")}</h3></article>'
        for name in products
    )
    return (
        product_cards
        if next_page is None
        else f'{product_cards}<li class="next">{_link(next_page, "next")}</li>'
    )


def product_page(title: str, upc: str, **overrides: str) -> str:
    """Build a product page, forwarding ``overrides`` to ``attributes``."""
    rows = "".join(
        f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in attributes(upc, **overrides)
    )
    return (
        f'<h1>{title}</h1><p class="star-rating Three"></p>'
        f'<div id="product_description"></div><p>About {title}.</p>'
        f'<table class="table table-striped">{rows}</table>'
    )


def fetches(
    crawl_id: int,
    first_fetch_id: int,
    pages: Mapping[str, str | bytes | None],
    base_url: str = SHOP_URL,
) -> list[dict]:
    """Build one fetch row per path under ``base_url``. A page of None represents a failed fetch."""
    return [
        {
            "fetch_id": first_fetch_id + index,
            "crawl_id": crawl_id,
            "host": base_url.split("/")[2],
            "url": base_url + path,
            "fetched_at": at(1, 900 * index),
            "status": 503 if page is None else 200,
            "plain_http": False,
            "body": page.encode() if isinstance(page, str) else page,
        }
        for index, (path, page) in enumerate(pages.items())
    ]


def _link(href: str | None, text: str) -> str:
    return f"<a>{text}</a>" if href is None else f'<a href="{href}">{text}</a>'
