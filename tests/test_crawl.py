"""Test extraction, navigation and monitoring against the in-memory reference implementation."""

from collections import Counter
from itertools import pairwise

from shelfstar.model import WEB_PAGES
from shelfstar.plans.crawl import monitoring, navigation, pages
from tests.support.awkward import LARGE_ID
from tests.support.plain_archive import get_reference_archive
from tests.support.plain_pages import ElementTree
from tests.support.samples import SHOP_URL
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def test_decode_pages(spark, location):
    assert_same_rows(
        pages.decode_pages(spark, location),
        get_reference_archive(location).pages.values(),
    )


def test_extract_products(spark, location):
    expected = [
        {**page, "attribute_rows": len(page["attrs"])}
        for page in get_reference_archive(location).pages.values()
    ]
    assert_same_rows(pages.extract_products(spark, location), expected)


def test_extract_attribute_rows(spark, location):
    expected = [
        {**page, "row_pos": pos, "k": k, "v": v}
        for page in get_reference_archive(location).pages.values()
        for pos, (k, v) in enumerate(page["attrs"])
    ]
    assert_same_rows(pages.extract_attribute_rows(spark, location), expected)


def test_element_text(spark, location):
    expected = [
        {**page, "selector": selector, "pos": pos, "text": element.text}
        for page in read_rows(location, WEB_PAGES)
        for selector in ("h1", "nav ul li a")
        for pos, element in enumerate(ElementTree(page["html"] or "").select(selector))
    ]
    assert_same_rows(pages.element_text(spark, location), expected)


def test_element_text_accepts_custom_selectors(spark, awkward_tables):
    assert collect_rows(pages.element_text(spark, awkward_tables, ["h1 b"])) == [
        (1, "h1 b", 0, "tin")
    ]


def test_extract_categories(spark, location):
    expected = get_reference_archive(location).menu_entries()
    assert_same_rows(navigation.extract_categories(spark, location), expected)


def test_extract_product_links(spark, location):
    archive = get_reference_archive(location)
    base_urls = {crawl["crawl_id"]: crawl["base_url"] for crawl in archive.crawls}
    expected = [
        {**page, "link_pos": pos, "book_url": base_urls[page["crawl_id"]] + path}
        for page in archive.pages.values()
        if page["crawl_id"] in base_urls
        for pos, path in enumerate(page["products"])
    ]
    assert_same_rows(navigation.extract_product_links(spark, location), expected)


def test_walk_pagination(spark, location):
    listings = get_reference_archive(location).steps_of("listing")
    expected = [{**step, "found": step["page"] is not None} for step in listings]
    assert_same_rows(navigation.walk_pagination(spark, location), expected)


def test_next_links_resolve_against_first_listing_url(spark, awkward_tables):
    listings_df = navigation.walk_pagination(spark, awkward_tables).filter(
        f"crawl_id = {LARGE_ID}"
    )
    chains = {}
    for name, url in collect_rows(
        listings_df.orderBy("cat_pos", "page_depth"), "category_name", "url"
    ):
        chains.setdefault(name, []).append(url.removeprefix(SHOP_URL))

    assert chains["Same pages"] == [
        "travel/index.html",
        "travel/2.html",
        "travel/far/index.html",
    ]
    assert chains["Nested"] == ["travel/far/index.html", "travel/far/2.html"]
    assert chains["Inner index"] == ["index.html/x/index.html", "/x/2.html"]
    assert chains["No index"] == ["list?c=1&p=", "list?c=1&p=2"]
    assert chains["Poetry"] == ["poetry/index.html"]


def test_crawl_sightings(spark, location):
    expected = [
        {**step, "book_url": step["url"], "has_page": step["page"] is not None}
        for step in get_reference_archive(location).steps_of("product")
    ]
    assert_same_rows(navigation.crawl_sightings(spark, location), expected)


def test_listing_chain_ends(spark, location):
    chains = {}
    for step in get_reference_archive(location).steps_of("listing"):
        chains.setdefault((step["crawl_id"], step["cat_pos"]), []).append(step)

    expected = []
    for steps in chains.values():
        last_step, fetched_pages = steps[-1], [
            step["page"] for step in steps if step["page"]
        ]
        end_reason = last_step["page"] and (
            "last_page" if last_step["page"]["next"] is None else "loop"
        )
        counts = {
            "pages": len(fetched_pages),
            "products": sum(len(page["products"]) for page in fetched_pages),
        }
        end_fields = {
            "last_url": last_step["url"],
            "ending": end_reason or "missing_page",
        }
        expected.append(last_step | counts | end_fields)
    assert_same_rows(monitoring.listing_chain_ends(spark, location), expected)


def test_missing_pages(spark, location):
    archive = get_reference_archive(location)
    attempt_counts = Counter(
        (fetch["crawl_id"], fetch["url"]) for fetch in archive.fetches
    )
    missing_counts = Counter(
        (s["crawl_id"], s["kind"], s["url"]) for s in archive.steps if not s["page"]
    )
    expected = [
        {
            "crawl_id": crawl_id,
            "kind": kind,
            "url": url,
            "needed": n,
            "attempts": attempt_counts[crawl_id, url],
        }
        for (crawl_id, kind, url), n in missing_counts.items()
    ]
    assert_same_rows(monitoring.missing_pages(spark, location), expected)


def test_unreached_pages(spark, location):
    archive = get_reference_archive(location)
    visited = {(step["crawl_id"], step["url"]) for step in archive.steps}
    expected = [page for key, page in archive.pages.items() if key not in visited]
    assert_same_rows(monitoring.unreached_pages(spark, location), expected)


def test_crawl_changes(spark, location):
    archive = get_reference_archive(location)
    offers = {}
    for page in sorted(archive.pages.values(), key=lambda page: page["fetch_id"]):
        if page["reason"] is None:
            offer = (page["price_no_tax"] + page["tax"], page["stock"])
            offers.setdefault(page["crawl_id"], {}).setdefault(page["upc"], offer)

    expected = []
    for previous, current in pairwise(
        sorted(archive.crawls, key=lambda crawl: crawl["base_url"])
    ):
        if previous["base_url"] != current["base_url"]:
            continue
        old_offers, new_offers = offers.get(previous["crawl_id"], {}), offers.get(
            current["crawl_id"], {}
        )
        for upc in {upc for upc, _ in old_offers.items() ^ new_offers.items()}:
            change_type = (
                "added"
                if upc not in old_offers
                else "removed" if upc not in new_offers else "changed"
            )
            expected.append(
                {
                    **current,
                    "upc": upc,
                    "previous_crawl_id": previous["crawl_id"],
                    "change_type": change_type,
                }
                | dict(
                    zip(("old_total", "old_stock"), old_offers.get(upc, (None, None)))
                )
                | dict(
                    zip(("new_total", "new_stock"), new_offers.get(upc, (None, None)))
                )
            )
    assert_same_rows(monitoring.crawl_changes(spark, location), expected)
