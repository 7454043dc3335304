"""Test audit and history queries on small synthetic datasets with hand-computed results."""

from datetime import UTC, date
from functools import partial

import pytest

from shelfstar.cli import main
from shelfstar.model import (
    BOOK,
    BOOK_CATEGORY,
    CATEGORY,
    DIM_BOOK,
    DIM_CATEGORY,
    FACT_BOOK,
    PAGE_FETCHES,
    RAW_PRODUCTS,
)
from shelfstar.operators.runs import collapse_runs
from shelfstar.plans.records import sightings
from shelfstar.plans.records.snapshots import STOCK_SNAPSHOTS, write_stock_snapshots
from shelfstar.queries import QUERIES
from shelfstar.sources import ParquetStore
from tests.support.samples import SHOP_URL, at, attributes, fetches, make_record
from tests.support.tables import collect_rows, write_tables

STAR = {
    DIM_CATEGORY: [(1, 1, "Maps"), (2, 2, "Verse"), (3, 3, "Empty")],
    DIM_BOOK: [
        (key, key, None, title) for key, title in enumerate(["A", "A", "B", "B", "b"])
    ],
    FACT_BOOK: [
        (1, 0, 1, "9.00", "1.00", 2, 3, 5),
        (2, 0, 1, "99.00", "1.00", 9, 9, 1),
        (3, 1, 2, "4.00", "0.00", None, None, None),
        (4, 2, 1, "20.00", "0.00", 1, 4, 5),
        (5, 2, 2, "30.00", "0.00", 1, 0, 2),
    ],
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, tables):
        return sorted(
            collect_rows(QUERIES[name](spark, write_tables(tmp_path, tables)))
        )

    return run_query


def make_offer(record_id, price, stock=5, upc="u1", **overrides):
    return make_record(
        record_id,
        attributes(upc, price, availability=f"({stock} available)"),
        **overrides,
    )


def test_price_outliers_differ_from_lower_median_by_more_than_10x(answer):
    totals = ["0.99", "1.00", "10.00", "20.00", "100.00", "100.01"]
    facts = [(fact_id, 7, 1, total, "0.00") for fact_id, total in enumerate(totals)]
    assert answer("price_outliers", {FACT_BOOK: facts}) == [
        (0, 7, 1, "0.99", "10.00", "low"),
        (5, 7, 1, "100.01", "10.00", "high"),
    ]


@pytest.mark.parametrize("small_group_rows", [1, 100], ids=["by_joins", "by_window"])
def test_price_history_creates_new_version_when_price_reverts(
    answer, monkeypatch, small_group_rows
):
    collapse_with_threshold = partial(collapse_runs, small_group_rows=small_group_rows)
    monkeypatch.setattr(sightings, "collapse_runs", collapse_with_threshold)
    observations = [(1, "5", 1), (1, "5", 1), (2, "5", 2), (4, "5", 3), (3, "6", 3)]
    records = [
        make_offer(record_id, price, seen_at=at(day))
        for record_id, price, day in observations
    ]
    versions = [
        (version, price, start.astimezone(UTC), end and end.astimezone(UTC), count)
        for _, _, version, price, _, start, end, count in answer(
            "price_history", {RAW_PRODUCTS: records}
        )
    ]
    assert versions == [
        (1, "5.00", at(1), at(3), 2),
        (2, "6.00", at(3), at(3), 1),
        (3, "5.00", at(3), None, 1),
    ]


def test_cheapest_shop_uses_latest_offers_in_stock_and_keeps_ties(answer):
    offers = [("a", "1", 5), ("a", "7", 2), ("b", "7", 3), ("c", "9", 1)]
    offers += [("sold-out", "2", 0), ("unpriced", "", 4)]
    records = [
        make_offer(record_id, price, stock, host=host, seen_at=at(1))
        for record_id, (host, price, stock) in enumerate(offers)
    ]
    assert answer("cheapest_shop_per_book", {RAW_PRODUCTS: records}) == [
        ("u1", "a", "7.00", 2, 3, "9.00"),
        ("u1", "b", "7.00", 3, 3, "9.00"),
    ]


def test_shared_title_is_merged_only_if_no_book_has_multiple_categories(answer):
    assert answer("shared_titles", STAR) == [
        ("A", 2, 2, 1, True),
        ("B", 2, 2, 2, False),
    ]


def test_stock_value_counts_book_in_each_category_but_once_in_total(answer):
    assert answer("stock_value_by_category", STAR) == [
        (1, "Maps", 2, 3, "40.00", "40.00"),
        (2, "Verse", 2, 1, "30.00", "40.00"),
        (3, "Empty", 0, 0, "0.00", "40.00"),
    ]


def test_rating_profile_uses_first_facts_and_treats_null_as_zero(answer):
    assert answer("rating_profile", STAR) == [
        (1, 5, "Maps", 2, 1.0, 7, 15.0),
        (2, 0, "Verse", 1, 0.5, 0, 4.0),
        (2, 2, "Verse", 1, 0.5, 0, 30.0),
    ]


def test_category_overlap_counts_book_in_each_category_pair(answer):
    links = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (4, 1), (5, 4)]
    assert answer("category_overlap", {BOOK_CATEGORY: links}) == [
        (1, 2, 2, 4, 2, 0.5),
        (1, 3, 1, 4, 1, 0.25),
        (2, 3, 1, 2, 1, 0.5),
    ]


def test_attribute_headers_are_counted_per_record(answer):
    duplicate_record = make_record(1, [("UPC", "a"), ("UPC", ""), (None, "x")])
    records = [
        duplicate_record,
        duplicate_record,
        make_record(2, [("UPC", "b"), ("Upc", None)]),
        make_record(3, None),
    ]
    assert answer("attribute_census", {RAW_PRODUCTS: records}) == [
        ("shop.example", "UPC", 2, 1, 1, 3, True),
        ("shop.example", "Upc", 1, 0, 1, 3, False),
    ]


@pytest.fixture
def archive():
    initial_fetches = fetches(
        1, 1, {"a": "", "b": None, "c": None, "d": b"caf\xe9", "e": "gone"}
    )
    initial_fetches[2] |= {"status": None}
    initial_fetches[4] |= {"status": 404, "plain_http": True}
    return {
        PAGE_FETCHES: [
            *initial_fetches,
            *initial_fetches,
            *fetches(1, 6, {"a": "é", "b": "b", "e": "back"}),
        ]
    }


def test_fetch_health_counts_each_fetch_once(answer, archive):
    assert answer("fetch_health", archive) == [(1, 8, 5, 1, 1, 1, 1, 1, 15)]


def test_encoding_damage_counts_only_invalid_utf8(answer, archive):
    assert answer("encoding_damage", archive) == [("shop.example", None, 6, 1)]


def test_empty_or_error_body_shadows_later_fetch_but_null_body_does_not(
    answer, archive
):
    expected = [(1, f"{SHOP_URL}a", 1, 200, 6), (1, f"{SHOP_URL}e", 5, 404, 8)]
    assert answer("shadowed_pages", archive) == expected


def test_prices_are_grouped_by_format_pattern(answer):
    records = [
        make_offer(record_id, price)
        for record_id, price in enumerate(["£1.50", "£20.05", "1.2.3"])
    ]
    formats = answer("value_formats", {RAW_PRODUCTS: records + records})
    price_formats = [row[2:] for row in formats if row[1] == "price_no_tax"]
    assert price_formats == [("9.9.9", 1, 1), ("£9.9", 2, 0)]


def test_conflicting_upcs_breaks_title_frequency_ties_by_first_occurrence(answer):
    records = [
        make_offer(record_id, "1", title=title)
        for record_id, title in enumerate("CBAAB")
    ]
    records.append(make_offer(9, "1", upc="u2"))
    assert answer("conflicting_upcs", {RAW_PRODUCTS: records}) == [
        ("u1", 3, 5, "C", "B")
    ]


def test_interrupted_atomic_load_is_not_visible_and_retry_inserts_once(answer):
    store = {
        CATEGORY: [(4, "New")],
        BOOK: [(9, "u9", None, None, "2.00", "0.50", None, 2)],
        BOOK_CATEGORY: [(9, 3), (9, 4), (9, 4)],
    }
    assert answer("star_load_atomic", STAR | store) == [
        ("committed", 1, "Maps", 3, "940.00", 6, 8),
        ("committed", 2, "Verse", 2, "30.00", 6, 8),
        ("committed", 3, "Empty", 1, "5.00", 6, 8),
        ("committed", 4, "New", 2, "10.00", 6, 8),
        ("stopped", 1, "Maps", 3, "940.00", 5, 5),
        ("stopped", 2, "Verse", 2, "30.00", 5, 5),
        ("stopped", 3, "Empty", 0, "0.00", 5, 5),
    ]


def test_stock_snapshots_forward_fill_offers_until_next_observation(spark, tmp_path):
    records = [
        make_offer(1, "10", 3, seen_at=at(1)),
        make_offer(2, "1", 1, "u2", seen_at=at(2)),
        make_offer(3, "99", 9, seen_at=at(9), category_name="Verse"),
        make_offer(4, "10", 0, seen_at=at(9)),
    ]
    store = ParquetStore(
        spark, write_tables(tmp_path, {RAW_PRODUCTS: records + records})
    )
    write_stock_snapshots(store.read(RAW_PRODUCTS), store)
    assert sorted(collect_rows(store.read(STOCK_SNAPSHOTS))) == [
        (date(2024, 4, 1), "Travel", 1, 0, 3, "30.00", "30.00"),
        (date(2024, 4, 2), "Travel", 2, 0, 4, "31.00", "30.00"),
        (date(2024, 4, 9), "Travel", 2, 1, 1, "1.00", "1.00"),
        (date(2024, 4, 9), "Verse", 1, 1, 0, "0.00", "0.00"),
    ]
    files_before_rerun = sorted(tmp_path.rglob("*"))
    main(["snapshots", f"--records={tmp_path}", f"--output={tmp_path}"])
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
