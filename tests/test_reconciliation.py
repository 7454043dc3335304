"""Reconciliation reuses shuffles only when safe and reports the same issues either way."""

import re
from collections import Counter

import pytest

from shelfstar.model import BOOK, BOOK_CATEGORY, DIM_BOOK, DIM_CATEGORY, FACT_BOOK
from shelfstar.plans.quality import warehouse
from shelfstar.plans.quality.warehouse import reconcile_store_star
from tests.support.tables import collect_rows, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")

BOOKS = range(200)
ALL_IN_ONE_CATEGORY = {
    BOOK: [(n, f"u{n}") for n in BOOKS],
    BOOK_CATEGORY: [(n, 1) for n in BOOKS],
    DIM_BOOK: [(n, n) for n in BOOKS],
    DIM_CATEGORY: [(1, 1)],
    FACT_BOOK: [(n, n, 1) for n in BOOKS],
}


@pytest.mark.parametrize(
    ("more", "shuffled_by_pair"),
    [
        pytest.param({}, [], id="even"),
        pytest.param(
            {FACT_BOOK: [(200 + n, None, 1) for n in BOOKS]}, [], id="keyless_facts"
        ),
        pytest.param(
            {FACT_BOOK: [(200 + n, 7, n) for n in BOOKS]}, ["book_key"], id="hot_facts"
        ),
        pytest.param(
            {BOOK_CATEGORY: [(7, 2 + n) for n in BOOKS]}, ["book_id"], id="hot_links"
        ),
        pytest.param(
            {DIM_BOOK: [(200 + n, 7) for n in BOOKS]}, ["book_id"], id="hot_dimension"
        ),
        pytest.param(
            {FACT_BOOK: [(n, n % 200, 1) for n in range(200, 800)]},
            ["book_key"],
            id="four_loads",
        ),
    ],
)
def test_only_skewed_or_duplicated_inputs_are_shuffled_by_composite_key(
    spark, tmp_path, capsys, more, shuffled_by_pair
):
    write_tables(tmp_path, ALL_IN_ONE_CATEGORY)
    reconcile_store_star(spark, write_tables(tmp_path, more)).explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"hashpartitioning\((book_\w+)#\w+, category_", plan)
        == shuffled_by_pair
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize("shared", [True, False])
def test_handles_null_keys_duplicates_and_orphaned_rows(
    spark, tmp_path, monkeypatch, shared
):
    monkeypatch.setattr(warehouse, "can_share_shuffle", lambda *_: shared)
    # These synthetic rows intentionally violate the table constraints.
    tables = {
        BOOK: [
            (1, "u1"),
            (2, "u2", None, None, "1.00"),
            (2, "u2"),
            (3, "u3"),
            (3, "u3"),
            (None,),
        ],
        BOOK_CATEGORY: [
            (1, 5),
            (1, 5),
            (1, 6),
            (1, None),
            (2, 5),
            (9, 5),
            (9, 6),
            (None, 5),
        ],
        DIM_BOOK: [(10, 1), (20, 2), (20, 2), (30, 3), (40, None), (90, 9), (None, 1)],
        DIM_CATEGORY: [(50, 5), (60, 6), (70, None)],
        FACT_BOOK: [
            (1, 10, 50),
            (None, 10, 60),
            (2, 10, 70),
            (3, 20, 50),
            (4, 30, 50),
            (5, 40, 50),
            (6, 90, 50),
            (7, None, 50),
            (8, 10, None),
            (9, 11, 50),
        ],
    }
    expected = [
        (1, 6, "missing_in_star", 1),
        (1, None, "missing_in_star", 0),
        (1, None, "missing_in_store", 1),
        (2, 5, "values_differ", 2),
        (2, 5, "repeated", 2),
        (3, 5, "missing_in_store", 1),
        (9, 5, "missing_in_store", 1),
        (None, 5, "missing_in_store", 1),
    ]
    issues_df = reconcile_store_star(spark, write_tables(tmp_path, tables))
    assert Counter(collect_rows(issues_df)) == Counter(expected)
