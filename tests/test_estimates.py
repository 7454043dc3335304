"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from shelfstar.model import DIM_BOOK, DIM_CATEGORY, FACT_BOOK
from shelfstar.plans.analysis import estimates
from shelfstar.sql_forms import build_sql_form
from tests.support.tables import run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write a star schema whose cardinality is far too high for the sketches to be exact."""
    book_ids = range(120_000)
    titles = (
        f"C{n % 1500}" if n % 150 == 0 else "" if n % 3 == 1 else f"T{n}"
        for n in book_ids
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        {
            DIM_CATEGORY: [(0, 0, "Large"), (1, 1, "Small")],
            DIM_BOOK: [
                (n, n, None, "Late" if n >= 119_760 else t)
                for n, t in zip(book_ids, titles)
            ],
            FACT_BOOK: [
                (n, n, int(n % 10 == 0), n * 7919 % 50_000, "0.25") for n in book_ids
            ],
        },
    )


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def star(request):
    return request.getfixturevalue(f"{request.param}_tables")


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_books_and_titles(spark, star):
    exact = run_sql(
        star,
        """SELECT category_key, name, count(*) AS facts,
                count(DISTINCT book_key) AS books, count(DISTINCT title) AS titles
           FROM fact_book JOIN dim_book USING (book_key) JOIN dim_category USING (category_key)
           GROUP BY ALL ORDER BY ALL""",
    )
    assert sorted(estimates.approx_titles_per_category(spark, star).collect()) == [
        (
            row["category_key"],
            row["name"],
            row["facts"],
            approx_estimate(row["books"]),
            approx_estimate(row["titles"]),
        )
        for row in exact
    ]


def test_price_quantiles(spark, star):
    exact = run_sql(
        star,
        """SELECT category_key, list_sort(list(price_no_tax + tax)) AS totals
           FROM fact_book JOIN dim_category USING (category_key)
           WHERE price_no_tax + tax IS NOT NULL GROUP BY ALL""",
    )
    totals_by_category = {row["category_key"]: row["totals"] for row in exact}
    rows = sorted(estimates.approx_price_quantiles(spark, star).collect())

    assert [row[:2] for row in rows] == sorted(
        product(totals_by_category, estimates.PERCENTILES)
    )
    assert rows == sorted(rows, key=lambda row: (row.category_key, row.price))
    for row in rows:
        sorted_totals = totals_by_category[row.category_key]
        assert row.priced_facts == len(sorted_totals) and row.price in sorted_totals
        assert (
            bisect_left(sorted_totals, row.price)
            <= (row.pct + 1) / 100 * len(sorted_totals) + 1
        )
        assert (
            bisect_right(sorted_totals, row.price)
            >= (row.pct - 1) / 100 * len(sorted_totals) - 1
        )


def test_frequent_titles(spark, star):
    exact = run_sql(
        star,
        """SELECT title, count(*) AS books, sum(count(*)) OVER () AS titled
           FROM dim_book WHERE title IS NOT NULL GROUP BY title QUALIFY books * 1000 > titled""",
    )
    actual = estimates.approx_frequent_titles(spark, star).collect()
    assert sorted(actual) == sorted(tuple(row.values()) for row in exact)


def test_daily_and_cumulative_distinct_books(spark, location):
    exact = run_sql(
        location,
        f"""WITH seen AS (
                SELECT record_id, upc, timezone('UTC', seen_at)::DATE AS day
                FROM raw_products JOIN ({build_sql_form("pivot_attributes")}) USING (record_id)
                WHERE upc IS NOT NULL)
            SELECT day, count(DISTINCT record_id) AS records, count(DISTINCT upc) AS books,
                (SELECT count(DISTINCT upc) FROM seen WHERE day <= today.day) AS so_far
            FROM seen AS today GROUP BY day ORDER BY day""",
    )
    assert sorted(estimates.approx_books_seen(spark, location).collect()) == [
        (
            row["day"],
            row["records"],
            approx_estimate(row["books"]),
            approx_estimate(row["so_far"]),
        )
        for row in exact
    ]
