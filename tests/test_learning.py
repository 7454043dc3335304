"""Models outperform naive baselines on held-out books, without target leakage."""

from collections import Counter
from math import exp, isfinite, log
from random import Random
from statistics import mean, median

import pytest

from shelfstar.model import BOOK, BOOK_CATEGORY, CATEGORY
from shelfstar.plans.learning.categories import suggest_categories
from shelfstar.plans.learning.prices import estimate_missing_prices
from tests.support.awkward import LARGE_ID
from tests.support.tables import read_rows, collect_rows, write_tables


@pytest.fixture(scope="module")
def suggestions(spark, sample_tables):
    return sorted(collect_rows(suggest_categories(spark, sample_tables)))


@pytest.fixture(scope="module")
def estimates(spark, sample_tables):
    return sorted(collect_rows(estimate_missing_prices(spark, sample_tables)))


@pytest.fixture(scope="module")
def labels(sample_tables):
    category_ids = {row["category_id"] for row in read_rows(sample_tables, CATEGORY)}
    links = read_rows(sample_tables, BOOK_CATEGORY)
    return {
        tuple(link.values()) for link in links if link["category_id"] in category_ids
    }


def test_suggestions_outperform_majority_class_baseline(suggestions, labels):
    (majority_class, _), *_ = Counter(
        category for book, category in labels if book % 5
    ).most_common()
    held_out = [
        (book, category) for book, is_held_out, category in suggestions if is_held_out
    ]
    num_correct = sum(pair in labels for pair in held_out)
    assert num_correct > 3 * sum(
        (book, majority_class) in labels for book, _ in held_out
    )


def test_suggestions_ignore_held_out_labels(
    spark, sample_tables, suggestions, labels, tmp_path
):
    dummy_label = min(category for _, category in labels)
    tables = {
        table: read_rows(sample_tables, table)[::-1] for table in (BOOK, CATEGORY)
    }
    tables[BOOK_CATEGORY] = {
        (book, category if book % 5 else dummy_label) for book, category in labels
    }
    assert (
        sorted(collect_rows(suggest_categories(spark, write_tables(tmp_path, tables))))
        == suggestions
    )


def test_classifies_hundreds_of_categories_with_overlapping_vocabulary(spark, tmp_path):
    rng = Random(1)
    vocabulary = [f"word{i}" for i in range(60)]
    texts = [" ".join(rng.sample(vocabulary, 5)) for _ in range(400)]
    links = [(book, book // 20) for book in range(20 * len(texts))]
    tables = {
        CATEGORY: [(category, str(category)) for category in range(len(texts))],
        BOOK: [(book, str(book), None, texts[category]) for book, category in links],
        BOOK_CATEGORY: links,
    }
    predictions = collect_rows(
        suggest_categories(spark, write_tables(tmp_path, tables))
    )
    assert mean(category == book // 20 for book, _, category in predictions) > 0.99


def test_suggestions_for_edge_case_books(spark, awkward_tables):
    assert sorted(collect_rows(suggest_categories(spark, awkward_tables))) == [
        (5, False, 1),
        (LARGE_ID, False, 1),
    ]


def test_orphaned_link_is_excluded_from_training(spark, tmp_path):
    tables = {
        CATEGORY: [(1, "Travel")],
        BOOK: [(5, "u5")],
        BOOK_CATEGORY: [(5, 1), (6, 1)],
    }
    assert collect_rows(suggest_categories(spark, write_tables(tmp_path, tables))) == [
        (5, True, None)
    ]


def test_estimates_outperform_median_price_baseline(sample_tables, estimates):
    books = read_rows(sample_tables, BOOK)
    prices = {book["book_id"]: float(book["price_no_tax"] or 0) for book in books}
    train_prices = {
        book: price for book, price in prices.items() if price > 0 and book % 5
    }
    assert [row[:2] for row in estimates] == sorted(
        (book, price > 0) for book, price in prices.items() if book not in train_prices
    )
    assert all(isfinite(estimate) and estimate > 0 for *_, estimate in estimates)

    eval_pairs = [
        (estimate, prices[book])
        for book, is_held_out, estimate in estimates
        if is_held_out
    ]
    median_price = median(train_prices.values())
    error = mean(abs(log(estimate / price)) for estimate, price in eval_pairs)
    assert error < 0.6 * mean(abs(log(median_price / price)) for _, price in eval_pairs)


def test_estimates_handle_thousands_of_categories_and_a_rare_expensive_one(
    spark, tmp_path
):
    rng = Random(1)
    base_prices = [5000.0, *(exp(rng.gauss(3, 0.5)) for _ in range(2500))]
    links = [
        (book, max(book // 15 - 10, 0)) for book in range(15 * (len(base_prices) + 10))
    ]
    books = [
        (
            book,
            str(book),
            None,
            None,
            f"{base_prices[category] * exp(rng.gauss(0, 0.1)):.2f}",
        )
        for book, category in links
    ]
    location = write_tables(tmp_path, {BOOK: books, BOOK_CATEGORY: links})
    prices = {
        book: price
        for book, _, price in collect_rows(estimate_missing_prices(spark, location))
    }
    assert (
        mean(
            abs(log(price / base_prices[links[book][1]]))
            for book, price in prices.items()
        )
        < 0.08
    )
    assert prices[0] == pytest.approx(5000, rel=0.15)


def test_estimates_ignore_tax_and_held_out_prices(
    spark, sample_tables, estimates, tmp_path
):
    books = [
        {
            **book,
            "tax": 7,
            "price_no_tax": price and price * (1 if book["book_id"] % 5 else 9),
        }
        for book in read_rows(sample_tables, BOOK)
        for price in [book["price_no_tax"]]
    ]
    tables = {BOOK: books, BOOK_CATEGORY: read_rows(sample_tables, BOOK_CATEGORY)}
    actual = sorted(
        collect_rows(estimate_missing_prices(spark, write_tables(tmp_path, tables)))
    )
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in estimates])


@pytest.mark.parametrize(
    ("price", "estimate"), [("0.00", None), ("8.00", pytest.approx(8))]
)
def test_estimates_with_zero_or_one_training_row(spark, tmp_path, price, estimate):
    books = [(1, "u1", None, None, price), (5, "u5", "Atlas", None, "3.00"), (6, "u6")]
    location = write_tables(tmp_path, {BOOK: books, BOOK_CATEGORY: []})
    rows = sorted(collect_rows(estimate_missing_prices(spark, location)))
    assert rows[-2:] == [(5, True, estimate), (6, False, estimate)]
