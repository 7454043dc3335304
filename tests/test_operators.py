"""Compare distributed operators with plain Python equivalents on skewed data."""

import random
from itertools import accumulate, groupby, pairwise
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfstar.operators import joins
from shelfstar.operators.components import find_connected_components
from shelfstar.operators.medians import lower_medians
from shelfstar.operators.numbering import (
    number_rows,
    with_offset_row,
    with_running_total,
)
from shelfstar.operators.runs import collapse_runs
from shelfstar.operators.winners import first_per_key, last_per_key
from tests.support.tables import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(7)
ROWS = sorted(
    (_rng.choice("aaaaabcd"), step, _rng.randrange(40)) for step in range(400)
)
GROUPS = {name: list(rows) for name, rows in groupby(ROWS, key=lambda row: row[0])}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS[::-1], "team string, step int, value int")


@pytest.mark.parametrize("parts", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(rows, parts):
    numbered_df = number_rows(
        rows.repartition(parts), ["team", "step"], "n", after=2**62
    )
    assert sorted(collect_rows(numbered_df)) == [
        (*row, 2**62 + n) for n, row in enumerate(ROWS, 1)
    ]


def test_number_rows_handles_empty_partitions_and_empty_input(rows):
    assert collect_rows(number_rows(rows.filter("step = 5"), ["step"], "n"), "n") == [
        (1,)
    ]
    assert number_rows(rows.limit(0), ["step"], "n").isEmpty()


def test_offset_row_crosses_partitions_but_not_groups(rows):
    numbered_df = number_rows(rows, ["team", "step"], "n")
    lagged_df = with_offset_row(numbered_df, "n", ["team"], -1, ["step"], "before")
    expected = {
        row[1]: prev_row and prev_row[1]
        for group in GROUPS.values()
        for prev_row, row in pairwise([None, *group])
    }
    assert dict(collect_rows(lagged_df, "step", "before.step")) == expected


def test_running_totals_accumulate_across_partitions(rows):
    totals_df = with_running_total(rows, "team", ["step"], "value")
    assert sorted(collect_rows(totals_df)) == [
        (*row, total, sum(value for *_, value in group))
        for group in GROUPS.values()
        for row, total in zip(group, accumulate(value for *_, value in group))
    ]


@pytest.mark.parametrize(
    "small_group_rows", [0, 100, 10_000], ids=["joins", "both", "window"]
)
def test_runs_collapse_across_partitions(rows, small_group_rows):
    expected = []
    for name, group in GROUPS.items():
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2] < 4)]
        for run_number, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
            (_, step, value), next_start = run[0], next_run and (next_run[0][1],)
            expected.append(
                (name, run_number, (value < 4 or None,), (step,), next_start, len(run))
            )

    history_df = rows.selectExpr("team", "step", "if(value < 4, true, NULL) AS rare")
    runs_df = collapse_runs(history_df, ["team"], ["step"], ["rare"], small_group_rows)
    assert sorted(collect_rows(runs_df)) == expected


def test_lower_medians(spark, rows):
    edge_cases = [
        ("even", 0, 1),
        ("even", 0, 9),
        ("even", 0, None),
        ("blank", 0, None),
        (None, 0, 1),
    ]
    rows = rows.union(spark.createDataFrame(edge_cases, rows.schema))
    medians_df = lower_medians(rows, "team", "value", "median")
    expected = {
        name: median_low(value for *_, value in group) for name, group in GROUPS.items()
    }
    assert dict(collect_rows(medians_df)) == {**expected, "even": 1}


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, 5), (1, 3, None)], "k int, t int, v int"
    )
    assert collect_rows(first_per_key(df, ["k"], ["t"], count("v"))) == [
        (1, 1, None, 1)
    ]
    assert collect_rows(last_per_key(df, ["k"], ["t"])) == [(1, 3, None)]


def test_filtering_on_group_minimum_keeps_ties(rows):
    min_values = {
        name: min(value for *_, value in group) for name, group in GROUPS.items()
    }
    min_df = joins.with_group_aggregates(
        rows, "team", F.min("value").alias("low")
    ).filter("value = low")
    assert sorted(collect_rows(min_df, *rows.columns)) == [
        r for r in ROWS if r[2] == min_values[r[0]]
    ]


@pytest.mark.parametrize(("limit", "kept"), [(2, [3, 6]), (1, [3, 4, 5, 6])])
def test_prefilter_by_id_respects_broadcast_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "BROADCAST_IDS", limit)
    filtered_df = joins.prefilter_by_id(spark.range(10), spark.range(3, 7, 3), "id")
    assert sorted(row.id for row in filtered_df.collect()) == kept


@pytest.mark.parametrize(("limit", "kept"), [(2, ["3", "6"]), (1, list("01234567"))])
def test_prefilter_by_key_hash_respects_broadcast_limit(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", limit)
    df, batch_df = (
        spark.range(*args).selectExpr("string(id) AS upc") for args in ([8], [3, 7, 3])
    )
    assert (
        sorted(
            row.upc
            for row in joins.prefilter_by_key_hash(df, batch_df, ["upc"]).collect()
        )
        == kept
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    node_ids = random.Random(1).sample(range(1000), 420)
    chain = node_ids[:300]
    star = node_ids[300:400]
    cycle = node_ids[400:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
        (2000, 2000),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert sorted(collect_rows(roots_df)) == sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )
