"""Check that physical query plans scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import takewhile

import pytest
from pyspark.sql.functions import count, input_file_name

from shelfstar.model import (
    CRAWLS,
    PAGE_FETCHES,
    RAW_PRODUCTS,
)
from shelfstar.operators.joins import bloom_filtering, look_up, with_group_aggregates
from shelfstar.operators.numbering import number_rows
from shelfstar.plans.crawl.pages import (
    deduplicate_fetches,
    read_fetches,
    scrape_products,
)
from shelfstar.plans.records.cleaning import read_valid_records
from shelfstar.queries import QUERIES
from shelfstar.sources import open_store
from shelfstar.streaming.crawls import start_ingest
from shelfstar.streaming.feeds import Feed
from tests.support import awkward
from tests.support.samples import fetches
from tests.support.tables import write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(rows, mode="formatted"):
        capsys.readouterr()
        rows.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test."""
    dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


def text_of_plan(rows):
    with redirect_stdout(StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def get_operators_before_shuffle(rows, scan_pattern):
    """Yield the operators from each matching scan up to its first shuffle."""
    stack = []
    for line in text_of_plan(rows).splitlines():
        operator = line.lstrip(" :+-")
        stack[(len(line) - len(operator)) // 3 :] = [operator]
        if scan_pattern.search(operator):
            yield "\n".join(
                takewhile(lambda node: not node.startswith("Exchange"), stack[::-1])
            )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one key accounts for a third of the rows."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize(
    "name",
    [
        "stock_value_by_category",
        "reconcile_store_star",
        "stale_book_values",
        "silent_defaults_audit",
    ],
)
def test_plan_avoids_expensive_operators_and_prunes_description(
    spark, sample_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_tables))
    assert not re.findall(
        r"Window|Cartesian|NestedLoop|Python|MapInArrow|description", plan
    )


def test_price_is_parsed_once_when_used_in_filter(spark, sample_tables, plan_of):
    plan = plan_of(read_valid_records(spark, sample_tables).filter("price_no_tax > 0"))
    assert len([line for line in plan.splitlines() if "regexp_replace" in line]) == 1


def test_shuffles_by_record_id_exclude_description(spark, sample_tables, plan_of):
    plan = plan_of(QUERIES["first_sighting_per_upc"](spark, sample_tables))
    shuffle_inputs = re.findall(
        r"Exchange\n(Input.*)\nArguments: hashpartitioning.*record_id", plan
    )
    assert shuffle_inputs and not any(
        "description" in columns for columns in shuffle_inputs
    )


def test_page_bodies_are_not_shuffled_when_splits_cover_all_cores(
    spark, tmp_path, plan_of
):
    for i in range(2 * spark.sparkContext.defaultParallelism):
        location = write_tables(
            tmp_path, {PAGE_FETCHES: fetches(1, i, {"": "<h1>Atlas</h1>"})}
        )
    pages_df = deduplicate_fetches(
        scrape_products(read_fetches(open_store(spark, location)))
    )
    exchanges = re.findall(r"Exchange\nInput.*", plan_of(pages_df))
    assert len(exchanges) == 1 and "body" not in exchanges[0]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("load_scraped_records", [RAW_PRODUCTS]),
        ("load_book", [RAW_PRODUCTS]),
        ("clean_products", [RAW_PRODUCTS]),
    ],
)
def test_each_input_is_scanned_once(
    spark, awkward_tables, written, configure, name, tables
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = "".join(map(text_of_plan, [QUERIES[name](spark, awkward_tables), *written]))
    scan_counts = [
        plans.count(f"{awkward_tables}/{table.name}.parquet") for table in tables
    ]
    assert scan_counts == [1] * len(tables)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("table", "start"), [(CRAWLS, start_ingest)])
def test_small_batch_avoids_full_table_shuffles(
    spark, tmp_path, written, configure, table, start
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    store = open_store(spark, write_tables(tmp_path / "store", awkward.TABLES))
    start(
        Feed(store.path(table), str(tmp_path / "checkpoint")), store, store
    ).awaitTermination()

    scan_pattern = re.compile(
        rf"{store.root}/(book|bookxcategory|dim_book|fact_book)\.parquet"
    )
    subplans = [
        subplan
        for df in written
        for subplan in get_operators_before_shuffle(df, scan_pattern)
    ]
    assert len(subplans) >= 3
    assert all(
        re.search(r"BroadcastHashJoin.*LeftSemi", subplan) for subplan in subplans
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["resolve_ids"])
def test_no_broadcast_above_threshold(spark, awkward_tables, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](spark, awkward_tables))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda rows: look_up(rows, rows.groupBy("key").count(), "key"), id="look_up"
        ),
        pytest.param(
            lambda rows: with_group_aggregates(rows, "key", count("*")), id="figures"
        ),
    ],
)
def test_aqe_optimizes_skewed_join_without_force_flag(skewed, configure, plan_of, join):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join(skewed)
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df, "simple")


def test_bloom_filter_is_sized_for_all_keys_without_changing_max_bits(spark):
    def get_bloom_conf(name):
        return int(spark.conf.get(f"spark.sql.optimizer.runtime.bloomFilter.{name}"))

    max_bits = get_bloom_conf("maxNumBits")
    with bloom_filtering(spark, 20_000_000):
        assert (
            min(get_bloom_conf("expectedNumItems"), get_bloom_conf("maxNumItems"))
            == 20_000_000
        )
        assert get_bloom_conf("maxNumBits") == max_bits


@pytest.mark.usefixtures("as_if_large")
def test_number_rows_splits_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    hot_key_df = number_rows(skewed, ["key", "value"], "n").filter("key = 0")
    assert hot_key_df.select(input_file_name()).distinct().count() >= 4
