"""Test minimal perfect hashing and exact deduplication, including verification of index hits."""

from hashlib import sha256

import pytest

from shelfstar.llm import exact_dedup
from shelfstar.llm.exact_dedup import build_index, find_exact_duplicates
from shelfstar.llm.perfect_hash import NO_SLOT, build_levels, find_slots
from shelfstar.sources.scratch import materialize
from tests.llm.samples import (
    create_df,
    edge_case_texts,
    sorted_rows,
    with_clashing_columns,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "in_history")


def digests(numbers):
    return [sha256(str(number).encode()).digest() for number in numbers]


@pytest.mark.parametrize("count", [0, 1, 2, 9, 20_000])
def test_hash_is_minimal_perfect_and_unknown_keys_stay_in_range(count):
    levels = build_levels(digests(range(count)))
    assert sorted(find_slots(levels, digests(range(count)))) == list(range(count))
    assert set(find_slots(levels, digests(range(-99, 0)))) <= {NO_SLOT, *range(count)}
    assert 8 * sum(map(len, levels)) <= 3.5 * count + 32


def test_hash_separates_one_bit_differences_and_rejects_duplicate_digests():
    similar_digests = [bytes(32), bytes(31) + b"\x80"]
    assert sorted(find_slots(build_levels(similar_digests), similar_digests)) == [0, 1]
    with pytest.raises(ValueError, match="distinct"):
        build_levels(similar_digests * 2)


def test_deduplicates_new_crawl_against_persisted_index(spark, tmp_path):
    history_rows = [(1, "Atlas"), (2, "ATLAS"), (3, "École"), (4, "Fog"), (5, "Gone")]
    filler_rows = [(doc_id, str(doc_id)) for doc_id in range(100, 400)]
    build_index(
        create_df(spark, history_rows + filler_rows), shard_digests=50
    ).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    crawl_df = create_df(
        spark, enumerate(["atlas", "école", "éCOLE", "fog", "gone"], start=10)
    )
    unseen_df = create_df(
        spark, [(doc_id, f"new {doc_id}") for doc_id in range(500, 600)]
    )
    edited_history_df = create_df(spark, [*history_rows[:3], (4, "Fog, revised")])

    result_df = find_exact_duplicates(
        crawl_df.union(unseen_df), index_df, edited_history_df
    )
    assert sorted_rows(result_df, *DEDUP_COLUMNS) == [
        (10, 2, 2, False, True),
        (11, 12, 2, False, False),
        (12, 12, 2, True, False),
        (13, 13, 1, True, False),
        (14, 14, 1, True, False),
        *((doc_id, doc_id, 1, True, False) for doc_id in range(500, 600)),
    ]


def test_incremental_index_preserves_existing_keep_ids(spark):
    old_df = create_df(spark, [(1, "a")])
    new_df = create_df(spark, [(2, "A"), (3, "b"), (4, "b")])
    result_df = find_exact_duplicates(
        new_df, build_index(new_df, earlier=build_index(old_df)), old_df.union(new_df)
    )
    assert sorted_rows(result_df, *DEDUP_COLUMNS[:3]) == [
        (2, 1, 2),
        (3, 4, 2),
        (4, 4, 2),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("indexed", [True, False])
def test_partitioned_lookup_handles_skewed_key_with_or_without_history(spark, indexed):
    docs_df = create_df(spark, [(n, str(n) if n % 3 else "hot") for n in range(300)])
    history_df = docs_df if indexed else docs_df.limit(0)
    result_df = find_exact_duplicates(
        docs_df, build_index(history_df), history_df, part_lookups=20
    )
    expected = [
        (n, n, 1, True) if n % 3 else (n, 297, 100, n == 297) for n in range(300)
    ]
    assert sorted_rows(result_df, *DEDUP_COLUMNS) == sorted_rows(
        (*row, indexed) for row in expected
    )


def test_treats_null_text_as_empty_and_counts_duplicate_rows(spark):
    docs_df = with_clashing_columns(create_df(spark, edge_case_texts()))
    actual = sorted_rows(
        find_exact_duplicates(docs_df, build_index(docs_df), docs_df),
        *DEDUP_COLUMNS[:4],
    )
    assert len(actual) == len(edge_case_texts())
    assert [row for row in actual if row[1:] != (row[0], 1, True)] == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (7, 7, 2, True),
        (7, 7, 2, True),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("own_history", [True, False])
def test_text_fetch_scans_each_table_once_with_bloom_filter(
    spark, monkeypatch, capsys, own_history
):
    rows = [(doc_id, f"text {doc_id % 490}") for doc_id in range(500)]
    docs_df = materialize(create_df(spark, rows))
    history_df = docs_df if own_history else materialize(create_df(spark, rows))
    index_df = build_index(history_df)
    original_conf = spark.conf.getAll
    plans = []

    def capture_plan_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", capture_plan_and_materialize)
    result_df = find_exact_duplicates(docs_df, index_df, history_df)
    expected = [(doc_id, doc_id + 490, 2, False, True) for doc_id in range(10)]
    assert sorted_rows(result_df.filter("NOT kept"), *DEDUP_COLUMNS) == expected
    (fetch_plan,) = (plan for plan in plans if "doc_id" in plan and "Join" in plan)
    assert (
        fetch_plan.count("parquet [doc_id")
        == fetch_plan.count("might_contain")
        == 2 - own_history
    )
    assert "Broadcast" not in fetch_plan
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("own_history", [True, False])
@pytest.mark.parametrize(
    "filter_bits", ["1", "1000000"], ids=["full_filter", "ample_filter"]
)
def test_bloom_filter_preserves_null_and_duplicate_keys(
    spark, configure, own_history, filter_bits
):
    configure({"spark.sql.optimizer.runtime.bloomFilter.numBits": filter_bits})
    cases = [
        *[(None, None, 2, 4)] * 2,
        (1, "", 2, 4),
        (2, None, 2, 4),
        (None, "Fog", 4, 5),
        *[(3, "FOG", 4, 5), (4, "fog", 4, 5)] * 2,
        (3, "alone", 3, 1),
        *((doc_id, str(doc_id // 2), doc_id | 1, 2) for doc_id in range(100, 700)),
    ]
    input_df = create_df(spark, [case[:2] for case in cases])
    docs_df = materialize(input_df)
    history_df = docs_df if own_history else materialize(input_df)
    result_df = find_exact_duplicates(docs_df, build_index(history_df), history_df)
    expected = [
        (doc_id, keep_id, group_size, doc_id == keep_id, True)
        for doc_id, _, keep_id, group_size in cases
    ]
    assert sorted_rows(result_df, *DEDUP_COLUMNS) == sorted_rows(expected)
