"""Test that source mixing meets its targets using full copies and fixed-size weighted sampling."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from shelfstar.llm.mixing import (
    MixingConfig,
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
)
from tests.llm import plain
from tests.llm.samples import (
    create_df,
    edge_case_texts,
    sorted_rows,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, doc_counts, sizes=(3, 10, 40, 200)):
    rng = Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_df(
        spark,
        [
            (doc_id, "w " * rng.choice(sizes), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )


def weights(spark, **source_weights):
    return create_df(spark, source_weights.items(), "source string, weight double")


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_budget_and_meets_targets(spark):
    docs_df = make_corpus(
        spark, {"Z": 600, "a": 2, "b": 90, "\uffee": 150, "📚": 40, None: 200}
    )
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]))
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = plain.compute_target_shares(sizes)
    assert sum(targets[source] == 3 * size for source, size in sizes.items()) >= 3
    for source, rows in rows_by_source.items():
        full_copies = int(targets[source] // sizes[source])
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 200 / 2
        assert {row.copies for row in rows} <= {full_copies, min(full_copies + 1, 3)}

    repartitioned_df = docs_df.repartition(7)
    rerun_df = mix_sources(
        repartitioned_df, assign_cyclic_weights(repartitioned_df, [1, 2, 3])
    )
    assert sorted_rows(rerun_df, "doc_id", "copies") == sorted_rows(
        mixed_df, "doc_id", "copies"
    )


def test_fixed_size_sample_follows_inclusion_probabilities(spark):
    docs_df = make_corpus(spark, {"a": 4000})
    config = MixingConfig(budget=0.88, priority=lambda size: size, fixed="documents")
    rows = mix_sources(docs_df, weights(spark, a=1.0), config).drop("text").collect()
    assert sum(row.copies for row in rows) == round(sum(row.chance for row in rows))
    assert sum(row.chance * row.size for row in rows) == pytest.approx(rows[0].target)

    prob_by_size = {row.size: row.chance for row in rows}
    assert prob_by_size[200] == 1 and prob_by_size[40] == pytest.approx(
        4 * prob_by_size[10]
    )
    for size, prob in prob_by_size.items():
        copies = [row.copies for row in rows if row.size == size]
        assert sum(copies) / len(copies) == pytest.approx(
            prob, abs=0 if prob == 1 else 0.04
        )


def test_supports_column_priorities_and_excludes_unlisted_sources(spark):
    docs_df = make_corpus(spark, {"a": 100, "b": 20}, sizes=[10])
    config = MixingConfig(priority=lambda _: col("doc_id") % 2)
    rows = explode_copies(
        mix_sources(docs_df, weights(spark, a=1.0, absent=5.0), config)
    ).collect()
    assert Counter(row.copy for row in rows) == {0: 100, 1: 20}
    assert all(row.source == "a" and (row.doc_id % 2 or not row.copy) for row in rows)


def test_edge_case_rows_are_fully_sampled_unless_blank(spark):
    rows = [
        (*row, None if plain.words(row[1]) else "blank") for row in edge_case_texts()
    ]
    docs_df = with_clashing_columns(create_df(spark, rows, DOCS_SCHEMA))
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]))
    expected = [(doc_id, len(plain.words(text)), "extra") for doc_id, text, _ in rows]
    assert sorted_rows(mixed_df, "doc_id", "taken", "rank") == sorted_rows(expected)
