"""Test that quality metrics are exact and policies and ablations derive from the failure bitmask."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from shelfstar.llm import quality_rules as rules
from shelfstar.llm.batches import split_words
from shelfstar.llm.measurements import compute_measurements
from tests.llm.plain import base_measurements
from tests.llm.samples import (
    create_df,
    edge_case_texts,
    random_text,
    sorted_rows,
    with_clashing_columns,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic texts, each constructed to fail exactly the listed rules.
RULE_CASES = [
    (random_text(0), []),
    (random_text(1, 9), [rules.TOO_SHORT]),
    (f"{random_text(2, 30)} {random_text(2, 5)}", [rules.REPEATED_PHRASES]),
    (random_text(3).replace(" ", "### "), [rules.MANY_SYMBOLS]),
    (
        random_text(4).replace(" ", " | "),
        [rules.MANY_SYMBOLS, rules.FEW_LETTERS, rules.DOMINANT_WORD],
    ),
    (random_text(5).upper(), [rules.EXCESSIVE_UPPERCASE]),
    (f"ok\n{random_text(6)}\nok", [rules.REPEATED_LINES]),
    (
        f"ok\n{random_text(7).replace(' ', 'ooooooo ')}\nok",
        [rules.REPEATED_LINES, rules.ODD_WORD_LENGTH],
    ),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger") / "rows")
    docs_df = create_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(RULE_CASES)]
    )
    rules.build_ledger(docs_df).write.parquet(path)
    return spark.read.parquet(path)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aaa \n\n\r\x0b\x1c\xa0é📚#<", max_size=80), min_size=1, max_size=5
    )
)
def test_metrics_match_reference_implementation(texts):
    metrics = compute_measurements(pa.array(texts), split_words(pa.array(texts)))
    assert list(zip(*(metrics[name] for name in BASE_METRICS))) == list(
        map(base_measurements, texts)
    )


def test_each_failed_rule_sets_its_bit(ledger):
    expected_masks = [
        rules.build_rule_mask(*failed_rules) for _, failed_rules in RULE_CASES
    ]
    assert sorted_rows(ledger, "doc_id", "failed_rules") == list(
        enumerate(expected_masks)
    )


@pytest.mark.parametrize(
    ("policy", "kept"),
    [(rules.BASE_POLICY, [0, 3, 4, 5, 6, 7]), (rules.CURRENT_POLICY, [0, 6])],
)
def test_policies_require_only_persisted_ledger(ledger, policy, kept):
    accepted_df = rules.apply_policy(ledger, policy).filter("kept")
    assert sorted_rows(accepted_df, "doc_id", "policy_version") == [
        (doc_id, policy.version) for doc_id in kept
    ]


def test_ablation_recovers_only_docs_that_fail_no_other_rule(ledger):
    ablations = {
        name: tuple(stats) for name, *stats in rules.ablate_rules(ledger).collect()
    }
    co_failure_mask = rules.build_rule_mask(rules.FEW_LETTERS, rules.DOMINANT_WORD)
    assert ablations["many_symbols"] == (2, 1, 60, 0, co_failure_mask)
    assert ablations["few_letters"][:3] == (1, 0, 0)
    assert ablations["repeated_lines"][:3] == (2, 1, 62)
    assert ablations["too_long"] == (0, 0, 0, None, None)


def test_rejects_unevaluated_rules_and_duplicate_rule_bits(spark):
    docs_df = create_df(spark, [(1, "text")])
    with pytest.raises(SparkRuntimeException, match="lacks rules"):
        rules.apply_policy(rules.build_ledger(docs_df, [rules.TOO_SHORT])).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        rules.build_ledger(
            docs_df, [rules.TOO_SHORT, rules.QualityRule(0, "other", "true")]
        )


def test_computes_metrics_for_every_edge_case_row(spark):
    ledger_df = rules.build_ledger(
        with_clashing_columns(create_df(spark, edge_case_texts()))
    )
    expected_metrics = [
        (doc_id, *base_measurements(text)) for doc_id, text in edge_case_texts()
    ]
    expected = [(*row, row[1] >= 10) for row in expected_metrics]
    assert sorted_rows(
        rules.apply_policy(ledger_df), "doc_id", *BASE_METRICS, "kept"
    ) == sorted_rows(expected)
