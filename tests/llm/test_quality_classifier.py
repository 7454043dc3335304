"""Test that site priors adjust ambiguous documents' scores, weighted by the site's sample size."""

import pytest
from pyspark.sql.functions import col, lit, substring_index

from shelfstar.llm.columns import url_host, url_path
from shelfstar.llm.quality_classifier import (
    classify_quality,
    fit_quality_model,
    pool_by_site,
)
from tests.llm.samples import (
    create_df,
    edge_case_texts,
    random_text,
    sorted_rows,
    with_clashing_columns,
)

EVIDENCE_SCHEMA = "id string, host string, path string, evidence double"
LABELS_SCHEMA = "doc_id long, quality int"
STRONG_EVIDENCE = 12.0


def make_site_rows(host, path, n_good, n_bad):
    """Build clearly good and bad rows for a host and path, plus one row with neutral evidence."""
    confident_rows = [
        (None, host, path, evidence)
        for evidence in [STRONG_EVIDENCE] * n_good + [-STRONG_EVIDENCE] * n_bad
    ]
    return [*confident_rows, (f"{host}/{path}", host, path, 0.0)]


def score_ambiguous_docs(spark, rows):
    pooled_df = pool_by_site(create_df(spark, rows, EVIDENCE_SCHEMA), base_rate=0.5)
    return dict(sorted_rows(pooled_df.dropna(subset="id"), "id", "score"))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, random_text(n) if n % 2 else random_text(n).replace(" ", "$$$ "))
        for n in range(60)
    ]
    labels = [*((n, n % 2) for n in range(60)), (1, 1), (2, None), (None, 0), (99, 1)]
    return fit_quality_model(
        create_df(spark, texts * 2),
        create_df(spark, labels, LABELS_SCHEMA),
        max_examples=40,
    )


def test_large_sites_override_prior_and_sparse_sites_shrink_toward_it(spark):
    sites = [
        ("good", "a", 190, 10),
        ("good", "b", 190, 10),
        ("good", "spam", 5, 95),
        ("good", "new", 0, 0),
        ("bad", "a", 10, 190),
        ("bad", "new", 0, 0),
        ("sparse", "a", 0, 1),
        (None, None, 0, 0),
    ]
    rows = [row for site in sites for row in make_site_rows(*site)] + [
        ("gem", "bad", "a", STRONG_EVIDENCE)
    ]
    scores = score_ambiguous_docs(spark, rows)
    assert scores["None/None"] == pytest.approx(400.5 / 711, abs=0.001)
    assert scores["good/a"] > 0.9 > scores["good/new"] > scores["None/None"]
    assert max(scores["good/spam"], scores["bad/a"], scores["bad/new"]) < 0.1
    assert 0.2 < scores["sparse/a"] < scores["None/None"]
    assert scores["gem"] > 0.99


def test_sites_differing_only_by_sampling_noise_get_corpus_prior(spark):
    rows = [
        row
        for n in range(30)
        for row in make_site_rows(str(n), "a", 7 + n % 3, 3 - n % 3)
    ]
    scores = score_ambiguous_docs(spark, rows).values()
    assert max(scores) - min(scores) < 0.001


def test_classifies_unseen_texts_using_url_host_and_path_prefix(spark, model):
    rows = [(n, random_text(-n), f"https://Shop.example/news/{n}") for n in range(1, 4)]
    rows.append((4, random_text(-4).replace(" ", "### "), None))
    docs_df = create_df(spark, rows, "doc_id long, text string, url string")
    url_col = col("url")
    result_df = classify_quality(
        docs_df, model, url_host(url_col), substring_index(url_path(url_col), "/", 2)
    )
    assert sorted_rows(result_df, "doc_id", "host", "path", "kept")[2:] == [
        (3, "shop.example", "/news", True),
        (4, "", "", False),
    ]


def test_scores_every_edge_case_row(spark, model):
    docs_df = with_clashing_columns(create_df(spark, edge_case_texts()))
    result_df = classify_quality(docs_df, model, lit(None).cast("string"), col("path"))
    scored_ids = sorted_rows(result_df.filter("score BETWEEN 0 AND 1"), "doc_id")
    assert scored_ids == sorted_rows((doc_id,) for doc_id, _ in edge_case_texts())


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_falls_back_to_prior_without_both_label_classes(spark, labels, kept):
    docs_df = create_df(spark, [(1, random_text(1)), (2, None)])
    model = fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    result_df = classify_quality(docs_df, model, lit("host"), lit("path"))
    assert sorted_rows(result_df, "evidence", "kept") == [(0.0, kept)] * 2
