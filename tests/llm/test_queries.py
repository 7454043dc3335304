"""Test corpus queries on the sample tables against SQL or Python references or held-out labels."""

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from statistics import mean
from zlib import crc32

import duckdb
import pytest

from shelfstar.llm import queries, sql
from shelfstar.llm.tables import DOCUMENTS, LABELS
from shelfstar.model import WEB_PAGES
from tests.llm import plain
from tests.llm.samples import sorted_rows
from tests.support.schemas import format_schema
from tests.support.tables import read_rows, write_tables

LEADING_COLUMNS = {
    queries.line_dedup: "doc_id bigint, text string, removed_chunks bigint",
    queries.quality_rules: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.quality_rule_ablations: "rule string, failing bigint, regained bigint",
    queries.quality_classifier: "doc_id bigint, host string, path string, evidence double",
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.exact_dedup: (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    ),
    queries.html_extraction: "page_id bigint, url string, text string, n_chars bigint",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.url_filters: "page_id bigint, host string, path string, rule string, verdict string",
    queries.byte_bpe: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.near_dedup: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
}


def run_all(spark, location):
    def run_query(query):
        result_df = query(spark, location)
        assert format_schema(result_df).startswith(LEADING_COLUMNS[query])
        return result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(LEADING_COLUMNS, pool.map(run_query, LEADING_COLUMNS)))


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    return run_all(spark, sample_tables)


@pytest.fixture(scope="module")
def docs(sample_tables):
    return {row["doc_id"]: row for row in read_rows(sample_tables, DOCUMENTS)}


@pytest.fixture(scope="module")
def quality(sample_tables):
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_tables, LABELS)}


def test_empty_tables_produce_empty_results(spark, tmp_path):
    location = write_tables(tmp_path, dict.fromkeys([DOCUMENTS, LABELS, WEB_PAGES], ()))
    assert not any(run_all(spark, location).values())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.exact_dedup, sql.EXACT_DUPLICATE_GROUPS, id="exact"),
        pytest.param(queries.near_dedup, sql.NEAR_DUPLICATE_GROUPS, id="near"),
        pytest.param(queries.url_filters, sql.URL_VERDICTS, id="urls"),
    ],
)
def test_query_matches_reference_sql(results, sample_tables, query, statement):
    with duckdb.connect() as connection:
        for name in (DOCUMENTS.name, WEB_PAGES.name):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        assert sorted_rows(results[query]) == sorted_rows(
            connection.sql(statement).fetchall()
        )


def test_quality_rules_match_reference_metrics_and_labels(results, docs, quality):
    rows = results[queries.quality_rules]
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain.base_measurements(doc["text"]) for doc_id, doc in docs.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [row for row in rows if row.doc_id in quality and not row.base_failed]
    assert mean(row.kept == quality[row.doc_id] for row in eval_rows) > 0.98


def test_quality_classifier_is_accurate_on_held_out_labels(results, docs, quality):
    rows = results[queries.quality_classifier]
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert len(rows) == len(docs)
    assert mean(row.kept == quality[row.doc_id] for row in held_out_rows) > 0.97


def test_language_id_is_accurate_on_held_out_texts_and_keeps_good_docs(
    results, docs, quality
):
    rows = results[queries.language_id]
    held_out_ids = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 5 == 0}
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert (
        mean(row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out)
        > 0.98
    )
    assert not any(row.rejected for row in rows if quality.get(row.doc_id))


def test_source_mix_meets_targets_within_tolerance(results, docs):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in results[queries.source_mix]:
        source_sizes[row.source] += len(plain.words(docs[row.doc_id]["text"]))
        sampled_sizes[row.source] += row.taken
    targets = plain.compute_target_shares(source_sizes)
    assert {
        row.source: row.target for row in results[queries.source_mix]
    } == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.1)


def test_html_extraction_returns_article_text(results, sample_tables):
    def extract_article(page_html):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected_texts = {
        page["page_id"]: extract_article(page["html"])
        for page in read_rows(sample_tables, WEB_PAGES)
    }
    actual = {
        row.page_id: (row.text, row.n_chars) for row in results[queries.html_extraction]
    }
    assert actual == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }


def test_byte_bpe_round_trips_every_text(results, docs):
    assert {row.doc_id: row.decoded_sha256 for row in results[queries.byte_bpe]} == {
        doc_id: sha256(doc["text"].encode()).hexdigest() for doc_id, doc in docs.items()
    }


def test_line_dedup_preserves_every_distinct_line(results, docs):
    before = Counter(line for doc in docs.values() for line in doc["text"].split("\n"))
    after = Counter(
        line for row in results[queries.line_dedup] for line in row.text.split("\n")
    )
    assert set(before) <= set(after) and after.total() < before.total()
