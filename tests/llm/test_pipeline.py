"""Test the corpus pipeline end to end, and each stage's handling of edge-case rows."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from shelfstar.llm.byte_bpe import decode_ids
from shelfstar.llm.queries import load_multilingual_tokenizer
from shelfstar.llm.tables import DOCUMENTS
from tests.llm.samples import (
    create_df,
    random_lines,
    edge_case_texts,
    random_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.support.tables import write_tables


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    shared_lines = random_lines("passage", 30)
    injected_docs = {
        1: "\n".join(random_lines(1, 5) + shared_lines),
        2: "\n".join(random_lines(2, 40) + shared_lines),
        3: "\n".join(random_lines(1, 5) + shared_lines),
        4: random_text(4, 100),
        5: random_text(4, 95),
        6: "αυτό είναι ένα κείμενο σε άλλη γλώσσα",
        7: "12 34",
    }
    rows = [(doc_id, text, None, "small") for doc_id, text in injected_docs.items()]
    rows += [(doc_id, random_text(doc_id), "ka", "large") for doc_id in range(100, 200)]
    encoded_df = corpus_pipeline.run(spark, write_tables(tmp_path, {DOCUMENTS: rows}))
    decoded = decode_ids(encoded_df, load_multilingual_tokenizer()).collect()

    copies = Counter(doc_id for doc_id, _ in decoded)
    assert {doc_id: copies[doc_id] for doc_id in injected_docs if copies[doc_id]} == {
        1: 3,
        2: 3,
        4: 3,
    }
    assert 60 < sum(copies[doc_id] for doc_id in range(100, 200)) < 90
    texts = {doc_id: text.decode() for doc_id, text in decoded}
    assert len(set(texts.pop(2).split("\n")) & set(shared_lines)) < 10
    assert texts.items() <= {row[:2] for row in rows}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [1, 2, 3, 5, 6]),
        ("line_dedup", []),
        ("near_dedup", [7]),
        ("source_mix", [1, 2, 3]),
        ("byte_bpe", []),
    ],
)
def test_stage_handles_nulls_duplicates_and_extra_columns(spark, name, dropped):
    docs_df = with_clashing_columns(
        create_df(spark, edge_case_texts(), DOCUMENTS.schema)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    expected_counts = Counter(doc_id for doc_id, _ in edge_case_texts()) - Counter(
        dropped
    )
    assert Counter(row.doc_id for row in result_df.collect()) == expected_counts
    assert name == "byte_bpe" or result_df.dtypes == list(DOCUMENTS.columns.items())


def test_tokenize_stage_round_trips_every_text(spark):
    encoded_df = corpus_pipeline.tokenize(
        spark, create_df(spark, edge_case_texts()), "unused"
    )
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in edge_case_texts()
    ]
    assert sorted_rows(encoded_df, "doc_id", "decoded_sha256") == sorted_rows(digests)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(tmp_path, {DOCUMENTS: []}))
    assert (
        encoded_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and encoded_df.isEmpty()
    )
