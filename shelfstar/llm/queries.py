"""Queries that run each corpus operator on its full input table, given ``(spark, location)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    length,
    lit,
    lower,
    map_from_arrays,
    sha2,
    size,
)

from shelfstar.llm.byte_bpe import Tokenizer, encode_texts
from shelfstar.llm.columns import is_held_out
from shelfstar.llm.exact_dedup import build_index, find_exact_duplicates
from shelfstar.llm.html_extraction import extract_main_text
from shelfstar.llm.language_id import fit_language_model, identify_languages
from shelfstar.llm.line_dedup import remove_repeated_chunks
from shelfstar.llm.mixing import assign_cyclic_weights, mix_sources
from shelfstar.llm.near_dedup import near_duplicate_groups
from shelfstar.llm.quality_classifier import classify_quality, fit_quality_model
from shelfstar.llm.quality_rules import (
    BASE_POLICY,
    ablate_rules,
    apply_policy,
    build_ledger,
)
from shelfstar.llm.tables import DOCUMENTS, LABELS
from shelfstar.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from shelfstar.model import WEB_PAGES
from shelfstar.sources import read_table
from shelfstar.sources.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Block hosts that contain one of these as a whole word followed by a dot or hyphen.
SPAM_WORDS = (
    "ads adserver adult bets betting casino pills poker porn spam viagra xxx".split()
)
SPAM_RULES = {
    f"{prefix}{word}{separator}*": BLOCK
    for word in SPAM_WORDS
    for prefix in ("", "*-")
    for separator in ".-"
}


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove line sequences from each document that already appear earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, location, DOCUMENTS).select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's measurements, failure bitmask and result under the current policy."""
    ledger = materialize(build_ledger(read_table(spark, location, DOCUMENTS)))
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failed_rules"))).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, location: str) -> DataFrame:
    """Count the documents that fail each quality rule and those rejected only because of it."""
    return ablate_rules(build_ledger(read_table(spark, location, DOCUMENTS)))


def quality_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path.

    Labels in the 20% ``held_out`` split are excluded from training and can be used for evaluation.
    """
    docs = read_table(spark, location, DOCUMENTS)
    held_out = is_held_out(col("doc_id"))
    model = fit_quality_model(
        docs, read_table(spark, location, LABELS).filter(~held_out)
    )
    scored = classify_quality(docs, model, host=col("source"), path=col("lang"))
    return scored.withColumn("held_out", held_out)


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sample count, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, location, DOCUMENTS)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "chance"
    )


def exact_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's exact-duplicate group, using the corpus itself as indexed history."""
    docs = read_table(spark, location, DOCUMENTS)
    return find_exact_duplicates(docs, build_index(docs), history=docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def html_extraction(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, location, WEB_PAGES)).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_repeated_blocks",
    )


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, location, DOCUMENTS)
    held_out = is_held_out(col("doc_id"))
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_filters(spark: SparkSession, location: str) -> DataFrame:
    """Apply ``URL_RULES``, falling back to ``SPAM_RULES``. Unmatched URLs are allowed."""
    pages = read_table(spark, location, WEB_PAGES)
    return apply_url_rules(
        pages,
        _build_rule_table(spark, URL_RULES),
        fallback=_build_rule_table(spark, SPAM_RULES),
    )


def _build_rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    rule_map = map_from_arrays(lit(list(rules)), lit(list(rules.values())))
    return spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "action")
    )


def load_multilingual_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``RANK_FILE`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer.from_rank_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def byte_bpe(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, location, DOCUMENTS)
    return encode_texts(docs, load_multilingual_tokenizer(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents using a 75% Jaccard threshold on five-word shingles."""
    return near_duplicate_groups(read_table(spark, location, DOCUMENTS))
