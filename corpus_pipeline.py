"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema: extra columns are dropped, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, size, when

from shelfstar.llm.byte_bpe import encode_texts
from shelfstar.llm.columns import WORD_PATTERN
from shelfstar.llm.language_id import fit_language_model, identify_languages
from shelfstar.llm.line_dedup import remove_repeated_chunks
from shelfstar.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from shelfstar.llm.near_dedup import drop_near_duplicates
from shelfstar.llm.queries import SOURCE_WEIGHTS, load_multilingual_tokenizer
from shelfstar.llm.tables import DOCUMENTS
from shelfstar.sources import read_table
from shelfstar.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    A null ``lang`` is filled with the predicted language.
    """
    docs = DOCUMENTS.conform(docs)
    accepted_df = identify_languages(docs, fit_language_model(docs)).filter(
        "NOT rejected"
    )
    return DOCUMENTS.conform(
        accepted_df.withColumn("lang", coalesce("lang", "lang_pred"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, and drop documents left with no words as a result."""
    cleaned_df = remove_repeated_chunks(DOCUMENTS.conform(docs))
    is_modified = col("removed_chunks") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.filter(~is_modified | col("text").rlike(WORD_PATTERN))
    return DOCUMENTS.conform(filtered_df.withColumn("n_chars", n_chars))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to three times with its id."""
    docs = DOCUMENTS.conform(docs)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return DOCUMENTS.conform(explode_copies(mixed_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` and ``n_tokens`` per row, duplicates included; null text has no tokens.

    ``decoded_sha256`` is the digest of the bytes obtained by decoding the ids again.
    """
    return encode_texts(docs, load_multilingual_tokenizer(), round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and read back by
    the next stage. A stage's intermediate tables are cleaned up when it finishes.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
