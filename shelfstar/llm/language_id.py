"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed letter n-grams. Each language's examples
are clustered with spherical k-means to support multiple scripts or styles. A text is assigned to
the centroid with the highest cosine similarity, and rejected if that similarity is too low.

The rejection threshold depends on length: n letters are a noisy sample of their language, and the
squared tangent of their angle to its centroid decays as 1/n. This curve is fitted per language.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shelfstar.llm.batches import (
    to_list_array,
    apply_text_udf,
    sanitize_text,
    slice_batch,
)
from shelfstar.llm.columns import with_struct_fields
from shelfstar.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_EXAMPLES = 1_000
MAX_LANGUAGES = 500
_BUCKET_BITS = 13
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_SEPARATOR = ord(" ")
_KMEANS_STEPS = 10
_EXAMPLES_PER_CENTROID = 10
_DOC_FREQUENCY_SCHEMA = "texts long, having array<long>"
_CENTROID_SCHEMA = (
    "language string, number long, centroid array<float>, noise double, offset double"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted centroids for all languages. Every array except ``idf`` has one row per centroid.

    Attributes:
        idf: The inverse document frequency of each n-gram bucket.
        languages: The language label of each centroid.
        centroids: The unit vector of each centroid.
        noise: The coefficient of 1/n in the expected squared tangent for n letters.
        offset: The length-independent term of the expected squared tangent.
    """

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    noise: np.ndarray
    offset: np.ndarray


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts and the letter count of each text.

    Text is lowercased and runs of non-letters become one space, so n-grams capture word boundaries.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded).encode(f"utf-32-{sys.byteorder[0]}e"), np.uint32
    )
    lengths = np.array([len(text) for text in padded], np.int64)
    is_letter = np.char.isalpha(code_points.view("U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    rows = np.repeat(np.arange(len(padded)), lengths)[keep_mask]
    code_points = np.where(is_letter, code_points, _WORD_SEPARATOR)[keep_mask]
    is_letter = is_letter[keep_mask]

    counts = np.zeros(len(padded) * _BUCKETS, np.float32)
    row_offsets = rows * _BUCKETS
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        last_chars = code_points[shift:]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(16)
        flat_indices = row_offsets[shift:] + (hashes >> np.uint32(32 - _BUCKET_BITS))
        is_valid = rows[: len(last_chars)] == rows[shift:] if shift else is_letter
        counts += np.bincount(flat_indices[is_valid], minlength=len(counts))
    letter_counts = np.bincount(rows[is_letter], minlength=len(padded))
    return counts.reshape(-1, _BUCKETS), letter_counts


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, np.float32(1e-12))[:, None]


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit TF-IDF vector (with square-root TF scaling) and letter count."""
    counts, letter_counts = _count_ngrams(texts)
    return _normalise_rows(np.sqrt(counts) * idf), letter_counts


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_centroids: int = 4,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` distinct texts per language, sampled by hash.

    Rows with a null language or no letters are ignored. Each language gets up to ``max_centroids``
    centroids, depending on its examples. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages, since the model is sent to every task.
    """
    labelled = docs.select(
        col(language_column).cast("string").alias("language"),
        sanitize_text(col(text_column)).alias("text"),
    ).filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    with scratch_scope(docs.sparkSession):
        by_language = materialize(_sample_per_language(labelled, max_examples)).groupBy(
            "language"
        )
        counts = by_language.applyInArrow(
            _count_doc_frequencies, _DOC_FREQUENCY_SCHEMA
        ).toArrow()
        doc_frequencies = _to_matrix(counts["having"]).sum(axis=0)
        num_docs = counts["texts"].to_numpy().sum()
        idf = (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)
        fitted = by_language.applyInArrow(
            lambda group: _fit_language(group, idf, max_centroids), _CENTROID_SCHEMA
        )
        table = fitted.toArrow().sort_by(
            [("language", "ascending"), ("number", "ascending")]
        )
    languages, noise, offset = (
        table[name].to_numpy() for name in ("language", "noise", "offset")
    )
    return LanguageModel(idf, languages, _to_matrix(table["centroid"]), noise, offset)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS)


def _sample_per_language(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample the texts with the lowest hashes per language, pre-filtering to limit the shuffle."""
    uniform_hash = shiftrightunsigned(xxhash64(lit("example"), "text"), 11) / 2**53
    distinct_count = approx_count_distinct("text").alias("n")
    text_counts = materialize(labelled.groupBy("language").agg(distinct_count))
    if (num_languages := text_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} languages are more than a model holds, {MAX_LANGUAGES}."
        )
    candidates = labelled.join(broadcast(text_counts), "language")
    candidates = (
        candidates.filter(uniform_hash * col("n") <= 1.5 * max_examples + 20)
        .drop("n")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(uniform_hash, "text")
    )
    return candidates.withColumn("place", row_number).filter(
        col("place") <= max_examples
    )


def _count_doc_frequencies(examples: pa.Table) -> pa.Table:
    texts = examples["text"].combine_chunks()
    doc_frequencies = sum(
        (_count_ngrams(texts[batch])[0] > 0).sum(axis=0) for batch in slice_batch(texts)
    )
    return pa.table({"texts": [len(texts)], "having": [doc_frequencies]})


def _fit_language(examples: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    texts = examples.sort_by("place")["text"].combine_chunks()
    batch_features = [_tf_idf(texts[batch], idf) for batch in slice_batch(texts)]
    vectors, letter_counts = (np.concatenate(arrays) for arrays in zip(*batch_features))
    letter_counts = np.maximum(letter_counts, 1)
    num_clusters = min(max_centroids, max(len(texts) // _EXAMPLES_PER_CENTROID, 1))
    labels = _spherical_kmeans(vectors, num_clusters)
    cluster_sums = np.stack(
        [vectors[labels == label].sum(axis=0) for label in np.unique(labels)]
    )

    # Leave-one-out: exclude each example from its centroid so it is scored like an unseen text.
    assigned_sums = cluster_sums[np.unique(labels, return_inverse=True)[1]]
    cosines = np.einsum("ij,ij->i", vectors, _normalise_rows(assigned_sums - vectors))
    tan_squared = 1 / np.clip(cosines, 0.05, 1).astype(np.float64) ** 2 - 1
    is_short = letter_counts <= np.median(letter_counts)
    noise = np.median((tan_squared * letter_counts)[is_short])
    offset = max(
        np.median(
            (tan_squared - noise / letter_counts)[
                letter_counts >= np.median(letter_counts)
            ]
        ),
        0.0,
    )
    return pa.table(
        {
            "language": examples["language"][: len(cluster_sums)],
            "number": np.arange(len(cluster_sums)),
            "centroid": to_list_array(_normalise_rows(cluster_sums)),
            "noise": np.full(len(cluster_sums), noise),
            "offset": np.full(len(cluster_sums), offset),
        }
    )


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return each unit vector's cluster label. Input order is random, so the first rows are seeds."""
    centroids = vectors[:num_clusters]
    for _ in range(_KMEANS_STEPS):
        labels = (vectors @ centroids.T).argmax(axis=1)
        centroids = _normalise_rows(
            np.eye(num_clusters, dtype=np.float32)[labels].T @ vectors
        )
    return labels


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Predict each document's language from its text alone, without a shuffle.

    Returns:
        Every row with ``lang_pred``, the language of the nearest centroid (ties go to the first by
        name); ``score``, its cosine similarity; and ``rejected``, true if the score is below
        ``tolerance`` times the expected score for that length. Null texts and texts with no letters
        are labelled ``und``, score 0 and are rejected. An empty model also labels all other texts
        ``und``, but does not reject them.
    """

    def predict(texts: pa.Array) -> dict:
        vectors, letter_counts = _tf_idf(texts, model.idf)
        has_no_letters = letter_counts == 0
        if not len(model.languages):
            undetermined = [UNDETERMINED] * len(texts)
            return {
                "lang_pred": undetermined,
                "score": np.zeros(len(texts)),
                "rejected": has_no_letters,
            }
        cosines = np.einsum("ij,kj->ik", vectors, model.centroids)
        nearest = cosines.argmax(axis=1)
        score = np.where(has_no_letters, 0, cosines.max(axis=1).clip(0, 1))
        expected_score = (
            1
            + model.offset[nearest]
            + model.noise[nearest] / np.maximum(letter_counts, 1)
        ) ** -0.5
        return {
            "lang_pred": np.where(
                has_no_letters, UNDETERMINED, model.languages[nearest]
            ),
            "score": score.astype(np.float64),
            "rejected": has_no_letters | (score < tolerance * expected_score),
        }

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(docs, apply_text_udf(predict, schema, col(text_column)))
