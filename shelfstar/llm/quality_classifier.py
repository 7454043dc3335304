"""Score document quality from text features and site-level priors using empirical Bayes.

A logistic regression gives each text's evidence: the log-likelihood ratio of good versus bad
quality. This evidence updates a prior, the rate of good documents under the same path. The path
rate is shrunk towards the host rate, and the host rate towards the corpus rate, with the amount
of shrinkage estimated from the variance between paths and between hosts respectively.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    log,
    struct,
    tanh,
    xxhash64,
)

from shelfstar.llm.batches import (
    to_list_array,
    apply_text_udf,
    split_words,
    hash_strings,
)
from shelfstar.llm.measurements import MEASUREMENTS, compute_measurements
from shelfstar.sources.scratch import materialize

MAX_EXAMPLES = 20_000
_WORD_BUCKETS = 128
_NUM_FEATURES = 2 * len(MEASUREMENTS) + _WORD_BUCKETS
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 25
# Bounds on prior strength, in pseudo-counts. The upper bound applies when sites do not differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model of a text's log-likelihood ratio, with the training set's positive rate."""

    weights: np.ndarray
    bias: float
    base_rate: float

    def evidence(self, text: Column) -> Column:
        """Return the log-likelihood ratio of good versus bad. Null text is treated as empty."""

        def score_batch(texts: pa.Array) -> dict:
            return {
                "evidence": (_extract_features(texts) * self.weights).sum(axis=1)
                + self.bias
            }

        return apply_text_udf(score_batch, "evidence double", text)["evidence"]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Build features from text length, per-word measurement rates and hashed term frequencies."""
    words = split_words(texts)
    n_words = np.maximum(words.counts, 1)[:, None]
    counts = [
        count
        for name, count in compute_measurements(texts, words).items()
        if name != "n_words"
    ]
    log_rates = np.log1p(np.column_stack(counts) / n_words)
    buckets = (hash_strings(words.vocabulary) % np.uint64(_WORD_BUCKETS)).astype(
        np.int64
    )
    flat_indices = words.rows * _WORD_BUCKETS + buckets[words.codes]
    term_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    return np.hstack(
        [
            np.log(n_words),
            n_words**-0.5,
            log_rates,
            np.sqrt(log_rates),
            np.sqrt(term_counts / n_words),
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a logistic regression on at most ``max_examples`` documents, sampled by id hash.

    ``labels`` maps ids to 1 (good) or 0 (bad). Rows with a null id or label are ignored, and
    multiple labels for one id are averaged. With fewer than two distinct label values, the model
    returns zero evidence for every text.
    """
    sample_order = xxhash64("id"), "id"
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    features = apply_text_udf(
        lambda batch: {"x": to_list_array(_extract_features(batch))},
        "x array<float>",
        col("text"),
    )
    examples = (
        texts.join(
            broadcast(mean_labels.orderBy(*sample_order).limit(max_examples)), "id"
        )
        .select("id", "label", features["x"].alias("x"))
        .groupBy("id", "label")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("id")
    )
    targets = examples["label"].to_numpy()
    base_rate = float((targets.sum() + 1) / (len(targets) + 2))
    if len(set(targets)) < 2:
        return QualityModel(np.zeros(_NUM_FEATURES), 0.0, base_rate)
    feature_matrix = (
        examples["x"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), _NUM_FEATURES)
    )
    weights, intercept = _fit_logistic_regression(feature_matrix, targets)
    return QualityModel(
        weights, intercept - math.log(base_rate / (1 - base_rate)), base_rate
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with a ridge penalty using Newton's method."""
    feature_means = features.mean(axis=0, dtype=np.float64)
    design = np.column_stack([features - feature_means, np.ones(len(targets))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1] - feature_means @ weights[:-1])


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document using its text and the other documents on its ``host`` and ``path``.

    Returns:
        One row per input row: its id, the ``pool_by_site`` columns, and ``kept``, which is true
        when the score is at least ``threshold``.
    """
    evidence_df = docs.select(
        col(id_column).alias("id"),
        host.alias("host"),
        path.alias("path"),
        model.evidence(col(text_column)).alias("evidence"),
    )
    scored = pool_by_site(materialize(evidence_df), model.base_rate)
    return scored.withColumn("kept", col("score") >= threshold).withColumnRenamed(
        "id", id_column
    )


def pool_by_site(evidence_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute each document's posterior from its evidence and a leave-one-out site prior.

    Sites are processed only through aggregations. A null host or path is treated as a regular
    grouping key, and duplicate rows are counted separately.

    Args:
        evidence_df: Columns ``id``, ``host``, ``path`` and ``evidence`` (a log-likelihood ratio).
        base_rate: Prior rate of good documents, used for the initial text-only score.

    Returns:
        The four input columns; ``host_prior`` and ``path_prior``, the expected rates of good
        documents at each level; and ``score``, the posterior probability that the document is good.
    """
    doc_scores = evidence_df.select(
        "id",
        "evidence",
        struct("host").alias("host_key"),
        struct("host", "path").alias("path_key"),
        _posterior(lit(base_rate), col("evidence")).alias("good"),
    )
    text_score = col("good")
    path_stats = materialize(
        doc_scores.groupBy("host_key", "path_key").agg(
            F.count("*").alias("n"),
            F.sum(text_score).alias("total"),
            F.sum(text_score * text_score).alias("squares"),
        )
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    host_stats = materialize(path_stats.groupBy("host_key").agg(*sum_aggs))
    corpus_stats = host_stats.agg(*sum_aggs).first()
    corpus_mean = lit(
        ((corpus_stats["total"] or 0) + base_rate) / ((corpus_stats["n"] or 0) + 1)
    )
    host_strength = _estimate_prior_strength(
        host_stats, corpus_mean, lit(corpus_stats["n"] or 1)
    )
    host_sums = host_stats.selectExpr("host_key", "n AS host_n", "total AS host_total")
    site_stats = materialize(path_stats.join(host_sums, "host_key").drop("host_key"))
    host_n = col("host_n")
    host_total = col("host_total")
    path_strength = _estimate_prior_strength(site_stats, host_total / host_n, host_n)

    host_prior = (host_total - text_score + host_strength * corpus_mean) / (
        host_n - 1 + host_strength
    )
    leave_one_out_total = col("total") - text_score
    path_prior = (leave_one_out_total + path_strength * host_prior) / (
        col("n") - 1 + path_strength
    )
    return doc_scores.join(site_stats, "path_key").select(
        "id",
        "path_key.*",
        "evidence",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        _posterior(path_prior, col("evidence")).alias("score"),
    )


def _posterior(prior: Column, evidence: Column) -> Column:
    """Apply Bayes' rule in log-odds space, clipping the prior away from 0 and 1."""
    prior = least(greatest(prior, lit(1e-9)), lit(1 - 1e-9))
    return (1 + tanh((log(prior / (1 - prior)) + evidence) / 2)) / 2


def _estimate_prior_strength(
    group_stats: DataFrame, parent_mean: Column, parent_n: Column
) -> float:
    """Estimate the weight of the parent mean, in pseudo-counts, by the method of moments.

    This is the ratio of within-group variance to between-group variance, where the latter is the
    observed variance of the group means minus sampling noise.
    """
    n, total = col("n"), col("total")
    within_ss, within_dof, between_ss, between_dof, effective_n = group_stats.agg(
        F.sum(col("squares") - total * total / n),
        F.sum(n - 1),
        F.sum(n * (total / n - parent_mean) ** 2),
        F.sum(1 - n / parent_n),
        F.sum(n * (1 - n / parent_n)),
    ).first()
    if not within_dof or not effective_n:
        return _STRONGEST_PRIOR
    within_variance = within_ss / within_dof
    between_variance = (between_ss - between_dof * within_variance) / effective_n
    if between_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(within_variance / between_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )
