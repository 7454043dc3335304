"""Suffix array construction and repeated substring detection over integer tokens."""

from __future__ import annotations

import numpy as np

from shelfstar.llm.batches import distinct, run_start_mask


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007), by their
    current rank and the rank of the suffix ``prefix_length`` tokens ahead.
    """
    n_tokens = len(tokens)
    order = np.arange(n_tokens)
    ranks = np.zeros(n_tokens + 1, np.int64)
    tied = np.arange(n_tokens)
    sort_keys = tokens
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(sort_keys)
        order[tied] = suffixes = order[tied[sort_indices]]
        is_run_start = run_start_mask(sort_keys[sort_indices])
        ranks[suffixes] = 1 + np.maximum.accumulate(np.where(is_run_start, tied, 0))
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique]
        suffixes = suffixes[~is_unique]
        sort_keys = (
            ranks[suffixes] * (n_tokens + 1)
            + ranks[np.minimum(suffixes + prefix_length, n_tokens)]
        )
        prefix_length *= 2
    return order


def find_shared_substrings(
    tokens: np.ndarray, doc_indices: np.ndarray, length: int, min_docs: int
) -> np.ndarray:
    """Return one start offset per ``length``-token substring in at least ``min_docs`` documents.

    ``doc_indices`` holds each token's document index, in ascending order. Substrings never cross
    document boundaries. A longer repeat is reported as all of its ``length``-token substrings.
    """
    order = suffix_array(tokens)
    order = order[order <= len(tokens) - length]
    order = order[doc_indices[order] == doc_indices[order + length - 1]]
    # Suffixes with a common prefix are adjacent, so each substring is one interval of the array.
    match_indices = np.arange(1, len(order))
    for offset in range(length):
        matches_previous = (
            tokens[order[match_indices] + offset]
            == tokens[order[match_indices - 1] + offset]
        )
        match_indices = match_indices[matches_previous]
    is_interval_start = np.ones(len(order), bool)
    is_interval_start[match_indices] = False
    interval_ids = np.cumsum(is_interval_start) - 1
    doc_counts = np.bincount(distinct(interval_ids << 32 | doc_indices[order]) >> 32)
    return order[is_interval_start][doc_counts >= min_docs]
