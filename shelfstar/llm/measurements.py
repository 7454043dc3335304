"""Per-document text statistics, computed in a single pass over the words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfstar.llm.batches import (
    TokenizedBatch,
    window_coverage_mask,
    run_start_mask,
    encode_windows,
    window_starts,
)

MEASUREMENTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any run of five that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "top_word_count": "times that the commonest word occurs",
    "n_lettered_words": "words with a letter",
    "n_upper_words": "words with letters in upper case only",
}
_SYMBOL = r"[#*$%&|<>]"
_PHRASE_WORDS = 5


def compute_measurements(
    texts: pa.Array, words: TokenizedBatch
) -> dict[str, np.ndarray]:
    """Compute all ``MEASUREMENTS`` for a batch of texts, given its tokenized ``words``."""

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        weights = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return np.bincount(words.rows, weights, len(texts)).astype(np.int64)

    line_counts, distinct_line_counts = _count_lines(texts)
    distinct_word_counts, top_word_counts = _word_frequencies(words)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, _SYMBOL)),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_lines": line_counts,
        "n_distinct_words": distinct_word_counts,
        "top_word_count": top_word_counts,
        "n_lettered_words": sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
    }


def _count_lines(texts: pa.Array) -> np.ndarray:
    counts = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts.append((len(lines), len(set(lines))))
    return np.array(counts, np.int64).reshape(-1, 2).T


def _word_frequencies(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys = np.sort(words.rows << 32 | words.codes)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    rows = sorted_keys[run_starts] >> 32
    max_counts = np.zeros_like(words.counts)
    np.maximum.at(max_counts, rows, np.diff(run_starts, append=len(sorted_keys)))
    return np.bincount(rows, minlength=len(max_counts)), max_counts


def _count_repeated_phrase_words(words: TokenizedBatch) -> np.ndarray:
    starts = window_starts(words.rows, _PHRASE_WORDS)
    row_phrase_keys = (
        words.rows[starts] << 32 | encode_windows(words.codes, _PHRASE_WORDS)[starts]
    )
    phrase_ids = pa.array(row_phrase_keys).dictionary_encode().indices.to_numpy()
    is_repeated = window_coverage_mask(
        starts[np.bincount(phrase_ids)[phrase_ids] > 1], _PHRASE_WORDS, len(words.rows)
    )
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))
