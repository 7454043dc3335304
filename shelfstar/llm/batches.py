"""NumPy and Arrow helpers for processing a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text, so process batches in slices.
_SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 1 << 10
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about 512 KiB; a long text may exceed this."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_text_udf(
    batch_fn: Callable[[pa.Array], Mapping[str, Any]], ddl: str, text: Column
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF of struct type ``ddl``; it returns one array per field."""
    schema = arrow_schema(ddl)

    @arrow_udf(ddl)
    def compute_in_slices(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(dict(batch_fn(texts[span])), schema)
            for span in slice_batch(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return compute_in_slices(sanitize_text(text))


class TokenizedBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in ``vocabulary``.
        rows: Each word's source row index.
        counts: The word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    row_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    codes = words.indices.to_numpy().astype(np.int64)
    return TokenizedBatch(
        words.dictionary, codes, row_ids, np.bincount(row_ids, minlength=len(texts))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across tasks."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_starts(row_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the start indices of sliding windows of ``width`` items that lie within one text."""
    end_row_ids = row_ids[width - 1 :]
    return np.flatnonzero(row_ids[: len(end_row_ids)] == end_row_ids)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each full sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return mix_bits(combined)


def encode_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode sliding windows of ``width`` codes as collision-free, zero-based ids."""
    n_windows = max(len(codes) - width + 1, 0)
    base = int(codes.max(initial=0)) + 1
    keys, key_range = codes[:n_windows], base
    for offset in range(1, width):
        if key_range * base >= 1 << 63:
            keys, key_range = _factorize(keys), n_windows
        keys = keys * base + codes[offset : offset + n_windows]
        key_range = key_range * base
    return _factorize(keys)


def _factorize(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size ``length``, true inside the windows of ``width`` at ``starts``."""
    mask = np.zeros(length, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
