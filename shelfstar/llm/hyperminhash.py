"""HyperMinHash sketches of word shingles, and the exact shingle sets they approximate.

Implements Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). Shingle hashes are
partitioned into buckets. Each bucket's minimum hash is stored in a 16-bit register as its
leading-zero count and the ten bits after the leading one. An empty bucket's register is 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfstar.llm.batches import (
    distinct,
    mix_bits,
    split_words,
    hash_strings,
    encode_windows,
    hash_windows,
    window_starts,
)

MANTISSA_BITS = 10
# A float64 represents this many hash bits exactly, so its exponent gives the leading-zero count.
_HASH_BITS = 53
# Prune a pair only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


class ShingleBatch(NamedTuple):
    """The word shingles of a batch of texts, including duplicates.

    Attributes:
        rows: The row index of each shingle's text.
        hashes: A 64-bit hash of each shingle, stable across tasks.
        sets: Each text's distinct shingles as sorted integer IDs. IDs are collision-free, but are
            only comparable within the same batch.
    """

    rows: np.ndarray
    hashes: np.ndarray
    sets: list[np.ndarray]


def build_shingles(texts: pa.Array, width: int) -> ShingleBatch:
    """Shingle ASCII-lowercased texts. Fewer than ``width`` words are padded to one shingle."""
    words = split_words(pc.ascii_lower(texts))
    pad_code = len(words.vocabulary)
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    codes = np.insert(
        words.codes, np.repeat(np.cumsum(words.counts), pad_counts), pad_code
    )
    rows = np.repeat(np.arange(len(texts)), words.counts + pad_counts)
    starts = window_starts(rows, width)
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))[codes]
    members = distinct(rows[starts] << 32 | encode_windows(codes, width)[starts])
    sets = np.split(
        members & 0xFFFFFFFF, np.searchsorted(members >> 32, range(1, len(texts)))
    )
    return ShingleBatch(
        rows[starts], hash_windows(word_hashes, width)[starts], sets[: len(texts)]
    )


def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Return whether two shingle sets overlap with Jaccard similarity of at least ``percent``."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def build_sketches(shingles: ShingleBatch, num_buckets: int) -> np.ndarray:
    """Build one sketch per text, as a row of ``num_buckets`` registers."""
    flat_indices = shingles.rows * num_buckets + (
        shingles.hashes % np.uint64(num_buckets)
    ).astype(np.int64)
    values = mix_bits(~shingles.hashes) >> np.uint64(64 - _HASH_BITS) | np.uint64(1)
    min_hashes = np.full(len(shingles.sets) * num_buckets, 2.0**_HASH_BITS)
    np.minimum.at(min_hashes, flat_indices, values.astype(np.float64))
    fraction, exponent = np.frexp(min_hashes)
    leading_zeros = _HASH_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((leading_zeros + 1) << MANTISSA_BITS | mantissa)
        .astype("<u2")
        .reshape(-1, num_buckets)
    )


def serialise_sketches(registers: np.ndarray) -> pa.Array:
    """Serialise each sketch to a binary value."""
    return pa.array([row.tobytes() for row in registers], pa.binary())


def deserialise_sketches(
    serialised: pa.Array | pa.ChunkedArray, num_buckets: int
) -> np.ndarray:
    """Deserialise binary sketches into a register matrix."""
    return np.frombuffer(b"".join(serialised.to_pylist()), "<u2").reshape(
        -1, num_buckets
    )


def hash_bands(registers: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute ``num_bands`` LSH band hashes per sketch. Sketches must be non-empty."""
    banded = _fill_empty_buckets(registers).reshape(
        -1, num_bands, registers.shape[1] // num_bands
    )
    keys = mix_bits(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(banded.shape[2]):
        keys = mix_bits(keys + banded[:, :, offset])
    return keys.view(np.int64)


def _fill_empty_buckets(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed probe sequence.

    The registers of two short texts then match at a rate equal to their Jaccard similarity, rather
    than because both are empty (Shrivastava, "Optimal densification", ICML 2017).
    """
    num_buckets = registers.shape[1]
    probe_hashes = mix_bits(
        np.arange(1, num_buckets * num_buckets + 1, dtype=np.uint64)
    )
    densified = registers.copy()
    rows, columns = np.nonzero(registers == 0)
    for probe_buckets in probe_hashes.reshape(num_buckets, num_buckets).argsort(axis=0):
        if not len(rows):
            break
        fill_values = densified[rows, columns] = registers[rows, probe_buckets[columns]]
        rows = rows[fill_values == 0]
        columns = columns[fill_values == 0]
    return densified


def expected_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed, and a register represents an
    interval whose width is on average a fixed fraction of its value. This integrates over both.
    """
    total = (left_sizes + right_sizes).astype(np.float64)
    load_factor = total / num_buckets
    relative_width = 2.0**-MANTISSA_BITS / (2 * np.log(2))
    both_occupied = 1 - np.exp(-load_factor) * (1 + load_factor)
    return (
        num_buckets
        * relative_width
        * (left_sizes / total)
        * (right_sizes / total)
        * both_occupied
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and occupied bucket count."""
    occupied = np.count_nonzero(left | right, axis=-1)
    matches = occupied - np.count_nonzero(left != right, axis=-1)
    # Only shingles outside the intersection can collide by chance.
    overlap = np.minimum(
        matches / (occupied + matches) * (left_sizes + right_sizes), left_sizes - 0.5
    )
    left_only = left_sizes - overlap
    right_only = np.maximum(right_sizes - overlap, 0)
    return (
        matches - expected_collisions(left_only, right_only, left.shape[-1])
    ) / occupied, occupied


def may_meet_threshold(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a mask of pairs that may reach ``percent`` similarity, given sizes and sketches."""
    threshold = percent / 100
    estimate, occupied = estimate_jaccard(left, right, left_sizes, right_sizes)
    # Buckets sample the union without replacement, so the estimate is near exact for a small union.
    unsampled_fraction = np.maximum(
        1 - occupied * (1 + threshold) / (left_sizes + right_sizes), 0
    )
    std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / occupied)
    sizes_compatible = 100 * np.minimum(
        left_sizes, right_sizes
    ) >= percent * np.maximum(left_sizes, right_sizes)
    return sizes_compatible & (
        estimate + _STANDARD_ERRORS * std_error + 0.5 / occupied >= threshold
    )
