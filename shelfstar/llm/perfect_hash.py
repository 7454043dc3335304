"""A minimal perfect hash function over 32-byte digests, using about three bits per digest.

The construction is BBHash (Limasset et al., SEA 2017). Each level is a bit array with a bit set
at every position that exactly one digest hashes to; colliding digests move to the next level.
A digest's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfstar.llm.batches import mix_bits

NO_SLOT = -1
_BITS_PER_DIGEST = 2


def build_levels(digests: Sequence[bytes]) -> list[bytes]:
    """Build BBHash levels mapping each digest to a unique slot from 0. Digests must be distinct."""
    if len(set(digests)) < len(digests):
        raise ValueError("A perfect hash function needs distinct digests.")
    remaining, levels = _to_uint64_words(digests), []
    while len(remaining):
        n_bits = 8 * -(-_BITS_PER_DIGEST * len(remaining) // 8)
        positions = _hash_positions(remaining, len(levels), n_bits)
        is_unique = np.bincount(positions, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique).tobytes())
        remaining = remaining[~is_unique[positions]]
    return levels


def find_slots(levels: Sequence[bytes], digests: Sequence[bytes]) -> np.ndarray:
    """Return each digest's slot. Unknown digests get an arbitrary slot or ``NO_SLOT``."""
    words = _to_uint64_words(digests)
    slots = np.full(len(words), NO_SLOT)
    remaining, rank_offset = np.arange(len(words)), 0
    for level_index, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool)
        positions = _hash_positions(words[remaining], level_index, len(bits))
        found = bits[positions]
        slots[remaining[found]] = rank_offset + np.cumsum(bits)[positions[found]] - 1
        remaining = remaining[~found]
        rank_offset = rank_offset + int(bits.sum())
    return slots


def _to_uint64_words(digests: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _hash_positions(words: np.ndarray, level_index: int, n_bits: int) -> np.ndarray:
    state = mix_bits(np.full(len(words), level_index + 1, np.uint64))
    for word in words.T:
        state = mix_bits(state + word)
    return (state % np.uint64(n_bits)).astype(np.int64)
