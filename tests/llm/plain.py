"""Naive pure-Python reference implementations of the operators, used as test oracles."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens: list[str], width: int = 5) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def base_measurements(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word code points, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(tokens))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(lower(text))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def find_near_duplicate_groups(
    rows: Iterable[tuple[int, str | None]],
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and the minimum ID in its connected component.

    All pairs that share a shingle are compared, and linked at Jaccard similarity >= 0.75.
    """
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            candidate_id
            for shingle in doc_shingles
            for candidate_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    }


def compute_target_shares(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate the total word count by cyclic weights 1, 2, 3, capped at 3x each source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped: dict[str | None, int] = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: Fraction(remaining_budget * w, sum(uncapped.values()))
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped
