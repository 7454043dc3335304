"""Near-duplicate detection using HyperMinHash LSH banding and exact Jaccard verification.

Each distinct text is sketched once, and texts with a matching band of registers share a bucket.
All pairs in a bucket are covered without materializing them:

1. Each bucket's pivot is compared with the other members. This connects a cluster of near
   duplicates of any size in linear time.
2. Buckets that still span multiple components are split into bounded-size tiles. Within a tile,
   only texts from different components are compared, and only until they are connected.

Both steps use the collision-corrected similarity estimate to select pairs for exact verification.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfstar.llm.batches import to_list_array, apply_text_udf, sanitize_text
from shelfstar.llm.columns import row_key, with_struct_fields
from shelfstar.llm.hyperminhash import (
    hash_bands,
    may_meet_threshold,
    serialise_sketches,
    meets_jaccard_threshold,
    build_shingles,
    build_sketches,
    deserialise_sketches,
)
from shelfstar.operators.components import find_connected_components
from shelfstar.operators.joins import look_up
from shelfstar.sources.scratch import materialize

_EDGE_SCHEMA = "one long, other long"
# Per-text overhead added to the shingle count, which caps the number of short texts in a block.
_LOAD_PER_TEXT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_registers) **
    bands``: with the defaults, 2 in a million at 75% and 5 in a billion at 80%. A lower
    ``percent`` needs shorter or more bands.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        bands: Number of bands per sketch.
        band_registers: Number of registers per band.
        block_shingles: Approximate number of shingles per side of a tile. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_registers: int = 5
    block_shingles: int = 200_000

    @property
    def registers(self) -> int:
        """Total number of registers in a sketch."""
        return self.bands * self.band_registers


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than one shingle is
    treated as a single shingle; a null text or one with no words has no shingles and matches
    nothing. Rows with null or duplicate ids are treated as separate documents.

    Returns:
        One row per input row: its id, ``n_shingles``, ``component_id`` (the minimum id in its
        group, or null if all are null) and ``kept`` (whether its id equals ``component_id``).
    """
    groups = _assign_groups(docs, similarity, id_column, text_column)
    return groups.select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("first.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one full row per ``near_duplicate_groups`` group, keeping the lowest id."""
    canonical_keys = (
        _assign_groups(docs, similarity, id_column, text_column)
        .filter("key = first")
        .select("key")
    )
    key = row_key(col(id_column), col(text_column)).alias("key")
    canonical_rows = docs.select(key, struct("*").alias("row")).join(
        canonical_keys, "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group's canonical key (``first``)."""
    text = col(text_column)
    texts = docs.select(
        row_key(col(id_column), text).alias("key"), sanitize_text(text).alias("text")
    )
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketches = materialize(
        with_struct_fields(hashed_texts, _sketch_text(col("text"), similarity)).drop(
            "text"
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(_min_key().alias("key"))
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_component_roots(nodes, texts, similarity)
    node_components = _with_component(nodes.select("node", "key", "digest"), roots)
    canonical_keys = node_components.groupBy("component").agg(_min_key().alias("first"))
    canonical_by_digest = look_up(node_components, canonical_keys, "component").select(
        "digest", "first"
    )
    return sketches.join(canonical_by_digest, "digest", "left").select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


def _min_key() -> Column:
    return F.min(struct(col("key.id").isNull(), "key"))["key"]


def _sketch_text(text: Column, similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> dict:
        shingles = build_shingles(texts, similarity.shingle_words)
        registers = serialise_sketches(build_sketches(shingles, similarity.registers))
        return {
            "n_shingles": [len(shingle_set) for shingle_set in shingles.sets],
            "registers": registers,
        }

    return apply_text_udf(sketch_batch, "n_shingles long, registers binary", text)


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its connected component."""
    members = _bucket_members(nodes, similarity)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    node_data = materialize(
        candidate_nodes.join(texts, "key")
        .dropDuplicates(["key"])
        .select("node", "registers", "text")
    )
    roots = find_connected_components(
        _links(_group_by_pivot(members), node_data, similarity), "one", "other"
    )
    remaining_edges = _links(
        _find_unresolved_buckets(members, roots), node_data, similarity
    )
    return find_connected_components(remaining_edges.union(roots), "one", "other")


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-node LSH ``bucket``, with the lowest node as ``pivot``."""

    def compute_band_hashes(serialised_sketches: pa.Array) -> pa.Array:
        return to_list_array(
            hash_bands(
                deserialise_sketches(serialised_sketches, similarity.registers),
                similarity.bands,
            )
        )

    buckets = arrow_udf(compute_band_hashes, "array<long>")("registers")
    node_buckets = nodes.select("node", "n_shingles", explode(buckets).alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return materialize(
        node_buckets.join(
            materialize(bucket_stats.filter("size > 1").drop("size")), "bucket"
        )
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    component = coalesce("root", "node")
    return (
        df.join(roots, "node", "left").withColumn("component", component).drop("root")
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one group per pivot, flagging the other members of its buckets as ``bulk``."""
    return members.select(
        col("pivot").alias("group"),
        "node",
        "n_shingles",
        col("node").alias("component"),
        (col("node") != col("pivot")).alias("bulk"),
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build one group per multi-component bucket, flagging its largest component as ``bulk``."""
    non_pivots = _with_component(members.filter("node != pivot"), roots)
    unresolved_buckets = (
        non_pivots.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("spans"),
        )
        .filter("spans > 1")
    )
    is_bulk = (col("component") == col("largest.component")).alias("bulk")
    return materialize(
        look_up(non_pivots, unresolved_buckets, "bucket").select(
            col("bucket").alias("group"), "node", "n_shingles", "component", is_bulk
        )
    )


def _links(
    groups: DataFrame, node_data: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components that contain near duplicates within each group.

    Each group is split into blocks, with ``bulk`` blocks last. A tile pairs a non-bulk block with
    itself or any later block, so bulk rows are never compared with each other.
    """
    row_cost = col("n_shingles") + _LOAD_PER_TEXT
    is_bulk = col("bulk")
    block_counts = groups.groupBy("group").agg(
        *(
            ceil(
                F.sum(when(condition, row_cost).otherwise(0))
                / similarity.block_shingles
            ).alias(name)
            for condition, name in ((~is_bulk, "leading"), (is_bulk, "trailing"))
        )
    )
    node_hash = xxhash64("node")
    n_leading = col("leading")
    n_trailing = col("trailing")
    block = when(is_bulk, n_leading + pmod(node_hash, n_trailing)).otherwise(
        pmod(node_hash, n_leading)
    )
    paired_blocks = sequence(
        lit(0), when(is_bulk, n_leading).otherwise(n_leading + n_trailing) - 1
    )
    tiles = (
        look_up(groups, block_counts, "group")
        .join(node_data, "node")
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("bulk", "leading", "trailing", "partner")
    )
    # The selected edges depend on row order, so sort to keep task retries deterministic.
    return tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile.sort_by("node"), similarity), _EDGE_SCHEMA
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of Jaccard-verified edges between a tile's two blocks."""
    labels = tile["component"].to_numpy().copy()
    candidates = _find_candidate_pairs(tile, labels, similarity)
    edges = []
    if candidates:
        row_indices = np.unique(
            np.concatenate([list(candidates), *candidates.values()])
        )
        texts = tile["text"].take(row_indices).combine_chunks()
        shingle_sets = dict(
            zip(
                row_indices.tolist(),
                build_shingles(texts, similarity.shingle_words).sets,
            )
        )
        for left, right_indices in candidates.items():
            for right in right_indices[labels[right_indices] != labels[left]].tolist():
                is_disconnected = labels[left] != labels[right]
                if is_disconnected and meets_jaccard_threshold(
                    shingle_sets[left], shingle_sets[right], similarity.percent
                ):
                    edges.append((labels[left], labels[right]))
                    labels[labels == labels[right]] = labels[left]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def _find_candidate_pairs(
    tile: pa.Table, labels: np.ndarray, similarity: SimilarityConfig
) -> dict[int, np.ndarray]:
    """Map rows in the ``low`` block to rows in the ``high`` block that pass the sketch filter."""
    blocks = tile["block"].to_numpy()
    shingle_counts = tile["n_shingles"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    registers = deserialise_sketches(tile["registers"], similarity.registers)
    high_indices = np.flatnonzero(blocks == high)
    candidates = {}
    for left in np.flatnonzero(blocks == low).tolist():
        right_indices = high_indices[
            (labels[high_indices] != labels[left])
            & ((low != high) | (high_indices > left))
        ]
        if len(right_indices):
            sketch_args = (
                registers[left],
                registers[right_indices],
                shingle_counts[left],
                shingle_counts[right_indices],
            )
            candidates[left] = right_indices[
                may_meet_threshold(*sketch_args, similarity.percent)
            ]
    return {
        left: right_indices
        for left, right_indices in candidates.items()
        if len(right_indices)
    }
