"""Exact deduplication against a historical corpus, indexed by a minimal perfect hash function.

The index has one row per shard. Each shard stores a hash function over a few thousand distinct
digests and one slot per digest: the full digest, the row key of the canonical document, and the
document count. Write the index as Parquet to deduplicate later crawls against it.

Texts are compared after ASCII lowercasing; null is treated as an empty string.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfstar.llm.batches import apply_text_udf, sanitize_text
from shelfstar.llm.columns import ascii_lower, row_key
from shelfstar.llm.parts import find_skewed_keys, replicate_for_salts, salt_skewed_keys
from shelfstar.llm.perfect_hash import NO_SLOT, build_levels, find_slots
from shelfstar.operators.joins import bloom_filtering, look_up
from shelfstar.sources.scratch import materialize

DIGESTS_PER_SHARD = 4_096
LOOKUPS_PER_PARTITION = 50_000


def build_index(
    history: DataFrame,
    earlier: DataFrame | None = None,
    shard_digests: int = DIGESTS_PER_SHARD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Index the distinct texts of ``history``; among duplicates, the largest id is canonical.

    If an ``earlier`` index is given, its entries are merged in without rereading their texts, and
    its canonical documents take precedence.

    Returns:
        One row per non-empty ``shard``: the total number of ``shards``, the ``levels`` of its hash
        function, and its ``slots`` of ``digest``, ``winner`` (canonical row key) and ``copies``.
    """
    digests = _compute_digests(_select_keyed_texts(history, id_column, text_column))
    entries = digests.selectExpr(
        "digest", "key AS winner", "1L AS copies", "false AS settled"
    )
    if earlier is not None:
        entries = entries.unionByName(
            earlier.selectExpr("inline(slots)", "true AS settled")
        )
    canonical_key = F.max(struct("settled", "winner"))["winner"].alias("winner")
    distinct = materialize(
        entries.groupBy("digest").agg(canonical_key, F.sum("copies").alias("copies"))
    )
    shards = max(
        math.ceil(distinct.count() / shard_digests), _get_shuffle_partitions(history)
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        digest_list = rows["digest"].to_pylist()
        levels = build_levels(digest_list)
        slots = rows.drop_columns("shard").take(
            find_slots(levels, digest_list).argsort()
        )
        slot_list = pa.ListArray.from_arrays(
            [0, len(slots)], slots.to_struct_array().chunk(0)
        )
        shard_columns = {
            "shard": rows["shard"][:1],
            "shards": [shards],
            "levels": [levels],
        }
        return pa.table({**shard_columns, "slots": slot_list})

    slot_type = distinct.schema.simpleString()
    schema = f"shard long, shards long, levels array<binary>, slots array<{slot_type}>"
    sharded = distinct.withColumn("shard", _shard_id(shards))
    return materialize(sharded.groupBy("shard").applyInArrow(build_shard, schema))


def find_exact_duplicates(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame,
    part_lookups: int = LOOKUPS_PER_PARTITION,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Map each document to the canonical document of its duplicate group.

    A document matches the history if its slot holds the same digest and the canonical text,
    fetched from ``history`` by row key, is byte-identical after normalization. All other documents,
    including those whose canonical document has since been changed or removed, are grouped by
    digest, and the largest id is kept. To deduplicate a single corpus, also pass it as ``history``.

    Null ids sort lowest. Duplicate rows are each counted and get the same result.

    Returns:
        For each row: its id; ``keep_id``; ``group_size``, counted over the history for a match and
        over ``docs`` otherwise; ``kept`` (``keep_id`` is its own id); ``digest``, the SHA-256 of
        the lowercased text; and ``in_history``.
    """
    texts = _select_keyed_texts(docs, id_column, text_column)
    lookups = materialize(
        _look_up_digests(_compute_digests(texts), index, part_lookups)
    )
    candidates = lookups.filter("key != winner")
    non_candidates = lookups.filter("(key != winner) IS NOT TRUE")
    confirmed = _verify_duplicates(
        candidates, texts, _select_keyed_texts(history, id_column, text_column)
    )
    compared = materialize(
        candidates.join(confirmed, "key", "left").fillna(False, "in_history")
    )
    classified = compared.unionByName(
        non_candidates.withColumn("in_history", col("winner").isNotNull())
    )

    unmatched = classified.filter("NOT in_history").select(
        "key", "digest", "in_history"
    )
    new_groups = unmatched.groupBy("digest").agg(
        F.max("key").alias("winner"), count("*").alias("copies")
    )
    regrouped = look_up(unmatched, new_groups, "digest")
    matched = classified.filter("in_history").select(*regrouped.columns)
    return matched.union(regrouped).select(
        col("key.id").alias(id_column),
        col("winner.id").alias("keep_id"),
        col("copies").alias("group_size"),
        col("key").eqNullSafe(col("winner")).alias("kept"),
        "digest",
        "in_history",
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = col(text_column)
    return docs.select(row_key(col(id_column), text).alias("key"), text.alias("text"))


def _compute_digests(texts: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.Array) -> dict:
        normalized = pc.ascii_lower(batch).cast(pa.large_binary()).to_pylist()
        return {"digest": [hashlib.sha256(text).digest() for text in normalized]}

    digest = apply_text_udf(hash_batch, "digest binary", col("text"))["digest"]
    return texts.select("key", digest.alias("digest"))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(shards))


def _look_up_digests(
    digests: DataFrame, index: DataFrame, part_lookups: int
) -> DataFrame:
    """Add each digest's ``winner`` and ``copies`` from the index, or nulls if it is not indexed.

    Lookups are not grouped by digest. A shard with more than ``part_lookups`` lookups, or well
    above the per-task average, is salted across several tasks.
    """
    (shards,) = index.select("shards").first() or (1,)
    routing_columns = {
        "shard": _shard_id(shards),
        "serial": monotonically_increasing_id(),
    }
    lookups = materialize(digests.withColumns(routing_columns))
    skew_threshold = 1 + int(1.25 * lookups.count() / _get_shuffle_partitions(lookups))
    skewed_shards = find_skewed_keys(
        lookups, "shard", count("*"), min(part_lookups, skew_threshold)
    )

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        levels = pc.list_flatten(shard["levels"]).to_pylist()
        slot_ids = find_slots(levels, queries["digest"].to_pylist())
        slots = pc.list_flatten(shard["slots"]).take(
            pa.array(slot_ids, mask=slot_ids == NO_SLOT)
        )
        return queries.select(["key", "digest"]).append_column("slot", slots)

    slot_type = index.schema["slots"].dataType.elementType
    lookup_groups = salt_skewed_keys(
        lookups, skewed_shards, "shard", col("serial")
    ).groupBy("shard", "part")
    index_groups = replicate_for_salts(index, skewed_shards, "shard").groupBy(
        "shard", "part"
    )
    schema = lookups.select(
        "key", "digest", lit(None).cast(slot_type).alias("slot")
    ).schema
    matching_slot = when(col("slot.digest") == col("digest"), col("slot"))
    return (
        lookup_groups.cogroup(index_groups)
        .applyInArrow(probe_shard, schema)
        .withColumn("slot", matching_slot)
        .select("key", "digest", "slot.winner", "slot.copies")
    )


def _verify_duplicates(
    candidates: DataFrame, texts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the keys of candidates whose text matches that of their canonical document."""
    fetched = _fetch_texts(candidates, texts, history)
    originals = fetched.filter("key = winner").selectExpr("winner", "text AS original")
    text = sanitize_text(col("text"))
    original = sanitize_text(col("original"))
    return (
        look_up(fetched.filter("key != winner"), originals, "winner")
        .filter((text == original) | (ascii_lower(text) == ascii_lower(original)))
        .select("key", lit(True).alias("in_history"))
    )


def _fetch_texts(
    candidates: DataFrame, texts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return ``key``, ``winner`` and ``text`` for each candidate and its canonical document.

    A Bloom filter keeps unrelated texts out of the shuffle. If ``texts`` and ``history`` are the
    same corpus, it is scanned only once.
    """
    sources = [texts] if texts.sameSemantics(history) else [texts, history]
    candidate_keys = candidates.select("key", "winner", lit(0).alias("source"))
    canonical_keys = candidates.select("winner", "winner", lit(len(sources) - 1))
    fetch_keys = materialize(candidate_keys.union(canonical_keys).distinct())
    fetched = (
        source.join(
            fetch_keys.filter(col("source") == source_id), "key"
        ).dropDuplicates(["key"])
        for source_id, source in enumerate(sources)
    )
    with bloom_filtering(texts.sparkSession, fetch_keys.count()):
        return materialize(
            reduce(DataFrame.union, fetched).select("key", "winner", "text")
        )
