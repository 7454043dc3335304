"""Skew-tolerant many-to-one joins.

Broadcasts are never forced without a size check. Spark broadcasts the lookup side if it is below
the threshold, and otherwise shuffles both sides and splits skewed partitions (AQE skew join).
Splitting requires both sides to come directly from a shuffle, which is not the case for an
aggregate already partitioned by the join key. These helpers work around that limitation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    xxhash64,
)

from shelfstar.sources.scratch import materialize

BROADCAST_IDS = 2_000_000
_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
# Gives the Bloom filter a false positive rate of about 1%.
_BITS_PER_KEY = 10
# Keys in under 1 / _MAX_SPLITS of the rows never count as hot, which bounds the top-k sketch size.
_MAX_SPLITS = 1_000


def look_up(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a derived table with few rows per key, allowing AQE to split hot keys."""
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def with_group_aggregates(rows: DataFrame, group: str, *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row, dropping rows with a null group key.

    A window would process a whole group in one task, whereas this join can be split.
    """
    return look_up(rows, rows.groupBy(group).agg(*aggs), group)


def find_oversized_groups(
    rows: DataFrame, group: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups with more than ``max_rows`` rows, or None if there are none."""
    keys = rows.groupBy(*group).count().filter(col("count") > max_rows).drop("count")
    return None if keys.isEmpty() else materialize(keys)


def can_share_shuffle(rows: DataFrame, group: Sequence[str], key: str) -> bool:
    """Return whether grouping by ``group`` and joining on ``key`` should share a shuffle by key.

    Sharing the shuffle prevents map-side aggregation, which is worth a second shuffle if one key
    exceeds a task's share of the rows or groups average more than two rows. Both conditions are
    estimated with bounded-size sketches.
    """
    num_splits = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SPLITS
    )
    row_count, group_count, top_key_counts = rows.agg(
        F.count("*"),
        approx_count_distinct(xxhash64(*group)),
        expr(f"approx_top_k(`{key}`, 1, {4 * num_splits}).count"),
    ).first()
    return max(top_key_counts, default=0) * num_splits <= row_count <= 2 * group_count


def prefilter_by_id(rows: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Prefilter a large table scan to the rows that can join ``batch`` on a 64-bit id.

    The batch's id range is pushed down to the scan, and its ids are broadcast if there are at most
    ``BROADCAST_IDS``. Above that limit only the range filter applies, so callers must still join.
    """
    ids = batch.select(id_col)
    count, min_id, max_id = ids.agg(F.count("*"), F.min(id_col), F.max(id_col)).first()
    in_range = rows.filter(col(id_col).between(lit(min_id), lit(max_id)))
    if count > BROADCAST_IDS:
        return in_range
    return in_range.join(broadcast(ids), id_col, "left_semi")


def prefilter_by_key_hash(
    rows: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large table scan to the rows that can join ``batch`` on a key of any width.

    The keys' 64-bit hashes are broadcast if there are at most ``BROADCAST_IDS``. Above that limit
    nothing is filtered, and hash collisions cause false positives, so callers must still join.
    """
    hashes = materialize(batch.select(xxhash64(*key).alias("_hash")).distinct())
    if hashes.count() > BROADCAST_IDS:
        return rows
    return rows.join(broadcast(hashes), xxhash64(*key) == col("_hash"), "left_semi")


@contextmanager
def bloom_filtering(spark: SparkSession, num_keys: int) -> Iterator[None]:
    """Temporarily tune runtime Bloom filters for a join to a filtered table of ``num_keys`` keys.

    The filter prunes the scan before the shuffle. Spark caps it at ``maxNumBits``, 8 MB by default,
    so the false positive rate rises beyond a few million keys. Settings already set on the session
    are not overridden.
    """
    settings = {
        f"{_BLOOM_FILTER}.applicationSideScanSizeThreshold": "0",
        f"{_BLOOM_FILTER}.creationSideThreshold": "1g",
        f"{_BLOOM_FILTER}.expectedNumItems": max(num_keys, 1),
        # A filter tuned for too few keys sets too many bits per key and saturates.
        f"{_BLOOM_FILTER}.maxNumItems": max(num_keys, 1),
        f"{_BLOOM_FILTER}.numBits": max(num_keys, 1) * _BITS_PER_KEY,
    }
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
