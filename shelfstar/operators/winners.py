"""Deduplicate by key, keeping the first or last row in a given order.

These use aggregations rather than ranking windows: with map-side aggregation, a hot key shuffles
only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the entire first row per key by ``order_by``, plus any aggregates in ``aggs``."""
    return _deduplicate_by_key(df, key, order_by, aggs, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the entire last row per key by ``order_by``, plus any aggregates in ``aggs``."""
    return _deduplicate_by_key(df, key, order_by, aggs, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggs: Sequence[Column],
    selector: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key))
    deduped = df.groupBy(*key).agg(
        selector(values, struct(*order_by)).alias("_winner"), *aggs
    )
    return deduped.select(*key, "_winner.*", *deduped.columns[len(key) + 1 :])
