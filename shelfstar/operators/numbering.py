"""Global row numbers, lag/lead and running totals without a single-partition window.

Rows are sorted into range partitions of roughly equal size, which splits skewed groups, and then
materialized so that executor loss cannot change the partition boundaries. Only per-partition
aggregates need to be shared between partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfstar.operators.joins import look_up
from shelfstar.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, ordered by ``order_by``, from ``after + 1``.

    If ``order_by`` has no ties, the numbers are independent of input partitioning and row order.
    """
    return number_and_count(df, order_by, output_col, after)[0]


def number_and_count(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of ``number_rows`` and the row count computed while numbering."""
    sorted_df = _sort_into_partitions(df, order_by)
    partitions = sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    for partition_id, size, min_row_id in partitions:
        offsets[partition_id] = after + 1 - min_row_id
        after += size
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    numbered = sorted_df.withColumn(output_col, col("_place") + offset).drop(
        "_slice", "_place"
    )
    return numbered, sum(size for _, size, _ in partitions)


def with_offset_row(
    df: DataFrame,
    index_col: str,
    group: Sequence[str],
    offset: int,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct ``output_col`` with ``columns`` from the row at ``offset`` in the same group.

    Implements ``lag`` or ``lead`` as a self-join on the row number in ``index_col``, which avoids
    skew from large groups. The struct is null if the group has no row at that offset.
    """
    offset_rows = df.select(
        *group,
        (col(index_col) - offset).alias(index_col),
        struct(*columns).alias(output_col),
    )
    return df.join(offset_rows, [*group, index_col], "left")


def with_running_total(
    df: DataFrame, group: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Add each group's cumulative sum (``running_total``) and sum (``group_total``) of ``value``.

    Rows with a null group key are dropped.
    """
    sorted_df = _sort_into_partitions(df, [group, *order_by])
    frame = (Window.unboundedPreceding, Window.currentRow)
    across_partitions = Window.partitionBy(group).orderBy("_slice").rowsBetween(*frame)
    within_partition = (
        Window.partitionBy(group, "_slice").orderBy("_place").rowsBetween(*frame)
    )
    partition_totals = sorted_df.groupBy(group, "_slice").agg(
        F.sum(value).alias("_own")
    )
    offsets = partition_totals.select(
        group,
        "_slice",
        (F.sum("_own").over(across_partitions) - col("_own")).alias("_before"),
        F.sum("_own").over(Window.partitionBy(group)).alias("group_total"),
    )
    cumsum = (col("_before") + F.sum(value).over(within_partition)).alias(
        "running_total"
    )
    return look_up(sorted_df, offsets, [group, "_slice"]).select(
        *df.columns, cumsum, "group_total"
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort and materialize ``df`` with a partition id (``_slice``) and a row id (``_place``).

    Row ids are consecutive within each partition.
    """
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return materialize(df.orderBy(*order_by).withColumns(id_cols))
