"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfstar.operators.numbering import with_running_total


def lower_medians(df: DataFrame, group: str, value: str, output_col: str) -> DataFrame:
    """Return the median of ``value`` per group as ``output_col``, ignoring nulls.

    For an even count, the lower of the two middle values is used. Spark's exact percentile holds
    all of a group's distinct values in one task's memory; this uses a distributed histogram.
    """
    non_null = df.dropna(subset=[group, value])
    histogram = non_null.groupBy(group, value).agg(count("*").alias("_rows"))
    return (
        with_running_total(histogram, group, [value], "_rows")
        .filter("2 * running_total >= group_total")
        .groupBy(group)
        .agg(F.min(value).alias(output_col))
    )
