"""Salt skewed keys to split groups too large for one task into bounded-size partitions.

Ordinary joins do not need this, since Spark handles skewed join keys itself. Use it for
operations that must process a group's rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, explode, lit, pmod, sequence, xxhash64

from shelfstar.sources.scratch import materialize


def find_skewed_keys(
    df: DataFrame, key: str, size_agg: Column, max_size: int, *extra_aggs: Column
) -> DataFrame:
    """Return keys whose ``size_agg`` exceeds ``max_size``, with their salt count as ``parts``."""
    n_salts = ceil(size_agg / max_size).cast("int").alias("parts")
    return materialize(df.groupBy(key).agg(n_salts, *extra_aggs).filter("parts > 1"))


def salt_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Add a hash-based salt column, ``part``, which is 0 for keys that are not skewed."""
    salt = pmod(xxhash64(salt_by), coalesce("parts", lit(1))).cast("int")
    return df.join(skewed_keys, key, "left").withColumn("part", salt).drop("parts")


def replicate_for_salts(df: DataFrame, skewed_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each row for every ``part`` that ``salt_skewed_keys`` can assign to its key."""
    salts = sequence(lit(0), coalesce("parts", lit(1)) - 1)
    with_salt_counts = df.join(skewed_keys.select(key, "parts"), key, "left")
    return with_salt_counts.withColumn("part", explode(salts)).drop("parts")
