"""Repair the stale and duplicate star schema rows left by insert-only and append loads.

A new table version is written only if there are changes; the old one stays current until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, struct

from shelfstar.model import BOOK_CATEGORY, FACT_BOOK, MEASURES, STAR_TABLES, Table
from shelfstar.operators.winners import first_per_key
from shelfstar.plans.analysis.star import StarSchema
from shelfstar.plans.loads.star import DIMENSION_SOURCES, current_facts, load_star
from shelfstar.sources import ParquetStore, Store, open_store, create_working_copy
from shelfstar.sources.scratch import materialize, scratch_scope


def remove_repeated_facts(star: ParquetStore) -> DataFrame:
    """Deduplicate facts, keeping the first per book and category and all facts with a null key.

    Returns:
        The ``fact_id`` of each retained fact that had duplicates, and the number ``removed``.
    """
    null_key_fact_id = expr(
        "if(book_key IS NULL OR category_key IS NULL, fact_id, NULL)"
    )
    facts = star.read(FACT_BOOK).withColumn("keyless", null_key_fact_id)
    removed_count = (count("*") - 1).alias("removed")
    deduplicated = materialize(
        first_per_key(facts, [*FACT_BOOK.key, "keyless"], ["fact_id"], removed_count)
    )
    duplicate_counts = deduplicated.filter("removed > 0").select("fact_id", "removed")
    if not duplicate_counts.isEmpty():
        star.replace(FACT_BOOK, deduplicated)
    return duplicate_counts


def synchronize_star(source: Store, star: ParquetStore) -> None:
    """Synchronize the star schema with the normalized store, preserving surrogate keys.

    Dimension rows are overwritten with source values (SCD Type 1), or retained if deleted from the
    source. Each link keeps one fact with its book's current measures; all other facts are deleted.
    """
    load_star(source, star)
    with scratch_scope(star.spark):
        for dimension, source_table in DIMENSION_SOURCES.items():
            _update_dimension_table(star, dimension, source.read(source_table))
        _update_fact_table(star, current_facts(source, star))


def _update_dimension_table(
    star: ParquetStore, dimension: Table, source_df: DataFrame
) -> None:
    join_keys = list(dimension.key)
    attributes = struct(
        *(
            name
            for name in dimension.columns
            if name not in (dimension.serial, *join_keys)
        )
    )
    compared = (
        star.read(dimension)
        .select(dimension.serial, *join_keys, attributes.alias("stored"))
        .join(
            source_df.select(*join_keys, attributes.alias("current")), join_keys, "left"
        )
        .withColumn("current", coalesce("current", "stored"))
    )
    if not compared.filter("current IS DISTINCT FROM stored").isEmpty():
        star.replace(
            dimension, compared.select(dimension.serial, *join_keys, "current.*")
        )


def _update_fact_table(star: ParquetStore, source_facts: DataFrame) -> None:
    join_keys = list(FACT_BOOK.key)
    existing = star.read(FACT_BOOK)
    deduplicated = first_per_key(
        existing.select(*join_keys, "fact_id", struct(*MEASURES).alias("stored")),
        join_keys,
        ["fact_id"],
    )
    facts = materialize(
        source_facts.dropDuplicates(join_keys).join(deduplicated, join_keys)
    )
    if (
        facts.filter(struct(*MEASURES).eqNullSafe(col("stored"))).count()
        < existing.count()
    ):
        star.replace(FACT_BOOK, facts)


def dedupe_facts(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate a copy of the fact table; return the remaining facts with ``removed`` counts."""
    star = create_working_copy(spark, location, FACT_BOOK)
    duplicate_counts = remove_repeated_facts(star)
    return (
        star.read(FACT_BOOK)
        .join(duplicate_counts, "fact_id", "left")
        .fillna({"removed": 0})
    )


def star_sync(spark: SparkSession, location: str) -> DataFrame:
    """Synchronize a copy of the star schema with the normalized store and return its facts."""
    star = create_working_copy(spark, location, *STAR_TABLES)
    synchronize_star(open_store(spark, location), star)
    return StarSchema.read(star).flattened.select(
        *BOOK_CATEGORY.key, "title", "category_name", "category_url", *MEASURES
    )
