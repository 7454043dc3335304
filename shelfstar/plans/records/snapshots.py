"""Daily snapshots of end-of-day stock per category.

An offer remains valid until the book is next seen in that shop, which may take years. Exploding it
to one row per day would multiply the record count by the number of days. Instead, its validity
interval is split into a few aligned blocks of 1, 2, 4, ... days. Offers are pre-aggregated by
category and block, and only those aggregates are exploded into daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from shelfstar.functions.money import potential_revenue
from shelfstar.functions.times import utc_date
from shelfstar.model import RAW_PRODUCTS, Table
from shelfstar.operators.joins import look_up
from shelfstar.operators.numbering import number_and_count
from shelfstar.operators.winners import last_per_key
from shelfstar.plans.records.cleaning import SIGHTING_ORDER, filter_valid, validate
from shelfstar.plans.records.sightings import OFFER_KEY
from shelfstar.sources import ParquetStore, read_table, create_scratch_store
from shelfstar.sources.scratch import materialize, scratch_scope

STOCK_SNAPSHOTS = Table(
    "stock_snapshots",
    {
        "snapshot_date": "date",
        "category_name": "string",
        "offers": "bigint",
        "sold_out": "bigint",
        "units": "bigint",
        "stock_value": "decimal(34,2)",
        "top_revenue": "decimal(24,2)",
    },
    key=("snapshot_date", "category_name"),
)


def write_stock_snapshots(records: DataFrame, store: ParquetStore) -> None:
    """Rebuild ``stock_snapshots`` from all scraped records, for each UTC day with a valid record.

    A shop's offer for a book is its latest valid record as of that day, and counts in full under
    every category the shop has listed the book in so far. Late-arriving records can change past
    days, so the table is written as a new version. The write is skipped if nothing has changed.
    """
    store.create_if_absent(STOCK_SNAPSHOTS)
    with scratch_scope(store.spark):
        current = materialize(STOCK_SNAPSHOTS.conform(_build_snapshots(records)))
        stored = store.read(STOCK_SNAPSHOTS)
        if not current.exceptAll(stored).union(stored.exceptAll(current)).isEmpty():
            store.replace(STOCK_SNAPSHOTS, current)


def _build_snapshots(records: DataFrame) -> DataFrame:
    sightings = materialize(
        filter_valid(validate(records)).select(
            *OFFER_KEY,
            *SIGHTING_ORDER,
            "category_name",
            "stock",
            potential_revenue().alias("revenue"),
            utc_date(col("seen_at")).alias("snapshot_date"),
        )
    )
    dates = sightings.select("snapshot_date").distinct()
    days, day_count = number_and_count(dates, ["snapshot_date"], "day", after=-1)
    blocks = _build_validity_intervals(
        sightings.join(days, "snapshot_date"), day_count
    ).select(
        "category_name",
        inline(_split_into_aligned_blocks(col("start"), col("end"), day_count)),
        lit(1).alias("offers"),
        (col("stock") == 0).cast("int").alias("sold_out"),
        col("stock").alias("units"),
        col("revenue").alias("stock_value"),
        col("revenue").alias("top_revenue"),
    )
    exploded_day = explode(sequence("first_day", "last_day"))
    daily = _aggregate_by_category(blocks, "first_day", "last_day").withColumn(
        "day", exploded_day
    )
    return _aggregate_by_category(daily, "day").join(days, "day")


def _build_validity_intervals(sightings: DataFrame, day_count: int) -> DataFrame:
    """Return the day interval ``[start, end)`` of each offer state, per category."""
    end_of_day = last_per_key(
        sightings.drop("category_name"), [*OFFER_KEY, "day"], SIGHTING_ORDER
    )
    # Each offer has at most one row per day here, so the day count bounds each window partition.
    end = lead("day", default=day_count).over(
        Window.partitionBy(*OFFER_KEY).orderBy("day")
    )
    first_listed = sightings.groupBy(*OFFER_KEY, "category_name").agg(
        F.min("day").alias("listed")
    )
    intervals = look_up(end_of_day.withColumn("end", end), first_listed, OFFER_KEY)
    return intervals.withColumn("start", greatest("day", "listed")).filter(
        "start < end"
    )


def _split_into_aligned_blocks(start: Column, end: Column, day_count: int) -> Column:
    """Split an interval into segment tree blocks, with at most one of each size at either end."""
    blocks = []
    for level in range(day_count.bit_length() + 1):
        low = shiftright(start + (1 << level) - 1, level)
        high = shiftright(end, level)
        for boundary, block_index in ((low, low), (high, high - 1)):
            first = shiftleft(block_index, level)
            block = struct(
                first.alias("first_day"), (first + (1 << level) - 1).alias("last_day")
            )
            blocks.append(when((low < high) & (boundary % 2 == 1), block))
    return array_compact(array(*blocks))


def _aggregate_by_category(df: DataFrame, *period_cols: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("offers", "sold_out", "units", "stock_value")
    )
    max_revenue = F.max("top_revenue").alias("top_revenue")
    return df.groupBy("category_name", *period_cols).agg(*sums, max_revenue)


def daily_stock_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return end-of-day offers, stock and potential revenue per category across all shops."""
    store = create_scratch_store(spark)
    write_stock_snapshots(read_table(spark, location, RAW_PRODUCTS), store)
    return store.read(STOCK_SNAPSHOTS)
