"""Exact decimal amounts derived from the measures of a book or fact row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def total_price() -> Column:
    """Return the price including tax, or null if the price or the tax is null."""
    return col("price_no_tax") + col("tax")


def potential_revenue() -> Column:
    """Return the revenue, including tax, from selling all units in stock."""
    return total_price() * col("stock")
