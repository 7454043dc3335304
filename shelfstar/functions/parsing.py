"""Parse product page text into typed values. Malformed input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    nullifzero,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    when,
)

from shelfstar.functions.text import tokens
from shelfstar.model import MONEY_TYPE

# Source formats for ratings (one to five stars), stock counts and prices.
RATING_WORDS = ["One", "Two", "Three", "Four", "Five"]
STOCK_COUNT_PATTERN = r"\(([0-9]+) available\)"
NON_PRICE_CHARS = r"[^0-9.]"

_INTEGER = r"(?U)\A[\s\x1c-\x1f]*+([+-]?[0-9]++)[\s\x1c-\x1f]*+\z"


def parse_price(text: Column) -> Column:
    """Parse a price string into a decimal, rounded half up to cents.

    Everything but digits and dots is stripped, including currency symbols, minus signs and commas.
    Returns 0 if nothing remains, and null for a lone dot, multiple dots or decimal overflow.
    """
    digits = regexp_replace(text, NON_PRICE_CHARS, "")
    return when(digits == "", "0").otherwise(digits).try_cast(MONEY_TYPE)


def parse_stock(availability: Column) -> Column:
    """Parse the first count of the form ``(7 available)``; 0 if absent, null on overflow."""
    return concat(
        lit("0"), regexp_extract(availability, STOCK_COUNT_PATTERN, 1)
    ).try_cast("int")


def parse_count(text: Column) -> Column:
    """Parse an optionally signed integer, trimming whitespace; null if invalid or on overflow."""
    return regexp_extract(text, _INTEGER, 1).try_cast("int")


def extract_rating_word(rating_class: Column) -> Column:
    """Extract the star rating word, which is the element's second CSS class; null if missing."""
    return get(tokens(rating_class), 1)


def parse_rating(word: Column) -> Column:
    """Map a rating word to its number of stars; null if unrecognized."""
    return nullifzero(array_position(lit(RATING_WORDS), word)).cast("int")


def attribute_value(attrs: Column, key: str) -> Column:
    """Return the value of the last ``(k, v)`` entry matching ``key``; null if there is none."""
    reverse_position = array_position(reverse(attrs["k"]), key)
    return get(attrs["v"], (size(attrs) - reverse_position).cast("int"))
