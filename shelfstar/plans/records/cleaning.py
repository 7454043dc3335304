"""Validate scraped records and parse their text into typed book fields.

The same rules apply to previously scraped records and those extracted from archived pages. They
use only column expressions, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, struct

from shelfstar.functions.parsing import (
    attribute_value,
    parse_count,
    parse_price,
    parse_rating,
    parse_stock,
    extract_rating_word,
)
from shelfstar.model import BOOK_FIELDS, MAX_NAME_LENGTH, RAW_PRODUCTS, Table
from shelfstar.operators.inserts import insert_if_absent
from shelfstar.sources import Store, get_output_store, read_table
from shelfstar.sources.scratch import materialize

# Maps each text column required for a book to its source attribute header.
HEADERS = {
    "upc": "UPC",
    "price_text": "Price (excl. tax)",
    "tax_text": "Tax",
    "availability": "Availability",
    "reviews_text": "Number of reviews",
}
SIGHTING_ORDER = ("seen_at", "record_id")

REJECTED_RECORDS = Table(
    "rejected_records", {**RAW_PRODUCTS.columns, "reason": "string"}, key=("record_id",)
)


def with_attribute_texts(records: DataFrame) -> DataFrame:
    """Add a text column for each of ``HEADERS``, using the last value if a header is duplicated."""
    attrs = col("attrs")
    return records.withColumns(
        {column: attribute_value(attrs, header) for column, header in HEADERS.items()}
    )


def validate(records: DataFrame) -> DataFrame:
    """Add the typed book fields and ``reason``, the first validation error or null if valid.

    ``records`` must have the columns ``title``, ``rating_class`` and ``attrs``.
    """
    parsed = with_attribute_texts(records).withColumns(
        {
            "price_no_tax": parse_price(col("price_text")),
            "tax": parse_price(col("tax_text")),
            "stock": parse_stock(col("availability")),
            "number_of_reviews": parse_count(col("reviews_text")),
            "rating_word": extract_rating_word(col("rating_class")),
        }
    )
    result_struct = struct(
        *HEADERS,
        *("price_no_tax", "tax", "stock", "number_of_reviews"),
        parse_rating(col("rating_word")).alias("rating"),
        _rejection_reason().alias("reason"),
    )
    # A single-row generator blocks predicate pushdown. Otherwise Spark would copy the parsing
    # expressions into downstream filters on these columns and evaluate them multiple times.
    return parsed.select(*records.columns, inline(array(result_struct)))


def _rejection_reason() -> Column:
    return expr(f"""CASE
            WHEN title IS NULL THEN 'no_title'
            WHEN rating_word IS NULL THEN 'no_rating'
            WHEN exists(attrs, entry -> entry.k IS NULL OR entry.v IS NULL) THEN 'bad_row'
            WHEN {" OR ".join(f"{column} IS NULL" for column in HEADERS)} THEN 'missing_attribute'
            WHEN price_no_tax IS NULL OR tax IS NULL THEN 'bad_price'
            WHEN number_of_reviews IS NULL THEN 'bad_reviews'
            WHEN stock IS NULL THEN 'bad_stock'
            WHEN length(upc) > {MAX_NAME_LENGTH} THEN 'long_upc'
        END""")


def validate_and_materialize(records: DataFrame) -> DataFrame:
    """Validate scraped records and materialize them in a scratch table for reuse.

    ``attrs`` is retained only for rejected records, which need it in the quarantine table.
    """
    validated = validate(records).select(*REJECTED_RECORDS.columns | BOOK_FIELDS, "upc")
    return materialize(
        validated.withColumn("attrs", expr("if(reason IS NULL, NULL, attrs)"))
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter("reason IS NOT NULL")


def read_valid_records(spark: SparkSession, location: str) -> DataFrame:
    """Read and parse the valid scraped records at ``location``, without deduplicating them."""
    return filter_valid(validate(read_table(spark, location, RAW_PRODUCTS)))


def quarantine_records(store: Store, validated: DataFrame) -> int:
    """Store each rejected record once, with its raw values and reason; return the insert count."""
    store.create_if_absent(REJECTED_RECORDS)
    return insert_if_absent(
        store, REJECTED_RECORDS, REJECTED_RECORDS.conform(rejected(validated))
    )


def pivot_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Pivot each scraped record's attribute list into the five raw text columns used by loads."""
    pivoted = with_attribute_texts(read_table(spark, location, RAW_PRODUCTS))
    return pivoted.select("record_id", *HEADERS).distinct()


def clean_products(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return the typed book fields of each valid scraped record.

    Rejected records are written to the store at ``quarantine``, or to scratch space by default.
    """
    records = validate_and_materialize(read_table(spark, location, RAW_PRODUCTS))
    quarantine_records(get_output_store(spark, quarantine), records)
    return filter_valid(records).select("record_id", "upc", *BOOK_FIELDS).distinct()


def product_rejects(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return the scraped records that fail validation, each with its first error.

    They are stored with their raw values at ``quarantine``, or in scratch space by default.
    """
    store = get_output_store(spark, quarantine)
    quarantine_records(store, validate(read_table(spark, location, RAW_PRODUCTS)))
    return store.read(REJECTED_RECORDS).select("record_id", "host", "url", "reason")
