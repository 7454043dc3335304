"""Audits of scraped text for header drift and values silently altered during cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from shelfstar.functions.parsing import STOCK_COUNT_PATTERN
from shelfstar.model import RAW_PRODUCTS
from shelfstar.plans.records.cleaning import (
    HEADERS,
    SIGHTING_ORDER,
    read_valid_records,
    validate,
)
from shelfstar.sources import read_table
from shelfstar.sources.scratch import materialize

# Maps each typed field to the text column it is parsed from.
_SOURCE_TEXT_COLUMNS = {
    "price_no_tax": "price_text",
    "tax": "tax_text",
    "stock": "availability",
    "number_of_reviews": "reviews_text",
    "rating": "rating_class",
}


def attribute_census(spark: SparkSession, location: str) -> DataFrame:
    """Profile each shop's attribute headers to detect renames before they break a load.

    For each header, count the records in which it is present, is duplicated, or has no value.
    """
    records = read_table(spark, location, RAW_PRODUCTS).selectExpr(
        "record_id",
        "host",
        "coalesce(attrs.k, array()) AS headers",
        "filter(attrs, entry -> coalesce(entry.v, '') = '').k AS blank",
    )
    # Add a null header to every record so that the null group holds the host's total count.
    headers = records.distinct().selectExpr(
        "*", "explode(array_union(headers, array(CAST(NULL AS string)))) AS header"
    )
    counts = materialize(
        headers.groupBy("host", "header").agg(
            expr("count(*) AS records"),
            expr(
                "count_if(size(headers) - size(array_remove(headers, header)) > 1) AS repeated"
            ),
            expr("count_if(array_contains(blank, header)) AS without_value"),
        )
    )
    host_totals = counts.filter("header IS NULL").selectExpr(
        "host", "records AS host_records"
    )
    header_stats = counts.filter("header IS NOT NULL").join(host_totals, "host")
    return header_stats.withColumn("is_used", col("header").isin(*HEADERS.values()))


def value_formats(spark: SparkSession, location: str) -> DataFrame:
    """Profile value formats per shop and field, such as ``£9.9`` or ``9,9 £`` for prices.

    A ``format`` is the raw text with each run of digits replaced by 9. A new format indicates that
    a shop changed its pages; ``unparsed`` counts the records whose text parsed to null.
    """
    field_structs = (
        f"struct('{field}' AS field, {text_col} AS text, {field} IS NULL AS is_unparsed)"
        for field, text_col in _SOURCE_TEXT_COLUMNS.items()
    )
    return (
        validate(read_table(spark, location, RAW_PRODUCTS))
        .select(
            "record_id", "host", *_SOURCE_TEXT_COLUMNS, *_SOURCE_TEXT_COLUMNS.values()
        )
        .distinct()
        .selectExpr("host", f"inline(array({', '.join(field_structs)}))")
        .filter("text IS NOT NULL")
        .groupBy("host", "field", regexp_replace("text", "[0-9]+", "9").alias("format"))
        .agg(count("*").alias("records"), count_if("is_unparsed").alias("unparsed"))
    )


def conflicting_upcs(spark: SparkSession, location: str) -> DataFrame:
    """Return UPCs seen with multiple titles; a load keeps only the first title.

    If ``first_title`` differs from ``commonest_title``, the stored title is likely wrong.
    """
    title_stats = (
        read_valid_records(spark, location)
        .select("upc", "title", *SIGHTING_ORDER)
        .distinct()
        .groupBy("upc", "title")
        .agg(
            count("*").alias("records"),
            F.min(struct(*SIGHTING_ORDER)).alias("first_seen"),
        )
    )
    return (
        title_stats.groupBy("upc")
        .agg(
            count("*").alias("titles"),
            F.sum("records").alias("sightings"),
            min_by("title", "first_seen").alias("first_title"),
            min_by("title", struct(-col("records"), "first_seen")).alias(
                "commonest_title"
            ),
        )
        .filter("titles > 1")
    )


def silent_defaults_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find valid records whose price, tax, stock or rating was silently defaulted or misparsed.

    Flags prices that had no digits (defaulted to 0), lost a decimal comma (inflated 100x) or lost
    their sign; in-stock text with no count (defaulted to 0); and unknown rating words (null).
    """
    availability = col("availability")
    missing_count = availability.startswith("In stock") & ~availability.rlike(
        STOCK_COUNT_PATTERN
    )
    findings = array(
        _build_finding("price_no_tax", _classify_price_issue(col("price_text"))),
        _build_finding("tax", _classify_price_issue(col("tax_text"))),
        _build_finding("stock", when(missing_count, "no_count")),
        _build_finding("rating", when(isnull("rating"), "unknown_word")),
    )
    return (
        read_valid_records(spark, location)
        .select("record_id", inline(findings), "host", "upc")
        .filter("issue IS NOT NULL")
        .distinct()
    )


def _build_finding(field: str, issue: Column) -> Column:
    raw_value = col(_SOURCE_TEXT_COLUMNS[field]).alias("raw_value")
    return struct(lit(field).alias("field"), issue.alias("issue"), raw_value)


def _classify_price_issue(text: Column) -> Column:
    return (
        when(~text.rlike("[0-9]"), "no_digits")
        .when(text.contains(",") & ~text.contains("."), "comma_dropped")
        .when(text.contains("-"), "sign_dropped")
    )
