"""Table definitions for the catalogue: raw crawl data, normalized store and star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MONEY_TYPE = "decimal(12,2)"
TOTAL_PRICE_TYPE = "decimal(13,2)"
MAX_NAME_LENGTH = 255


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints, used by every read and write.

    Attributes:
        name: The table name in a store.
        columns: Column names and their SQL types, in order.
        key: The natural key columns that loads use to match existing rows.
        serial: The auto-incrementing surrogate key column assigned by loads, if any.
        parents: Tables referenced by foreign keys, each named after the parent's serial column.
        limited: The column limited to ``MAX_NAME_LENGTH`` characters, if any.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    serial: str | None = None
    parents: tuple[Table, ...] = ()
    limited: str | None = None

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The surrogate key if there is one, otherwise the natural key."""
        return (self.serial,) if self.serial else self.key

    @property
    def unique(self) -> str | None:
        """The column with a unique constraint, other than the surrogate key, if any."""
        return self.key[0] if self.serial and not self.parents else None

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0, numPartitions=1).selectExpr(
            *(
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


BOOK_FIELDS = {
    "title": "string",
    "description": "string",
    "price_no_tax": MONEY_TYPE,
    "tax": MONEY_TYPE,
    "availability": "string",
    "stock": "int",
    "number_of_reviews": "int",
    "rating": "int",
}
MEASURES = {
    name: BOOK_FIELDS[name]
    for name in ("price_no_tax", "tax", "stock", "number_of_reviews", "rating")
}

CRAWLS = Table(
    "crawls",
    {"crawl_id": "bigint", "base_url": "string", "started_at": "timestamp"},
    key=("crawl_id",),
)
PAGE_FETCHES = Table(
    "page_fetches",
    {
        "fetch_id": "bigint",
        "crawl_id": "bigint",
        "host": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "status": "int",
        "failure": "string",
        "plain_http": "boolean",
        "content_type": "string",
        "body": "binary",
    },
    key=("fetch_id",),
)
RAW_PRODUCTS = Table(
    "raw_products",
    {
        "record_id": "bigint",
        "seen_at": "timestamp",
        "host": "string",
        "category_name": "string",
        "category_url": "string",
        "url": "string",
        "title": "string",
        "description": "string",
        "rating_class": "string",
        "attrs": "array<struct<k:string,v:string>>",
    },
    key=("record_id",),
)
WEB_PAGES = Table(
    "pages",
    {"page_id": "bigint", "url": "string", "html": "string"},
    key=("page_id",),
)

CATEGORY = Table(
    "category",
    {"category_id": "bigint", "name": "string", "url": "string"},
    key=("name",),
    serial="category_id",
    limited="name",
)
BOOK = Table(
    "book",
    {"book_id": "bigint", "upc": "string", **BOOK_FIELDS},
    key=("upc",),
    serial="book_id",
    limited="upc",
)
BOOK_CATEGORY = Table(
    "bookxcategory",
    {"book_id": "bigint", "category_id": "bigint"},
    key=("book_id", "category_id"),
    parents=(BOOK, CATEGORY),
)
STORE_TABLES = (CATEGORY, BOOK, BOOK_CATEGORY)

DIM_CATEGORY = Table(
    "dim_category",
    {
        "category_key": "bigint",
        "category_id": "bigint",
        "name": "string",
        "url": "string",
    },
    key=("category_id",),
    serial="category_key",
    limited="name",
)
DIM_BOOK = Table(
    "dim_book",
    {
        "book_key": "bigint",
        "book_id": "bigint",
        "upc": "string",
        "title": "string",
        "description": "string",
    },
    key=("book_id",),
    serial="book_key",
    limited="upc",
)
FACT_BOOK = Table(
    "fact_book",
    {"fact_id": "bigint", "book_key": "bigint", "category_key": "bigint", **MEASURES},
    key=("book_key", "category_key"),
    serial="fact_id",
    parents=(DIM_BOOK, DIM_CATEGORY),
)
STAR_TABLES = (DIM_CATEGORY, DIM_BOOK, FACT_BOOK)
