"""The three star schema tables and the derived views shared across analyses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfstar.model import DIM_BOOK, DIM_CATEGORY, FACT_BOOK
from shelfstar.operators.winners import first_per_key
from shelfstar.sources import Store, open_store


class StarSchema(NamedTuple):
    """The category and book dimensions and the fact table."""

    categories: DataFrame
    books: DataFrame
    facts: DataFrame

    @classmethod
    def read(cls, store: Store) -> StarSchema:
        """Read the star schema from a store."""
        return cls(*store.read_together(DIM_CATEGORY, DIM_BOOK, FACT_BOOK))

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> StarSchema:
        """Read the star schema from a directory or database."""
        return cls.read(open_store(spark, location))

    @property
    def flattened(self) -> DataFrame:
        """A denormalized view of the facts, inner-joined to both dimensions."""
        return self.with_dimensions(self.facts)

    @property
    def first_facts(self) -> DataFrame:
        """The first fact per non-null book and category key pair, deduplicating repeated loads."""
        valid_facts = self.facts.dropna(subset=list(FACT_BOOK.key))
        return first_per_key(valid_facts, FACT_BOOK.key, ["fact_id"])

    def with_dimensions(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to both dimensions on their surrogate keys, dropping unmatched rows."""
        renames = {"name": "category_name", "url": "category_url"}
        with_category = df.join(
            self.categories.withColumnsRenamed(renames), "category_key"
        )
        return with_category.join(self.books, "book_key")
