"""Builders for small test corpora. All words, pages and labels are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfstar.llm.batches import arrow_schema

TEXTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {
    "ka": "ka ki ku ta to mi ma na no ri ra shi su".split(),
    "el": "el en de la os que ción ar es ó ue ll".split(),
    "zh": "ста про ни ко ва жи ро ть мы ще".split(),
}
# Intermediate and output column names used by the operators.
CLASHING_NAMES = (
    """id key row others spans digest node size copies taken target chance rank
    priority draw weight score Rejected lang_pred kept host path part rule verdict ids n_words
    removed_chunks component_id a.b""".split()
)


def random_text(seed: object, n_words: int = 60, language: str = "ka") -> str:
    """Generate one line of random words, deterministic for a given seed."""
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def random_lines(seed: object, n_lines: int) -> list[str]:
    """Generate random lines of eight words each."""
    return [random_text((seed, i), 8) for i in range(n_lines)]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame via Arrow so that scanning it requires no Python workers."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES``."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    long_text = "\n".join(random_lines("long", 20_000))
    return [
        *enumerate([None, "", " \t\n\x0b\x0c\r", long_text, "\xa0", "12 + 3"], start=1),
        (None, random_text("first without id")),
        (None, random_text("second without id")),
        (7, random_text("repeated")),
        (7, random_text("repeated")),
        (7, random_text("under the same id")),
        (-(2**63), "É 📚\x00 ß"),
    ]


def sorted_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as tuples sorted by ``repr`` for null-safe, order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=repr)
