"""Column expressions shared by the LLM operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NUM_FOLDS = 5


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, excluding query and fragment; empty for null or a URL without ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def is_held_out(row_id: Column) -> Column:
    """Return whether the id hashes into the 20% holdout set excluded from training; false for null."""
    return (crc32(row_id.cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def row_key(row_id: Column, content: Column) -> Column:
    """Build a non-null join key that sorts by id, nulls first.

    A content hash disambiguates rows with null or duplicate ids, so a join on this key matches each
    row to its own result. Rows with the same id and content get the same result.
    """
    # Keep the field nullable to match the schema of stored keys. Otherwise, joining the two would
    # add a cast, and the next operation on the same key would trigger another shuffle.
    content_hash = when(content.isNotNull(), xxhash64(content))
    return struct(row_id.alias("id"), content_hash.alias("content"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if an array lambda uses it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once and replacing columns with the same name."""
    expanded = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(*_columns_without(df, field_names), expanded)


def _columns_without(df: DataFrame, excluded: set[str]) -> list[Column]:
    column_names = (name for name in df.columns if name.lower() not in excluded)
    return [col("`" + name.replace("`", "``") + "`") for name in column_names]


def pack_other_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all but the ``excluded`` columns into a struct to avoid clashing with temporary columns."""
    return struct(*_columns_without(df, {name.lower() for name in excluded}))
