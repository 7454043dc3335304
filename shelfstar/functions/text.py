"""Decoding and tokenization of scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
)

# Tokens are delimited by Unicode whitespace or the four ASCII separator control characters.
_TOKEN = r"(?U)[^\s\x1c-\x1f]+"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def decode_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, ignoring any declared charset; invalid sequences become U+FFFD."""
    return make_valid_utf8(body.cast("string"))


def tokens(text: Column) -> Column:
    """Split text into whitespace-separated tokens, such as the names in a class attribute."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def distinct_words(*columns: str) -> Column:
    """Return the distinct lowercased words across the given columns, ignoring nulls."""
    text = lower(concat_ws(" ", *columns))
    return array_distinct(regexp_extract_all(text, lit(_WORD), 0))
