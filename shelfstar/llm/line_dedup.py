"""Deduplicate multi-line passages across a corpus using content-defined chunking.

Chunk boundaries fall at local minima of a rolling hash over a text's line hashes. A boundary
depends only on nearby lines, so a passage is chunked the same way wherever it appears. Boundaries
are never adjacent, so chunks span multiple lines. A run of identical lines has no local minimum and
is split into minimum-size chunks instead. Only built-in Spark functions are used.

Identical chunks are only grouped in aggregations, which use map-side partial aggregation. All joins
are keyed by document or position, so even a chunk shared by a third of the corpus causes no skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfstar.llm.columns import WORD_PATTERN, let, pack_other_columns, row_key
from shelfstar.sources.scratch import materialize

# Match a newline before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    Attributes:
        window: The rolling hash window size, in lines.
        radius: The number of hashes on each side that a local minimum must be lower than. Chunks
            have more lines than this, and about ``2 * radius + 1`` on average.
    """

    window: int = 2
    radius: int = 1


def split_lines(text: Column) -> Column:
    """Split text into lines, each with its trailing blank lines. Joining on newlines restores it."""
    return split(text, _LINE_BREAK)


def chunk_spans(lines: Column, config: ChunkingConfig = ChunkingConfig()) -> Column:
    """Chunk an array of lines, returning structs of a 1-based ``start`` and a ``length``."""

    def to_spans(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, size(boundaries) - 1),
            lambda end, i: struct(
                (boundaries[i] + 1).alias("start"),
                (end - boundaries[i]).alias("length"),
            ),
        )

    line_hashes = transform(lines, lambda line: xxhash64(line))
    rolling_hashes = let(
        line_hashes, lambda hashes: _rolling_hashes(hashes, config.window)
    )
    return let(
        let(rolling_hashes, lambda hashes: _chunk_boundaries(hashes, config.radius)),
        to_spans,
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute each line's Buzhash: the XOR of the last ``window`` hashes, each rotated by its lag."""

    def rotate_left(value: Column, bits: int) -> Column:
        value = coalesce(value, lit(0))
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_window(current: Column, i: Column) -> Column:
        preceding = (rotate_left(get(hashes, i - lag), lag) for lag in range(1, window))
        return reduce(lambda acc, x: acc.bitwiseXOR(x), preceding, current)

    return transform(hashes, hash_window)


def _chunk_boundaries(hashes: Column, radius: int) -> Column:
    """Return boundary line offsets, including both ends but no others within ``radius`` of them."""
    num_lines = size(hashes)

    def is_boundary(offset: Column) -> Column:
        current = get(hashes, offset - 1)
        neighbours = [
            get(hashes, offset - 1 + step)
            for step in range(-radius, radius + 1)
            if step
        ]
        is_plateau = (current == least(*neighbours)) & (
            current == greatest(*neighbours)
        )
        is_candidate = (current < least(*neighbours)) | (
            is_plateau & (offset % (radius + 1) == 0)
        )
        is_inner_boundary = (
            offset.between(radius + 1, num_lines - radius - 1) & is_candidate
        )
        return (offset == 0) | (offset == num_lines) | is_inner_boundary

    return F.filter(sequence(lit(0), num_lines), is_boundary)


def remove_repeated_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate byte-identical chunks of two or more non-blank lines, keeping the first of each.

    Occurrences are ordered by id (nulls first), then by position in the text. Null, empty and
    single-line texts are unchanged; a text with all its chunks removed becomes empty. Rows with the
    same id and text are treated as one document and all get the same result.

    Returns:
        Every row with its id, its remaining text, its other columns, and the counts
        ``removed_chunks``, ``removed_lines`` (excluding blank lines) and ``removed_chars``.
    """
    key = row_key(col(id_column), col(text_column)).alias("key")
    texts = docs.select(key, col(text_column).alias("text"))
    duplicates = _find_duplicate_chunks(texts, _find_candidate_chunks(texts, config))
    text, spans = col("text"), col("spans")
    remaining = when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    counts = {
        "removed_chunks": array_size(spans),
        "removed_lines": aggregate(
            spans, lit(0), lambda acc, span: acc + span["length"]
        ),
        "removed_chars": when(spans.isNotNull(), length(text) - length("remaining")),
    }
    cleaned = (
        _join_spans(texts, duplicates, "left")
        .withColumn("remaining", remaining)
        .withColumns(
            {name: zeroifnull(count).cast("long") for name, count in counts.items()}
        )
        .select("key", "remaining", *counts)
    )
    doc_columns = [col("key.id").alias(id_column), col("remaining").alias(text_column)]
    passthrough = docs.select(
        key, pack_other_columns(docs, id_column, text_column, *counts).alias("others")
    )
    if not passthrough.schema["others"].dataType.fields:
        return cleaned.select(*doc_columns, *counts)
    # Join passthrough columns separately so both joins above can reuse one shuffle of the texts.
    return passthrough.join(cleaned.dropDuplicates(["key"]), "key").select(
        *doc_columns, "others.*", *counts
    )


def _join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Shuffle hash join to avoid sorting texts or broadcasting spans, which grow with the corpus."""
    return texts.join(spans.hint("shuffle_hash"), "key", how)


def _chunk_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["start"], span["length"])


def _find_candidate_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each document's ``spans`` of multi-line chunks whose hash occurs more than once."""

    def hash_chunks(lines: Column) -> Column:
        def is_multiline(span: Column) -> Column:
            return (
                size(
                    F.filter(
                        _chunk_lines(lines, span), lambda line: line.rlike(WORD_PATTERN)
                    )
                )
                > 1
            )

        def with_hash(span: Column) -> Column:
            return struct(
                span.alias("span"), xxhash64(_chunk_lines(lines, span)).alias("hash")
            )

        return transform(F.filter(chunk_spans(lines, config), is_multiline), with_hash)

    occurrences = materialize(
        texts.select("key", inline(let(split_lines(col("text")), hash_chunks)))
    )
    return materialize(
        _collect_spans_except(
            occurrences,
            _find_first_occurrences(occurrences, "hash").filter("places = 1"),
        )
    )


def _find_duplicate_chunks(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each document's ``spans`` of chunks that are byte-identical to an earlier chunk."""

    def extract_chunks(lines: Column) -> Column:
        def with_bytes(span: Column) -> Column:
            chunk = array_join(_chunk_lines(lines, span), "\n").cast("binary")
            return struct(span.alias("span"), chunk.alias("chunk"))

        return transform("spans", with_bytes)

    chunks = _join_spans(texts, candidates, "inner").select(
        "key", inline(let(split_lines(col("text")), extract_chunks))
    )
    occurrences = candidates.select("key", explode("spans").alias("span"))
    return _collect_spans_except(occurrences, _find_first_occurrences(chunks, "chunk"))


def _find_first_occurrences(occurrences: DataFrame, content_column: str) -> DataFrame:
    """Return the first ``key`` and ``span`` and the occurrence count per ``content_column`` value."""
    first = F.min(struct("key", "span")).alias("first")
    aggregated = occurrences.groupBy(content_column).agg(
        first, F.count("*").alias("places")
    )
    return aggregated.select("first.*", "places")


def _collect_spans_except(occurrences: DataFrame, excluded: DataFrame) -> DataFrame:
    remaining = occurrences.join(excluded, ["key", "span"], "left_anti")
    return remaining.groupBy("key").agg(array_sort(collect_set("span")).alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans``, which must be sorted."""

    def slice_between_spans(lines: Column) -> Column:
        starts = array_prepend(
            transform(spans, lambda span: span["start"] + span["length"]), 1
        )
        ends = array_append(spans["start"], size(lines) + 1)
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start, end - start)
        )

    return array_join(flatten(let(split_lines(text), slice_between_spans)), "\n")
