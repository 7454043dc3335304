"""Extract the main text of web pages by removing each host's boilerplate.

Each page is tokenized into the words of its blocks, delimited by tokens for the enclosing markup.
A host's token streams are concatenated, and a suffix array finds the long substrings shared by two
or more pages. Blocks covered by these substrings are boilerplate; unique text is kept.

Repetition alone cannot detect reader comments or the menu of a single-page host, and articles may
quote each other. Markup is therefore used too: it excludes menus, ads and similar elements, and
protects a declared article from losing anything except text found on nearly all the host's pages.

Large hosts are split into partitions, which does not affect results. A repeat may span partitions,
so they first compare anchors: short fingerprints that are equal for equal substrings (winnowing;
Schleimer et al., 2003). Each partition emits hashes and page counts for its candidate substrings,
those whose anchor also occurs in another partition. These are aggregated in buckets of at most
about one partition's size and graded as unique, repeated or template. All other substrings,
including those of single-partition hosts, are graded locally.

To avoid two full copies of the text on disk, it is shuffled into partitions one batch at a time.
Stored partitions are never reshuffled; only the grades are shuffled to join them.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    struct,
    try_divide,
    xxhash64,
)

from shelfstar.llm.batches import (
    TokenizedBatch,
    window_coverage_mask,
    distinct,
    apply_text_udf,
    mix_bits,
    split_words,
    run_start_mask,
    hash_strings,
    hash_windows,
    window_starts,
)
from shelfstar.llm.columns import url_host, with_struct_fields
from shelfstar.llm.html_blocks import ARTICLE, UNDECIDED, ParsedPage, read_tag
from shelfstar.llm.parts import find_skewed_keys, salt_skewed_keys
from shelfstar.llm.suffix_array import find_shared_substrings
from shelfstar.sources.scratch import materialize, materialize_bucketed

_PAGE_SCHEMA = (
    "texts binary, content long, "
    "roles array<byte>, paths array<int>, depths array<int>, headline int"
)
_BLOCK_ARRAY_COLUMNS = ("roles", "paths", "depths")
_INVISIBLE_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[a-z/!][^>]*+"
# Fixed overhead added to each page's text size, which caps the number of short pages per partition.
_BYTES_PER_PAGE = 4_096
_TAG_CACHE_SIZE = 4_096
# Substring hashes take more space than the text. With many candidates, buckets are processed in up
# to this many rounds, so only one round's candidates are on disk at a time.
_COMPARISON_ROUNDS = 4
# An anchor is this many tokens shorter than its substring. Adjacent substrings then share anchors,
# which halves the anchor count; shorter anchors would mostly match common phrases.
_ANCHOR_SLACK = 2
# Each batch costs a scan of the pages. Half the text is already smaller than a round's candidates.
_PARSE_BATCHES = 2
# Fields per candidate: its hash, page count, whether the pages differ, and one page's content hash.
_SUBSTRING_DTYPES = {
    "substring": np.int64,
    "pages": np.int32,
    "varied": np.bool_,
    "content": np.int64,
}
_UNIQUE, _REPEATED, _TEMPLATE = range(3)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for per-host boilerplate detection.

    A substring is repeated if it occurs on two pages whose texts differ, regardless of host size.

    Attributes:
        tokens: Minimum length of a repeated substring, in tokens.
        coverage: Fraction of a block's words that repeats must cover to make it boilerplate.
        template_share: Fraction of a host's pages that must contain a repeat for it to be removed
            even from within an article.
        template_pages: Minimum pages per host before anything is removed from a declared article.
        part_bytes: Approximate text size per partition (one suffix array); does not affect results.
    """

    tokens: int = 8
    coverage: float = 0.8
    template_share: float = 0.8
    template_pages: int = 5
    part_bytes: int = 3 << 20


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract each page's article as blocks in page order, separated by blank lines.

    Null HTML is treated as empty, and pages whose URL is null or has no host are grouped as one
    host. Every row gets a result, regardless of its id. ``pages`` is scanned several times, so it
    must be deterministic.

    Returns:
        For each row: its id, its URL, the ``text`` (empty if there is none), and the page's
        ``n_blocks`` and ``n_repeated_blocks``.
    """
    html = col("html")
    rows = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        url_host(col(url_column)).alias("host"),
        coalesce(col(html_column), lit("")).alias("html"),
    )
    host_bytes = F.sum(
        octet_length(regexp_replace(html, _INVISIBLE_MARKUP, "")) + _BYTES_PER_PAGE
    )
    host_pages = count("*").alias("host_pages")
    buckets = (
        ceil(host_bytes / (config.part_bytes * _COMPARISON_ROUNDS)) * _COMPARISON_ROUNDS
    ).alias("buckets")
    skewed_hosts = find_skewed_keys(
        rows, "host", host_bytes, config.part_bytes, host_pages, buckets
    )
    # Broadcast the skewed hosts (one small row for megabytes of text) to avoid shuffling the HTML.
    salted = salt_skewed_keys(
        rows, broadcast(skewed_hosts), "host", struct("id", "url", "html")
    )
    batches = [
        _build_partitions(salted, batch_id, config)
        for batch_id in range(_PARSE_BATCHES)
    ]
    partitions = materialize_bucketed(batches, "host", "part")
    comparisons = _compare_partitions(partitions.filter("split"), config)
    cogrouped = partitions.groupBy("host", "part").cogroup(
        comparisons.groupBy("host", "part")
    )
    schema_df = rows.selectExpr(
        "id", "url", "'' AS text", "0L AS n_blocks", "0L AS n_repeated_blocks"
    )
    extracted = cogrouped.applyInArrow(
        lambda row, results: _extract_partition_text(row, results, config),
        schema_df.schema.toNullable(),
    )
    return extracted.withColumnsRenamed({"id": id_column, "url": url_column})


def _build_partitions(
    salted: DataFrame, batch_id: int, config: BoilerplateConfig
) -> DataFrame:
    """Build one row per partition in the given batch, parsing only that batch's pages."""
    batch = salted.filter(
        pmod(xxhash64("host", "part"), lit(_PARSE_BATCHES)) == batch_id
    )
    parsed = with_struct_fields(
        batch, apply_text_udf(_parse_pages, _PAGE_SCHEMA, col("html"))
    ).drop("html")
    return parsed.groupBy("host", "part").applyInArrow(
        lambda partition: _store(partition, config),
        "host string, part int, split boolean, parsed binary, words binary, tally binary",
    )


def _compare_partitions(partitions: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Compare each host's partitions; return rows of ``shared`` flags and rows of ``grades``."""
    shared = _find_shared_anchors(partitions, config)
    counts = (F.sum(size(flags)) for flags in (array_remove("shared", False), "shared"))
    shared_ratio = shared.agg(try_divide(*counts)).first()[0] or 0
    n_rounds = next(
        n
        for n in range(1, _COMPARISON_ROUNDS + 1)
        if _COMPARISON_ROUNDS % n == 0 and n >= shared_ratio * _COMPARISON_ROUNDS
    )
    grades = (
        _classify_substrings(partitions, shared, round_id, n_rounds, config)
        for round_id in range(n_rounds)
    )
    return shared.unionByName(reduce(DataFrame.union, grades), allowMissingColumns=True)


def _find_shared_anchors(partitions: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """For each partition and bucket, flag anchors that may be ``shared`` with another partition."""

    def emit_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _emit_anchors(batch.slice(i, 1), config)

    anchors = partitions.mapInArrow(
        emit_partition_anchors, "host string, part int, bucket long, anchors array<int>"
    )
    return materialize(
        anchors.groupBy("host", "bucket").applyInArrow(
            _mark_shared_anchors,
            "host string, part int, bucket long, shared array<boolean>",
        )
    )


def _classify_substrings(
    partitions: DataFrame,
    shared: DataFrame,
    round_id: int,
    n_rounds: int,
    config: BoilerplateConfig,
) -> DataFrame:
    """Compute the candidate substrings' ``grades`` for each partition and bucket in one round."""
    fields = ", ".join(f"{name} binary" for name in _SUBSTRING_DTYPES)
    cogrouped = partitions.groupBy("host", "part").cogroup(
        shared.groupBy("host", "part")
    )
    candidates = cogrouped.applyInArrow(
        lambda row, flags: _emit_substrings(row, flags, round_id, n_rounds, config),
        f"host string, part int, bucket long, size long, {fields}",
    )
    return materialize(
        candidates.groupBy("host", "bucket").applyInArrow(
            lambda bucket: _classify_bucket(bucket, config),
            "host string, part int, bucket long, grades binary",
        )
    )


def _parse_pages(html_batch: pa.Array) -> dict:
    tag_parser = lru_cache(maxsize=_TAG_CACHE_SIZE)(read_tag)
    pages = [ParsedPage(html, tag_parser) for html in html_batch.to_pylist()]
    texts = [json.dumps(page.texts, ensure_ascii=False).encode() for page in pages]
    markup_fields = ("roles", "paths", "depths", "headline")
    return {
        "texts": [zlib.compress(text, zlib.Z_BEST_SPEED) for text in texts],
        "content": hash_strings(pa.array(texts, pa.binary())).view(np.int64),
        **{name: [getattr(page, name) for page in pages] for name in markup_fields},
    }


class _TokenStream:
    """The concatenated token streams of a partition's pages."""

    def __init__(self, partition: pa.Table, words: TokenizedBatch, length: int) -> None:
        paths, path_codes = np.unique(
            pc.list_flatten(partition["paths"]).to_numpy(), return_inverse=True
        )
        self.length = length
        self.block_pages = pc.list_parent_indices(
            partition["paths"].combine_chunks()
        ).to_numpy()
        self.block_words = words.counts
        self.word_blocks = words.rows
        self.word_positions = np.arange(len(words.codes)) + 2 * words.rows + 1
        self.tokens = np.repeat(len(words.vocabulary) + path_codes, words.counts + 2)
        self.tokens[self.word_positions] = words.codes
        self.pages = np.repeat(self.block_pages, words.counts + 2)
        self.hashes = np.append(
            hash_strings(words.vocabulary), mix_bits(paths.astype(np.uint64))
        )
        self.substrings = hash_windows(self.hashes[self.tokens], length).view(np.int64)

    def anchors(self, starts: np.ndarray) -> np.ndarray:
        """Return the minimum hash of the shorter windows within each substring at ``starts``."""
        slack = min(_ANCHOR_SLACK, self.length - 1)
        window_hashes = hash_windows(
            self.hashes[self.tokens], self.length - slack
        ).view(np.int64)
        return reduce(
            np.minimum, (window_hashes[starts + offset] for offset in range(slack + 1))
        )

    def find(self, substrings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of every match and its index in ``substrings``."""
        starts = window_starts(self.pages, self.length)
        indices = (
            pc.index_in(self.substrings[starts], pa.array(substrings))
            .fill_null(-1)
            .to_numpy()
        )
        return starts[indices >= 0], indices[indices >= 0].astype(np.int64)

    def first_occurrences(self) -> np.ndarray:
        """Return a mask of the tokens that start the first occurrence of a substring."""
        starts = window_starts(self.pages, self.length)
        codes = pa.array(self.substrings[starts]).dictionary_encode().indices.to_numpy()
        return window_coverage_mask(
            starts[run_start_mask(np.maximum.accumulate(codes))], 1, len(self.tokens)
        )

    def blocks_covered(self, starts: np.ndarray, coverage: float) -> np.ndarray:
        """Flag blocks with at least ``coverage`` of their words in the substrings at ``starts``."""
        word_mask = window_coverage_mask(starts, self.length, len(self.tokens))[
            self.word_positions
        ]
        covered_counts = np.bincount(
            self.word_blocks[word_mask], minlength=len(self.block_words)
        )
        return covered_counts >= coverage * self.block_words


def _count_host_pages(partition: pa.Table) -> int:
    return pc.max(partition["host_pages"]).as_py() or len(partition)


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialise_table(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_py()).read_all()


def _encode_words(words: TokenizedBatch) -> pa.Table:
    """Encode words as one row that compresses as well as the text and needs no retokenizing.

    Codes are assigned in order of first use, so 0 can represent every new word. They are split into
    byte planes (all first bytes, then all second bytes, and so on), as the high bytes rarely vary.
    """
    codes = np.where(
        run_start_mask(np.maximum.accumulate(words.codes)), 0, words.codes + 1
    )
    return pa.table(
        {
            "vocabulary": _join_words(
                words.vocabulary, np.array([len(words.vocabulary)])
            ),
            "codes": [codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()],
            "counts": [words.counts],
        }
    )


def _decode_words(row: pa.Table) -> TokenizedBatch:
    vocabulary = pc.split_pattern(row["vocabulary"], " ")[0].values
    planes = _from_binary_rows(row["codes"], np.uint8).reshape(4, -1)
    encoded = np.column_stack(planes).view("<u4").ravel()
    codes = np.where(encoded, encoded, np.cumsum(encoded == 0)) - 1
    counts = row["counts"][0].values.to_numpy()
    return TokenizedBatch(
        vocabulary, codes, np.repeat(np.arange(len(counts)), counts), counts
    )


def _build_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join ``words`` into space-separated strings of ``counts`` words each."""
    return pc.binary_join(_build_list_array(words, counts), pa.scalar(" ", words.type))


def _to_binary_rows(
    values: np.ndarray, lengths: np.ndarray, binary_type: pa.DataType
) -> pa.Array:
    """Pack ``values`` into binary rows of ``lengths`` values each."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        binary_type
    )


def _from_binary_rows(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype)


def _store(partition: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Serialise a partition to one row so later passes need no shuffle or suffix array."""
    texts = [
        json.loads(zlib.decompress(text)) for text in partition["texts"].to_pylist()
    ]
    words = split_words(pa.array(texts, pa.list_(partition["host"].type)).flatten())
    parsed = partition.drop_columns("texts")
    counts = _count_substrings(parsed, words, config)
    row = partition.select(["host", "part"]).slice(0, 1)
    row = row.append_column("split", partition["buckets"][:1].is_valid())
    for name, table in {
        "parsed": parsed,
        "words": _encode_words(words),
        "tally": counts,
    }.items():
        row = row.append_column(
            name, pa.array([_serialise_table(table)], partition["texts"].type)
        )
    return row


def _count_substrings(
    partition: pa.Table, words: TokenizedBatch, config: BoilerplateConfig
) -> pa.Table:
    """Count the partition's ``pages`` that contain the substring starting at each token.

    ``varied`` is true if those pages' texts differ. Counts are recorded only at a substring's first
    occurrence; all other tokens have 0 pages.
    """
    stream = _TokenStream(partition, words, config.tokens)
    shared = find_shared_substrings(stream.tokens, stream.pages, config.tokens, 2)
    starts, indices = stream.find(stream.substrings[shared])
    page_hashes = partition["content"].to_numpy()[stream.pages]
    page_counts = np.ones(len(page_hashes), np.int32)
    varied = np.zeros(len(page_hashes), bool)
    page_counts[starts] = np.bincount(
        distinct(indices << 32 | stream.pages[starts]) >> 32
    )[indices]
    varied[starts] = (
        np.bincount(indices, page_hashes[starts] != page_hashes[shared[indices]])[
            indices
        ]
        > 0
    )
    is_first = stream.first_occurrences()
    return pa.table({"pages": page_counts * is_first, "varied": varied & is_first})


def _sort_by_bucket(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``hashes`` by bucket, and the sorted bucket ids."""
    buckets = hashes % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    return order, buckets[order]


class _StoredPartition:
    """A deserialised ``_store`` row, with the ``starts`` of its distinct substrings."""

    def __init__(
        self, row: pa.Table | pa.RecordBatch, config: BoilerplateConfig
    ) -> None:
        self.parsed = _deserialise_table(row["parsed"][0])
        counts = _deserialise_table(row["tally"][0])
        self.words = _decode_words(_deserialise_table(row["words"][0]))
        self.stream = _TokenStream(self.parsed, self.words, config.tokens)
        self.pages = counts["pages"].to_numpy()
        self.varied = counts["varied"].to_numpy()
        self.starts = np.flatnonzero(self.pages)
        self.bucket_count = pc.max(self.parsed["buckets"]).as_py()

    def anchors(self) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the anchors at ``starts``, and ``_sort_by_bucket`` applied to the distinct ones.

        The anchors take about as much space as one full round of candidates, so they use one
        round's number of buckets.
        """
        anchors = pa.array(self.stream.anchors(self.starts)).dictionary_encode()
        return anchors, *_sort_by_bucket(
            anchors.dictionary.to_numpy(), self.bucket_count // _COMPARISON_ROUNDS
        )

    def listed(self, comparisons: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` whose anchor is ``shared``, sorted by bucket, and their buckets."""
        anchors, order, _ = self.anchors()
        shared = np.empty(len(order), bool)
        shared[order] = pc.list_flatten(
            comparisons.sort_by("bucket")["shared"]
        ).to_numpy()
        starts = self.starts[shared[anchors.indices.to_numpy()]]
        order, buckets = _sort_by_bucket(
            self.stream.substrings[starts], self.bucket_count
        )
        return starts[order], buckets


def _emit_anchors(row: pa.RecordBatch, config: BoilerplateConfig) -> pa.RecordBatch:
    """Emit a partition's anchors, one row per bucket.

    Hashes are truncated to 32 bits, since a collision only adds a few candidate substrings.
    """
    anchors, order, buckets = _StoredPartition(row, config).anchors()
    truncated_hashes = (anchors.dictionary.to_numpy()[order] >> 32).astype(np.int32)
    buckets, lengths = np.unique(buckets, return_counts=True)
    return pa.record_batch(
        {
            **{
                name: pa.repeat(row[name][0], len(buckets)) for name in ("host", "part")
            },
            "bucket": buckets,
            "anchors": _build_list_array(truncated_hashes, lengths),
        }
    )


def _mark_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Flag anchors that occur more than once in the bucket, preserving each partition's order."""
    anchors = bucket["anchors"].combine_chunks()
    codes = anchors.flatten().dictionary_encode().indices.to_numpy()
    shared = _build_list_array(
        (np.bincount(codes) > 1)[codes], anchors.value_lengths().to_numpy()
    )
    return bucket.select(["host", "part", "bucket"]).append_column("shared", shared)


def _emit_substrings(
    row: pa.Table,
    comparisons: pa.Table,
    round_id: int,
    n_rounds: int,
    config: BoilerplateConfig,
) -> pa.Table:
    """Emit a partition's candidates and the host's ``size``, one row per bucket in this round."""
    partition = _StoredPartition(row, config)
    starts, buckets = partition.listed(comparisons)
    in_round = buckets % n_rounds == round_id
    starts = starts[in_round]
    buckets, lengths = np.unique(buckets[in_round], return_counts=True)
    candidates = {
        "substring": partition.stream.substrings[starts],
        "pages": partition.pages[starts],
        "varied": partition.varied[starts],
        "content": partition.parsed["content"].to_numpy()[
            partition.stream.pages[starts]
        ],
    }
    return pa.table(
        {
            **{
                name: pa.repeat(row[name][0], len(buckets)) for name in ("host", "part")
            },
            "bucket": buckets,
            "size": np.full(len(buckets), _count_host_pages(partition.parsed)),
            **{
                name: _to_binary_rows(candidates[name], lengths, row["parsed"].type)
                for name in _SUBSTRING_DTYPES
            },
        }
    )


def _classify_bucket(bucket: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Aggregate candidates across partitions and return a grade for each, in input order."""
    candidates = {
        name: _from_binary_rows(bucket[name], dtype)
        for name, dtype in _SUBSTRING_DTYPES.items()
    }
    codes = pa.array(candidates["substring"]).dictionary_encode().indices.to_numpy()
    first_content = candidates["content"][run_start_mask(np.maximum.accumulate(codes))]
    repeated = np.bincount(
        codes, candidates["varied"] | (candidates["content"] != first_content[codes])
    )
    page_counts = np.bincount(codes, candidates["pages"])
    grades = _classify_by_frequency(
        repeated, page_counts, bucket["size"][0].as_py(), config
    )
    lengths = pc.binary_length(bucket["varied"]).to_numpy()
    packed_grades = _to_binary_rows(grades[codes], lengths, bucket["varied"].type)
    return bucket.select(["host", "part", "bucket"]).append_column(
        "grades", packed_grades
    )


def _classify_by_frequency(
    repeated: np.ndarray,
    page_counts: np.ndarray,
    host_pages: int,
    config: BoilerplateConfig,
) -> np.ndarray:
    frequent = page_counts >= math.ceil(config.template_share * host_pages)
    return np.where(repeated, np.where(frequent, _TEMPLATE, _REPEATED), _UNIQUE).astype(
        np.int8
    )


class _Block(NamedTuple):
    text: str
    role: int
    path: int
    depth: int
    words: int
    repeated: bool
    template: bool


def _extract_partition_text(
    row: pa.Table, comparisons: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    stored = _StoredPartition(row, config)
    pages, stream = stored.parsed, stored.stream
    grades = _classify_by_frequency(
        stored.varied, stored.pages, _count_host_pages(pages), config
    )
    if row["split"][0].as_py():
        candidate_starts, _ = stored.listed(comparisons)
        grades[candidate_starts] = _from_binary_rows(
            comparisons.sort_by("bucket")["grades"].drop_null(), np.int8
        )
    repeat_starts = np.flatnonzero(grades != _UNIQUE)
    starts, indices = stream.find(stream.substrings[repeat_starts])
    match_grades = grades[repeat_starts][indices]
    repeated, template = (
        stream.blocks_covered(starts[match_grades >= grade], config.coverage)
        for grade in (_REPEATED, _TEMPLATE)
    )
    block_texts = _join_words(
        stored.words.vocabulary.take(stored.words.codes), stream.block_words
    )
    parsed = (
        block_texts,
        *(pc.list_flatten(pages[name]).to_numpy() for name in _BLOCK_ARRAY_COLUMNS),
    )
    columns = (
        column.tolist() for column in (*parsed, stream.block_words, repeated, template)
    )
    blocks = list(map(_Block._make, zip(*columns)))
    block_counts = np.bincount(stream.block_pages, minlength=len(pages))
    bounds = pairwise([0, *np.cumsum(block_counts).tolist()])
    trust_template = _count_host_pages(pages) >= config.template_pages
    texts = [
        "\n\n".join(_select_main_blocks(blocks[start:end], headline, trust_template))
        for (start, end), headline in zip(bounds, pages["headline"].to_pylist())
    ]
    return pa.table(
        {
            "id": pages["id"],
            "url": pages["url"],
            "text": pa.array(texts, pages["host"].type),
            "n_blocks": block_counts,
            "n_repeated_blocks": np.bincount(
                stream.block_pages[repeated], minlength=len(pages)
            ),
        }
    )


def _select_main_blocks(
    blocks: list[_Block], headline: int, trust_template: bool
) -> list[str]:
    """Return the texts of the blocks that make up a page's article."""
    if declared := [block for block in blocks if block.role == ARTICLE]:
        content_blocks = [
            block for block in declared if not (trust_template and block.template)
        ]
        return [block.text for block in content_blocks or declared]
    candidates = [
        i
        for i, block in enumerate(blocks)
        if block.role == UNDECIDED and not block.template
    ]
    # A page with no unique blocks duplicates another page's article, so fall back to all candidates.
    unique = [i for i in candidates if not blocks[i].repeated] or candidates
    if not unique:
        return []
    body = range(unique[0], unique[-1] + 1)
    if headline in candidates:
        body = _find_article_container(blocks, headline, unique)
    paths = {blocks[i].path for i in unique if i in body}
    # Keep blocks that meet two of three criteria: unique, inside the body, or a matching DOM path.
    unique_set = set(unique)
    return [
        blocks[i].text
        for i in candidates
        if (i in unique_set) + (i in body) + (blocks[i].path in paths) >= 2
        or i == headline
    ]


def _find_article_container(
    blocks: list[_Block], headline: int, unique: list[int]
) -> range:
    """Find the smallest container holding the headline and over half of the other unique words."""
    word_counts = {i: blocks[i].words for i in unique if i != headline}
    start, end, words_needed = headline, headline + 1, sum(word_counts.values()) / 2
    while words_needed >= 0 and end - start < len(blocks):
        depth = max(
            blocks[edge].depth for edge in (start, end) if 0 < edge < len(blocks)
        )
        while start > 0 and blocks[start].depth >= depth:
            start -= 1
            words_needed -= word_counts.get(start, 0)
        while end < len(blocks) and blocks[end].depth >= depth:
            words_needed -= word_counts.get(end, 0)
            end += 1
    return range(start, end)
