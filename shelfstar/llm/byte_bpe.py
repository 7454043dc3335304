"""Byte-level BPE tokenization from an existing ranked vocabulary, backed by SentencePiece.

SentencePiece works on characters and always merges the pair whose piece scores highest. Mapping
each byte to one character, scoring pieces by negative rank and disabling normalisation makes this
equivalent to byte-level merging by lowest rank. The model is built directly from the vocabulary,
without training. Texts are first split into pre-tokens, and merges never cross their boundaries.
The letter and digit classes used there depend on the Unicode version of the installed ``regex``.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfstar.llm.batches import sanitize_text, slice_batch

# GPT-2 pre-tokenization: contractions, then letters, digits or symbols after an optional space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Map bytes to U+0100 through U+01FF, all letters with no special meaning in SentencePiece.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_PIECE.items()}
_PRE_TOKEN_CACHE_SIZE = 1 << 19
_MAX_CACHED_LENGTH = 32


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build a tokenizer that uses ``ranks`` as token ids; all 256 bytes must have a rank."""
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= max(ranks.values()) < 1 << 24
        ):
            raise ValueError(
                "Ranks must differ, and stay below 2**24 to be exact as scores."
            )
        return cls(_serialise_model(ranks), pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line. Executors need no access to it."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise the model as a protobuf, using field numbers from ``sentencepiece_model.proto``."""
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    text, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5
    entries = [
        _encode_message({text: _to_piece(token).encode(), score: float(-rank)})
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1])
        if token
    ]
    entries.append(_encode_message({text: b"<unk>", piece_type: unknown}))
    flags = dict.fromkeys(
        (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces), 0
    )
    specs = {
        trainer_spec: _encode_message({model_type: bpe}),
        normalizer_spec: _encode_message({name: b"identity", **flags}),
    }
    return b"".join(
        _encode_message({pieces: entry}) for entry in entries
    ) + _encode_message(specs)


def _encode_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class _PreTokenCache(dict):
    """Cache of ``encode`` results, limited to short pre-tokens to bound memory usage.

    In writing systems without spaces, a pre-token is a whole clause and rarely repeats.
    """

    def __init__(
        self, encode: Callable[[str], bytes], capacity: int = _PRE_TOKEN_CACHE_SIZE
    ) -> None:
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._encode(pre_token)
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[pre_token] = ids
        return ids


class _Codec:
    """Per-task encoder and decoder loaded from a ``Tokenizer``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
        piece_ids = list(range(model.unk_id()))
        ranks = [int(-score) for score in model.get_score(piece_ids)]
        tokens = [
            piece.translate(_PIECE_TO_BYTE).encode("latin-1")
            for piece in model.id_to_piece(piece_ids)
        ]
        token_to_rank = dict(zip(tokens, ranks))

        def encode_pre_token(pre_token: str) -> bytes:
            # An exact vocabulary match is a single token, even if no merge sequence produces it.
            if (token := pre_token.encode()) in token_to_rank:
                return array("i", [token_to_rank[token]]).tobytes()
            return array(
                "i", [ranks[piece] for piece in model.encode(_to_piece(token))]
            ).tobytes()

        rank_to_token = dict(zip(ranks, tokens))
        self._tokens = pa.array(
            map(rank_to_token.get, range(max(ranks) + 1)), pa.binary()
        )
        self._pre_tokens = regex.compile(tokenizer.pattern).findall
        self._packed_ids = _PreTokenCache(encode_pre_token).__getitem__

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        packed = (
            b"".join(map(self._packed_ids, self._pre_tokens(t)))
            for t in texts.to_pylist()
        )
        return pa.array(
            [np.frombuffer(ids, np.intc) for ids in packed], pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes; null if the list is null or has a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(
            [0, *ends.tolist()], tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b""))


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text without special tokens or a shuffle. Null text is treated as empty.

    Returns:
        One row per input row, even for null or duplicate ids, with its id and token ``ids``. With
        ``round_trip``, also the ``decoded`` bytes, avoiding a second pass through ``decode_ids``.
    """
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(col(text_column)).alias("text")
    )
    output_types = (
        {"ids": "array<int>", "decoded": "binary"}
        if round_trip
        else {"ids": "array<int>"}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(tokenizer)
        for chunk in (
            batch[span] for batch in batches for span in slice_batch(batch["text"])
        ):
            ids = codec.encode(chunk["text"])
            results = [ids, codec.decode(ids)] if round_trip else [ids]
            yield pa.record_batch([chunk["id"], *results], ["id", *output_types])

    schema_df = texts_df.selectExpr(
        "id",
        *(f"CAST(NULL AS {output_types[name]}) AS {name}" for name in output_types),
    )
    return texts_df.mapInArrow(encode_partition, schema_df.schema).withColumnRenamed(
        "id", id_column
    )


def decode_ids(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode token ids to bytes, which may contain partial characters if the ids were truncated.

    Returns:
        Each row's id and ``decoded`` bytes, which are null for a null list or an unknown token id.
    """
    ids_df = encoded_df.select(col(id_column).alias("id"), col(ids_column).alias("ids"))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(tokenizer)
        for batch in batches:
            yield pa.record_batch(
                [batch["id"], codec.decode(batch["ids"])], ["id", "decoded"]
            )

    schema_df = ids_df.select("id", lit(None).cast("binary").alias("decoded"))
    return ids_df.mapInArrow(decode_partition, schema_df.schema).withColumnRenamed(
        "id", id_column
    )
