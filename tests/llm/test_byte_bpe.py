"""Test that the SentencePiece model matches tiktoken's token IDs and round-trips text."""

import os
from base64 import b64decode
from pathlib import Path
from random import Random

import pytest
import tiktoken

from shelfstar.llm import byte_bpe
from shelfstar.llm.byte_bpe import SPLIT_PATTERN, Tokenizer, decode_ids, encode_texts
from shelfstar.llm.queries import RANK_FILE
from tests.llm.samples import (
    create_df,
    edge_case_texts,
    sorted_rows,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
PIECES = [
    *(
        "the",
        " The",
        "'s",
        "'S",
        "'ll",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
    ),
    *("12", "٣", "²", "é", "é", "ß", "語", "язык", "📚", "‍", "▁", "Ā", "﻿"),
    *("<unk>", "<s>", "<|endoftext|>", "...", "aaaa", "\xa0", " ", "　", "\U0010ffff"),
]


def encode_with_tiktoken(ranks, rows):
    bpe = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return sorted_rows(
        (doc_id, bpe.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_public_vocabularies_match_tiktoken_on_edge_case_and_random_texts(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = Random(1)
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    rows = [(doc_id, "".join(rng.choices(PIECES, k=30))) for doc_id in range(100, 1100)]
    rows += [*edge_case_texts(), (99, "ab" * 10_000)]
    docs_df = with_clashing_columns(create_df(spark, rows))
    encoded_df = encode_texts(docs_df, Tokenizer.from_rank_file(path), round_trip=True)
    assert sorted_rows(encoded_df) == encode_with_tiktoken(ranks, rows)


def test_merges_by_rank_then_position_and_matches_whole_tokens_directly(spark):
    ranks = BYTE_RANKS | {b"bc": 300, b"ab": 301, b"aa": 400, b"xyz": 999}
    rows = list(enumerate(["abc", "aaa", "xyz", "xyzz"]))
    encoded = sorted_rows(
        encode_texts(create_df(spark, rows), Tokenizer.from_ranks(ranks), True)
    )
    assert [ids for _, ids, _ in encoded] == [
        [97, 300],
        [400, 97],
        [999],
        [120, 121, 122, 122],
    ]
    assert encoded == encode_with_tiktoken(ranks, rows)


def test_cache_is_bounded_and_skips_long_pre_tokens():
    cache = byte_bpe._PreTokenCache(str.encode, capacity=3)
    for pre_token in [*"abcabdefa", "語" * 10_000]:
        assert cache[pre_token] == pre_token.encode()
        assert 0 < sum(map(len, cache)) <= 3


def test_decodes_known_ids_to_bytes_and_unknown_ids_to_null(spark):
    cases = [([300, 0xC3], b"ab\xc3"), ([], b""), (None, None)]
    cases += [([97, unknown_id], None) for unknown_id in (-1, 299, 301, None)]
    encoded_df = create_df(
        spark, enumerate(ids for ids, _ in cases), "doc_id long, ids array<int>"
    )
    decoded_df = decode_ids(encoded_df, Tokenizer.from_ranks(BYTE_RANKS | {b"ab": 300}))
    assert sorted_rows(decoded_df) == [
        (doc_id, text) for doc_id, (_, text) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 2**24}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError, match="256 bytes|Ranks must"):
        Tokenizer.from_ranks(ranks)
