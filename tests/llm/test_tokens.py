"""Test encoding against the reference libraries' whole-text output, and decoding by round trip."""

import base64
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import byte_bpe
from tallystar.llm.tokens import WordEncoder, resolve_tokenizer_file
from tallystar.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    generate_edge_case_rows,
)
from tests.support import collect_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x85", " ", "　", "\x1c", "\x00", "\x7f"),
    *("a", "The", "'s", "'", "ll", "12", ".", ",", "!?", "é", "é", "́", "ΟΔΟΣ", "×"),
    *("水", "€", "🙂", "<|endoftext|>"),
]


@cache
def load_encoders(name):
    tokenizer_json = resolve_tokenizer_file(name).read_text(encoding="utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def load_tiktoken_encoder(name):
    lines = (
        line.rpartition(b" ")
        for line in resolve_tokenizer_file(name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_ranks(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_word_encoder_matches_whole_text_encoding(name, texts):
    word_encoder, reference_encoder = load_encoders(name)
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_encoder.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(7)
    reference_encoder = load_tiktoken_encoder(name)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40))) for n in range(200)
    ] + generate_edge_case_rows(rng)
    rows.append((0, "z" * 20_000))
    vocabulary = byte_bpe.Vocabulary.from_ranks(resolve_tokenizer_file(name))
    results = byte_bpe.round_trip(make_documents_df(spark, rows), vocabulary).collect()
    assert len(results) == len(rows)
    for row in results:
        expected_ids = reference_encoder.encode_ordinary(row.text or "")
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (
            expected_ids,
            len(expected_ids),
        )
        assert row.decoded_text == row.decoded_bytes.decode() == (row.text or "")
    assert_columns_untouched(results)


def test_offsets_fully_span_characters_split_across_tokens(spark, vocabulary):
    texts = ["a 水🙂 café", "", "\n x€"]
    _, reference_encoder = load_encoders("byte_bpe_50k.json")
    for row in byte_bpe.encode(
        make_documents_df(spark, list(enumerate(texts))), vocabulary
    ).collect():
        assert (
            list(zip(row.token_starts, row.token_ends))
            == reference_encoder.encode(row.text).offsets
        )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary
):
    emoji_ids = vocabulary.encode(pa.array(["a🙂"]))["ids"][0].as_py()
    ids_df = create_local_dataframe(
        spark, [(emoji_ids[:-4],), (b"\xff" * 4,), (None,)], "ids binary"
    )
    truncated, unknown, null = collect_rows(
        byte_bpe.decode(ids_df, vocabulary), "decoded_bytes", "decoded_text"
    )
    assert (
        truncated == ("a🙂".encode()[: len(truncated[0])], "a�")
        and len(truncated[0]) > 1
    )
    assert (unknown[1], null[1]) == ("�", "")


def test_empty_input(spark, vocabulary):
    assert byte_bpe.round_trip(make_documents_df(spark, []), vocabulary).collect() == []
