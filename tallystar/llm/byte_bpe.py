"""Byte-level BPE: encoding with offsets, and decoding.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers,
the format that training jobs memory-map. No shuffle is needed. Each function preserves all input
rows and columns, including duplicate rows, and overwrites columns named like an output column.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from tallystar.llm.batches import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    text_batch_slices,
)
from tallystar.llm.frames import quoted_col
from tallystar.llm.tokens import ID_TYPE, BATCH_BYTES, get_word_encoder
from tallystar.session import add_package_to_worker_path

_ENCODED_SCHEMA = (
    "ids binary, n_tokens long, token_starts array<int>, token_ends array<int>"
)
_DECODED_SCHEMA = "decoded_bytes binary"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def byte_characters() -> list[str]:
    """Return the byte-to-character table: printable bytes map to themselves, others to U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: its `tokenizers` definition and the bytes of each token id."""

    definition: str
    tokens: pa.Array

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        characters = byte_characters()
        token_strings = {
            token: token.decode("latin-1").translate(characters) for token in ranks
        }
        splits = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
        merges = [
            (token_strings[parts[0]], token_strings[parts[1]])
            for parts in splits
            if len(parts) == 2
        ]
        token_to_id = {token_strings[token]: rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return cls(tokenizer.to_str(), _token_bytes(token_to_id))

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids, bounds = get_word_encoder(self.definition).encode(texts)
        char_counts, starts_mid_char = self._characters
        char_offsets = lengths_to_bounds(char_counts[ids])
        text_offsets = np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        starts = char_offsets[:-1] - text_offsets - starts_mid_char[ids]
        ends = char_offsets[1:] - text_offsets
        return {
            "ids": binary_array(ids, bounds),
            "n_tokens": pa.array(np.diff(bounds)),
            "token_starts": list_array(starts.astype(np.int32), bounds),
            "token_ends": list_array(ends.astype(np.int32), bounds),
        }

    def decode(self, packed_ids: pa.Array) -> dict[str, pa.Array]:
        packed, bounds = flatten_bytes(packed_ids)
        if (bounds % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = packed.view(ID_TYPE)
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        data, token_bounds = flatten_bytes(tokens.fill_null(_REPLACEMENT))
        return {
            "decoded_bytes": binary_array(
                data, token_bounds[bounds // ID_TYPE.itemsize]
            )
        }

    def round_trip(self, texts: pa.Array) -> dict[str, pa.Array]:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["ids"])

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token, how many characters start in it and whether it starts mid-character."""
        data, bounds = flatten_bytes(self.tokens)
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        return (
            np.diff(lengths_to_bounds(~is_continuation)[bounds]),
            is_continuation[bounds[:-1]],
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `ids`, `n_tokens`, and each token's character range as `token_starts`, `token_ends`.

    A character split across tokens is included in the range of each. Null and empty texts have no
    tokens, long texts are not truncated, and special tokens are treated as ordinary text.
    """
    return _with_converted_columns(
        docs, text_column, vocabulary, Vocabulary.encode, _ENCODED_SCHEMA
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Add `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    If the ids start or end mid-character, the bytes keep the partial sequence and the text shows
    U+FFFD. An unknown id decodes to U+FFFD, and null to an empty string.
    """
    return _with_decoded_text(
        _with_converted_columns(
            df, ids_column, vocabulary, Vocabulary.decode, _DECODED_SCHEMA
        )
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` followed by `decode`, using a single Python worker per task."""
    schema_ddl = f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}"
    return _with_decoded_text(
        _with_converted_columns(
            docs, text_column, vocabulary, Vocabulary.round_trip, schema_ddl
        )
    )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _with_converted_columns(
    df: DataFrame,
    source_column: str,
    vocabulary: Vocabulary,
    convert: Callable[[Vocabulary, pa.Array], dict[str, pa.Array]],
    schema_ddl: str,
) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch, BATCH_BYTES):
                results = convert(broadcast_vocabulary.value, batch[batch_slice])
                yield pa.StructArray.from_arrays(list(results.values()), list(results))

    result = convert_batches(quoted_col(source_column))
    return df.withColumns({name: result[name] for name in schema.names})


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the two parts of a token's final BPE merge, or more if merging never produces it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        candidates = [(ranks[pair], i) for i, pair in pairs if pair in ranks]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _token_bytes(token_to_id: dict[str, int]) -> pa.Array:
    """Return the bytes of each token id by inverting the byte table; unused ids are null."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    tokens = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(tokens, pa.large_binary())
