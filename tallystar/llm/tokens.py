"""Tokenization of Arrow batches with a `tokenizers` model, encoding each distinct word once."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.llm.batches import binary_array, lengths_to_bounds, flatten_bytes

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20

_WORD_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 2048
_SPACE, _LINE_FEED = b" \n"

# Bytes that cannot start UTF-8 whitespace. The four exceptions are the lead bytes of the
# whitespace characters from U+0085 to U+3000.
_IS_VISIBLE_START_BYTE = np.arange(256) > _SPACE
_IS_VISIBLE_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)


class WordEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    Texts are split at word boundaries, and only cache misses are passed to the tokenizer. This is
    exact if tokens never cross the boundary before a space-prefixed word or a line break, which
    holds for byte-level BPE and for tokenizers that split on whitespace.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_bounds = flatten_bytes(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words = binary_array(data, word_bounds).dictionary_encode()
        packed_ids, bounds = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        word_offsets = np.searchsorted(word_bounds, text_bounds)
        return packed_ids.view(ID_TYPE), bounds[word_offsets] // ID_TYPE.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, tokenizing and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Keep the hash table small by building it on the batch and probing with the cached words.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        misses = words.take(miss_indices)
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return binary_array(np.array(encoding.ids, ID_TYPE), lengths_to_bounds(lengths))


@lru_cache(maxsize=1)
def get_word_encoder(definition: str) -> WordEncoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return WordEncoder(definition)


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets that split before a word's leading space and before its trailing newline."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current_byte, next_byte = data[:-1], data[1:]
    is_boundary[:-2] = (current_byte == _SPACE) & _IS_VISIBLE_START_BYTE[next_byte]
    is_boundary[1:-1] |= (
        (next_byte == _LINE_FEED) & (current_byte > _SPACE) & (current_byte < 0x7F)
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
