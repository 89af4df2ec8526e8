"""Word shingling and consistent weighted sampling for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.batches import flatten_bytes, batch_slices, concat_ranges, word_spans
from tallystar.llm.hashing import PrefixHashes, mix64, odd_base

_BYTE_BASE, _WORD_BASE = odd_base(0), odd_base(1)
_HASHED_BYTES = 1 << 16
_SAMPLED_SHINGLES = 256


def shingle_hashes(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle of `shingle_size` lowercased words.

    Words are delimited by ASCII whitespace. A text with fewer words yields a single shingle, and
    a text with no words yields none.
    """
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    starts, ends = word_spans(data > ord(" "), bounds)
    word_hashes = np.empty(len(starts), np.uint64)
    for batch in batch_slices(ends - starts, _HASHED_BYTES):
        low = starts[batch.start]
        high = ends[batch.stop - 1]
        hashes = PrefixHashes(data[low:high], _BYTE_BASE)
        word_hashes[batch] = mix64(hashes.spans(starts[batch] - low, ends[batch] - low))
    word_offsets = np.searchsorted(starts, bounds)
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingle_starts = concat_ranges(word_offsets[:-1], counts)
    rows = np.repeat(np.arange(len(counts)), counts)
    shingle_ends = np.minimum(shingle_starts + shingle_size, word_offsets[1:][rows])
    return (
        mix64(
            PrefixHashes(word_hashes, _WORD_BASE).spans(shingle_starts, shingle_ends)
        ),
        rows,
    )


@dataclass(frozen=True)
class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010), with `bands` bands of `rows` samples.

    The probability that two weighted sets share a sample equals their weighted Jaccard similarity.
    """

    bands: int
    rows: int

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected shingle and its quantized weight for each sample."""
        sample_ids = np.arange(self.bands * self.rows)
        seeds = mix64(sample_ids)[:, None]
        min_log_a = np.full(len(sample_ids), np.inf, np.float32)
        signature = np.zeros(len(sample_ids), np.uint64)
        for offset in range(0, len(shingles), _SAMPLED_SHINGLES):
            batch = slice(offset, offset + _SAMPLED_SHINGLES)
            r, c, beta = _variates_from_hashes(mix64(shingles[batch] ^ seeds))
            levels = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (levels - beta + 1)
            argmin = log_a.argmin(axis=1)
            sample = shingles[batch][argmin] + mix64(
                levels[sample_ids, argmin].astype(np.int64)
            )
            signature = np.where(
                log_a[sample_ids, argmin] < min_log_a, sample, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_ids, argmin])
        return signature

    def band_keys(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        samples = self.samples(shingles, weights)
        positional_hashes = mix64(
            mix64(samples) + np.arange(len(samples), dtype=np.uint64)
        )
        return (
            positional_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
        )


def _variates_from_hashes(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate per hash, avoiding a lookup table."""
    extra_bits = (hashes * np.uint64(_WORD_BASE)) >> np.uint64(48)
    lanes = hashes.view(np.uint16).reshape(*hashes.shape, 4)
    bits = [*np.moveaxis(lanes, -1, 0), extra_bits.astype(np.uint16)]
    u = [(lane.astype(np.float32) + 0.5) * 2.0**-16 for lane in bits]
    return -np.log(u[0] * u[1]), -np.log(u[2] * u[3]), u[4]
