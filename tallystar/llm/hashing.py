"""Vectorised 64-bit hashing. All arithmetic wraps around modulo 2^64."""

from functools import lru_cache

import numpy as np

_CACHED_POWERS = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_base(seed: int) -> int:
    return int(mix64(np.array([seed]))[0]) | 1


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, used to hash any span in O(1)."""

    def __init__(self, values: np.ndarray, base: int):
        size = len(values) + 1
        use_cache = size <= _CACHED_POWERS
        powers, self.inverse_powers = (
            _cached_powers(base) if use_cache else _powers(base, size)
        )
        self.prefixes = np.zeros(size, np.uint64)
        np.cumsum(values * powers[1:size], out=self.prefixes[1:])

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self.prefixes[ends] - self.prefixes[starts]) * self.inverse_powers[
            starts
        ]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of this length, from left to right."""
        return self.spans(slice(0, len(self.prefixes) - length), slice(length, None))


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of an odd base and of its modular inverse."""
    factors = np.repeat(
        np.array([[base], [pow(base, -1, 2**64)]], np.uint64), count, axis=1
    )
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)


@lru_cache(maxsize=2)
def _cached_powers(base: int) -> np.ndarray:
    return _powers(base, _CACHED_POWERS)
