"""Count hashed features across a corpus and join the global counts back to the texts.

A corpus has a feature every few bytes, so one shuffled row per feature would be many times its size.
Instead, texts are hash-partitioned into blocks. Each block pre-aggregates its keys and sends them,
packed, to key-range buckets, so even a hot key is sent only once per block. Each bucket returns its
totals in request order, so responses contain no keys and compress well.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallystar.llm.batches import (
    binary_array,
    flatten_bytes,
    parent_indices,
    run_bounds,
)
from tallystar.llm.frames import repartition_for_compute, hash_bucket
from tallystar.session import add_package_to_worker_path

BLOCK_BYTES = 2 << 20
BUCKET_KEYS = 1 << 19

_GROUPS_PER_TASK = 8
_QUESTIONS = "bucket long, block int, keys binary, counts binary, tickets binary"
_ANSWERS = "bucket long, block int, totals binary, winners binary"


@dataclass(frozen=True)
class BlockKeyCounts:
    """A block's distinct keys, ascending, each with a count and a 16-bit priority (`tickets`)."""

    keys: np.ndarray
    counts: np.ndarray
    tickets: np.ndarray | None = None


@dataclass(frozen=True)
class GlobalKeyCounts:
    """The corpus-wide count of each key in a block's `BlockKeyCounts`.

    If `tickets` were provided, `winners` holds the lowest (ticket, block) pair for each key that
    was counted more than once.
    """

    totals: np.ndarray
    winners: np.ndarray


def partition_into_blocks(rows: DataFrame, total_bytes: int, *keys: str) -> DataFrame:
    """Hash rows by key to a `block` of about BLOCK_BYTES, then partition by it and deduplicate."""
    num_blocks = max(1, ceil(total_bytes / BLOCK_BYTES))
    blocks = rows.withColumn("block", hash_bucket(lit(num_blocks), *keys))
    return repartition_for_compute(
        blocks, "block", at_least=num_blocks // _GROUPS_PER_TASK
    ).distinct()


class DistributedKeyCounter:
    """A counter for about `expected_keys` hashes that shuffles `key_bytes` bytes of each.

    The bucket number supplies the remaining key bits, so keys widen as the corpus grows, and the
    collision probability per key stays below BUCKET_KEYS / 256^key_bytes.
    """

    def __init__(self, expected_keys: int, key_bytes: int):
        self._key_bytes = key_bytes
        self._bucket_bits = (expected_keys // BUCKET_KEYS).bit_length()
        self._sent_bits = min(8 * key_bytes, 64 - self._bucket_bits)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate well-mixed 64-bit hashes to the counter's key width."""
        return hashes >> np.uint64(64 - self._bucket_bits - self._sent_bits)

    def run(
        self,
        blocks: DataFrame,
        count_keys: Callable[[pa.Table], BlockKeyCounts],
        apply_counts: Callable[[pa.Table, GlobalKeyCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run `count_keys` on each block, then `apply_counts` on the block and its global counts.

        Both passes reuse the same shuffle output, so the texts are shuffled only once.
        """
        add_package_to_worker_path(blocks.sparkSession)
        requests = blocks.groupBy("block").applyInArrow(
            lambda key, block: self._ask(key[0].as_py(), count_keys(block)), _QUESTIONS
        )
        buckets = repartition_for_compute(
            requests, "bucket", at_least=2**self._bucket_bits // _GROUPS_PER_TASK
        )
        responses = buckets.groupBy("bucket").applyInArrow(
            lambda rows: self._add_up(rows), _ANSWERS
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: apply_counts(block, _read_global_counts(rows)), schema
        )

    def _ask(self, block: int, block_counts: BlockKeyCounts) -> pa.Table:
        buckets = (block_counts.keys >> np.uint64(self._sent_bits)).astype(np.int64)
        bounds = run_bounds(buckets)
        packed_keys = (
            block_counts.keys.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._key_bytes]
        )
        tickets = pa.nulls(len(bounds) - 1, pa.binary())
        if block_counts.tickets is not None:
            tickets = binary_array(block_counts.tickets.astype(np.uint16), bounds)
        return pa.table(
            {
                "bucket": buckets[bounds[:-1]],
                "block": np.full(len(bounds) - 1, block, np.int32),
                "keys": binary_array(packed_keys.ravel(), bounds * self._key_bytes),
                "counts": binary_array(block_counts.counts.astype(np.uint32), bounds),
                "tickets": tickets,
            }
        )

    def _add_up(self, requests: pa.Table) -> pa.Table:
        packed_keys, byte_bounds = flatten_bytes(requests["keys"])
        bounds = byte_bounds // self._key_bytes
        padded = np.zeros((bounds[-1], 8), np.uint8)
        padded[:, : self._key_bytes] = packed_keys.reshape(-1, self._key_bytes)
        unique_keys, key_indices = np.unique(
            padded.view("<u8").ravel(), return_inverse=True
        )
        counts = _unpack_numbers(requests["counts"], np.uint32)
        totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
        winners = pa.nulls(len(requests), pa.binary())
        if not requests["tickets"].null_count:
            blocks = requests["block"].to_numpy()[parent_indices(bounds)]
            priorities = (
                _unpack_numbers(requests["tickets"], np.uint16).astype(np.int64) << 32
                | blocks
            )
            min_priorities = np.full(len(unique_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_priorities, key_indices, priorities)
            winners = binary_array(min_priorities[key_indices] * (totals > 1), bounds)
        responses = requests.select(["bucket", "block"])
        responses = responses.append_column("totals", binary_array(totals, bounds))
        return responses.append_column("winners", winners)


def _read_global_counts(rows: pa.Table) -> GlobalKeyCounts:
    rows = rows.sort_by("bucket")
    return GlobalKeyCounts(
        _unpack_numbers(rows["totals"], np.int64),
        _unpack_numbers(rows["winners"], np.int64),
    )


def _unpack_numbers(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return flatten_bytes(packed)[0].view(kind)
