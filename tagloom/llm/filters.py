"""Size-bounded Bloom filters that let each task pre-filter its rows against a large table."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.tasks import Columns, map_tasks
from tagloom.llm.words import mix64
from tagloom.sources.scratch import materialize
from tagloom.tuning import BROADCAST_BYTES

_BITS_PER_KEY = 5
_EXTRA_SLOTS = 1024

# A slot takes 8 bytes in the filter, but more when collected to the driver or in a join hash table.
_SLOT_BYTES, _JOINED_SLOT_BYTES = 16, 48


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64))
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64), hashes


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = [np.uint64(1) << (hashes >> 6 * n & 63) for n in range(_BITS_PER_KEY)]
    return np.bitwise_or.reduce(bits)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit keys, with occasional false positives but no false negatives."""

    slots: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False where a key is definitely not in the set."""
        slot_indices, hashes = _hash_to_slots(keys, len(self.slots))
        slot_bits = self.slots.take(slot_indices)
        may_match = slot_bits != 0
        may_match[may_match] = (
            _bit_masks(hashes[may_match]) & ~slot_bits[may_match] == 0
        )
        return may_match


def build_bloom_filter(keys_df: DataFrame, slots_each: float = 4) -> BloomFilter:
    """Build a filter from a materialized single-column DataFrame, capped at the broadcast limit.

    The false positive rate is about one in a million at 4 slots per key, and 1% at 0.25.
    """
    max_slots = BROADCAST_BYTES.of(keys_df) // _SLOT_BYTES
    n_slots = min(int(slots_each * keys_df.count()) + _EXTRA_SLOTS, max(max_slots, 1))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            slot_indices, hashes = _hash_to_slots(batch[0].to_numpy(), n_slots)
            yield slot_indices, _bit_masks(hashes).view(np.int64)

    masks_df = map_tasks(keys_df, hash_batches, "slot int, mask bigint")
    slot_masks = masks_df.groupBy("slot").agg(F.bit_or("mask")).toArrow()
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return BloomFilter(slots.view(np.uint64))


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows that can skip the shuffle.

    ``lookup_df`` should be materialized. The Bloom filter is applied as a broadcast join, so rows
    never leave the JVM. With tens of millions of keys the filter saturates, and more false
    positives end up in the first DataFrame.
    """
    max_slots = max(BROADCAST_BYTES.of(df) // _JOINED_SLOT_BYTES, 1)
    n_slots = min(lookup_df.count() // 4 + _EXTRA_SLOTS, max_slots)
    slot = F.pmod(F.shiftright("key_hash", 32), F.lit(n_slots))
    bits = (
        f"shiftleft(1L, int(key_hash >> {6 * n} & 63))" for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bits))

    def with_slot(keyed_df: DataFrame) -> DataFrame:
        return keyed_df.withColumn("key_hash", F.xxhash64("key")).withColumn(
            "slot", slot
        )

    slots_df = materialize(
        with_slot(lookup_df).groupBy("slot").agg(F.bit_or(mask).alias("filled"))
    )
    joined_df = with_slot(df).join(F.broadcast(slots_df), "slot", "left")
    may_match = F.col("filled").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined_df.where(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )
