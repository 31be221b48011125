"""Bloom filters that are built by all tasks and tell which keys occur often enough.

A filter holds the bits that at least ``times`` rows have set: with 1 it finds
members of a set, with 2 keys that repeat. It never misses one; a few others
pass too, so whoever uses it settles them afterwards.

A filter has 16 bits a row, up to ``MAX_BITS``. With more than about
``MAX_BITS / 16`` rows it lets more of the others pass and stays right. It is
sent to every task: 16 MB at most, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.word_arrays import mixed

BITS_PER_ROW = 16
MIN_BITS, MAX_BITS = 1 << 16, 1 << 27
#: Bits in a slice of the filter; slices are merged apart from each other.
SLICE_BITS = 1 << 16
#: Keys whose bits a task holds at a time.
KEYS_TOGETHER = 4_000_000


def places(keys: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two different bits of each 64-bit key."""
    spread = mixed(keys.astype(np.int64).view(np.uint64) + np.uint64(1))
    first = (spread & np.uint64(n_bits - 1)).astype(np.int64)
    second = (spread >> np.uint64(32) & np.uint64(n_bits - 1)).astype(np.int64)
    return first, np.where(first == second, (first + 1) % n_bits, second)


@dataclass
class KeyFilter:
    """True for all keys that were seen often enough, and for few others."""

    bits: Broadcast
    n_bits: int

    def test(self, keys: np.ndarray) -> np.ndarray:
        """For use inside tasks that run Python anyway."""
        bits, found = self.bits.value, np.ones(len(keys), bool)
        for at in places(keys, self.n_bits):
            found &= (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
        return found

    def __call__(self, keys: Column | str) -> Column:
        """The same as a condition on a column without nulls."""

        @F.pandas_udf("boolean")
        def seen(values: pd.Series) -> pd.Series:
            return pd.Series(self.test(values.to_numpy()))

        return seen(keys)


def keys_seen(keys: DataFrame, times: int) -> KeyFilter:
    """A filter for the 64-bit keys that at least ``times`` rows of ``keys`` hold; it has one column without nulls."""
    wanted, n_bits = keys.count() * BITS_PER_ROW, MIN_BITS
    while n_bits < min(wanted, MAX_BITS):
        n_bits *= 2
    name = keys.columns[0]

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bits set in this task by slice, each as often as set but ``times`` at most; a row for some million keys at a time."""
        held: list[np.ndarray] = []

        def slices() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            at, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            at = np.repeat(at, np.minimum(n, times))
            found, starts = np.unique(at // SLICE_BITS, return_index=True)
            lists = [part.tobytes() for part in np.split((at % SLICE_BITS).astype("<u2"), starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(lists, pa.binary())], ["slice", "bits"])

        for batch in batches:
            if batch.num_rows:
                held.append(np.concatenate(places(batch.column(0).to_numpy(), n_bits)))
            if sum(map(len, held)) >= 2 * KEYS_TOGETHER:
                yield from slices()
        yield from slices()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(SLICE_BITS, np.int64)
        for bits in group["bits"]:
            n += np.bincount(np.frombuffer(bits, "<u2"), minlength=SLICE_BITS)
        return pd.DataFrame({"slice": [group["slice"].iloc[0]], "held": [np.packbits(n >= times).tobytes()]})

    merged = keys.select(F.col(name).cast("long")).mapInArrow(touched, "slice long, bits binary")
    filled = np.zeros(n_bits // 8, np.uint8)
    for row in merged.groupBy("slice").applyInPandas(merge, "slice long, held binary").collect():
        at = row["slice"] * SLICE_BITS // 8
        filled[at : at + SLICE_BITS // 8] = np.frombuffer(row["held"], np.uint8)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(filled), n_bits)
