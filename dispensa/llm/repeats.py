"""Two Bloom filters that tell which hashes a corpus holds once and which more often.

The first filter takes every hash, the second one those that were already in the first.
Each task fills its own pair; the pairs are merged segment by segment, where a bit that
two tasks set on their own counts as seen twice.  A hash that occurs in two documents is
therefore always in the second filter; a few others are too.  The filters only save
shuffling: callers confirm every suspect exactly.

`bits` fixes the memory of a filter, and so what is broadcast, whatever the size of the
corpus.  About ten bits per distinct hash keep false suspects rare; with fewer, more
hashes are shuffled for confirmation and results stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from dispensa.llm.frames import rows_of

SEGMENT_BYTES = 1 << 17
_PARTIAL = "segment int, once binary, twice binary"
_SECOND_HASH = np.uint64(0x9E3779B97F4A7C15)


class BitFilter:
    """A Bloom filter with two bit positions per 64-bit hash; `bits` is a power of two."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.bits = bits
        self.data = np.zeros(bits // 8, np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shift, mask = np.uint64(64 - self.bits.bit_length() + 1), np.uint8(7)
        for h in (hashes, hashes * _SECOND_HASH):
            place = h >> shift
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place.astype(np.uint8) & mask)

    def add(self, hashes: np.ndarray) -> None:
        for at, bit in self._places(hashes):
            np.bitwise_or.at(self.data, at, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at, bit in self._places(hashes):
            found &= (self.data[at] & bit) != 0
        return found


def _pack(bits: np.ndarray) -> bytes | None:
    return zlib.compress(bits.tobytes(), 1) if bits.any() else None


def _unpack(data: bytes | None, size: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8) if data else np.zeros(size, np.uint8)


def seen_filters(texts: DataFrame, hashes: Callable[[str | None], np.ndarray], bits: int) -> tuple[Broadcast, Broadcast]:
    """The once-seen and the twice-seen filter over all rows of `texts`, ready for use in tasks.

    `texts` has one text column; `hashes` gives the distinct hashes of one text.  An empty
    table gives empty filters.
    """
    size = min(SEGMENT_BYTES, bits // 8)
    arrow = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])

    def fill(batches):
        once, twice = BitFilter(bits), BitFilter(bits)
        for batch in batches:
            for (text,) in rows_of(batch):
                found = hashes(text)
                twice.add(found[once.holds(found)])
                once.add(found)
        for k in range(len(once.data) // size):
            at = slice(k * size, (k + 1) * size)
            if packed := _pack(once.data[at]):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed]), pa.array([_pack(twice.data[at])], pa.binary())], schema=arrow)

    def merge(batches):
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, once, twice in rows_of(batch):
                once, twice = _unpack(once, size), _unpack(twice, size)
                if k in merged:
                    before, again = merged[k]
                    once, twice = before | once, again | twice | (before & once)
                merged[k] = once, twice
        for k, (once, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([_pack(once)]), pa.array([_pack(twice)], pa.binary())], schema=arrow)

    partial = texts.mapInArrow(fill, _PARTIAL)
    segments = partial.repartition("segment").mapInArrow(merge, _PARTIAL)
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for row in segments.toLocalIterator():
        at = slice(row["segment"] * size, (row["segment"] + 1) * size)
        once[at], twice[at] = _unpack(row["once"], size), _unpack(row["twice"], size)
    context = texts.sparkSession.sparkContext
    return context.broadcast(once), context.broadcast(twice)
