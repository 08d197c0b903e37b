"""Two Bloom filters that tell which hashes of a large table occur more than once.

The first filter holds the hashes seen once, the second those seen again. Both are
split by hash into segments, each handled by one task, so the first filter never
leaves its task. The second has a fixed size and goes to all executors. A full
filter lets more hashes pass as repeated; it never misses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BITS = 8  # 256 segments
ONCE_BITS = 24  # per segment: 2 MB
TWICE_BITS = 19  # per segment: 16 MB in all
PROBES = 3


def hash_batch(hashes: np.ndarray) -> pa.RecordBatch:
    """The distinct hashes of a batch, their segments, and which occur several times in it."""
    own, times = np.unique(hashes, return_counts=True)
    columns = [segment_of(own).astype(np.int32), own.view(np.int64), times > 1]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["segment", "hash", "again"])


HASHES = "segment int, hash long, again boolean"


def segment_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


def positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The places of each hash in a filter of ``2 ** bits`` bits."""
    step = (hashes >> np.uint64(20)) | np.uint64(1)
    return [((hashes + np.uint64(i) * step) & np.uint64((1 << bits) - 1)).astype(np.int64) for i in range(PROBES)]


def holds(bits: np.ndarray, places: list[np.ndarray], base: np.ndarray | int = 0) -> np.ndarray:
    """Which hashes may be in a filter of packed bits."""
    return np.logical_and.reduce([bits[(base + p) >> 3] >> (p & 7).astype(np.uint8) & 1 == 1 for p in places])


def insert(bits: np.ndarray, places: list[np.ndarray]) -> None:
    for p in places:
        np.bitwise_or.at(bits, p >> 3, np.uint8(1) << (p & 7).astype(np.uint8))


def maybe_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter of repeated ones knows."""
    return holds(bits, positions(hashes, TWICE_BITS), segment_of(hashes) << TWICE_BITS)


def seen_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the hashes of some segments through both filters and return each segment's second one."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        segment, hashes, again = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        for s in np.unique(segment).tolist():
            own, first, times = np.unique(hashes[segment == s].view(np.uint64), return_index=True, return_counts=True)
            seen = once.setdefault(s, np.zeros(1 << ONCE_BITS - 3, np.uint8))
            places = positions(own, ONCE_BITS)
            flagged = np.isin(own, hashes[(segment == s) & again].view(np.uint64))
            repeated = own[holds(seen, places) | (times > 1) | flagged]
            insert(seen, places)
            insert(twice.setdefault(s, np.zeros(1 << TWICE_BITS - 3, np.uint8)), positions(repeated, TWICE_BITS))
    if twice:
        yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array([b.tobytes() for b in twice.values()])], names=["segment", "bits"])


def repeat_filter(hashed: DataFrame) -> np.ndarray:
    """The filter of repeated hashes, always 16 MB, from rows made by ``hash_batch``."""
    segments = hashed.repartition("segment").mapInArrow(seen_twice, "segment int, bits binary")
    bits = np.zeros((1 << SEGMENT_BITS, 1 << TWICE_BITS - 3), np.uint8)
    for row in segments.toLocalIterator():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)
