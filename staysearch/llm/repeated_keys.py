"""Keys that occur often, found by shuffling sorted lists of hashes instead of one row for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that a task sorts at once, and the bits of a key.
KEYS_AT_ONCE, KEY_BITS = 1_000_000, 48

#: Turns batches of rows into keys and how often each occurs there.
KeysOf = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]


def repeated_keys(rows: DataFrame, keys_of: KeysOf, n_keys: int, min_times: int) -> DataFrame:
    """The keys that occur ``min_times`` or more in all rows: key.

    Keys are unsigned numbers of KEY_BITS, ``n_keys`` about their number.  A
    task sends the keys of one range as a row, because sorted keys take less
    than half the room.  There are more ranges where there are more keys.
    """
    step = -(-(1 << KEY_BITS) // max(1, n_keys // KEYS_AT_ONCE))

    def by_range(keys: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        distinct, total = summed(keys, times)
        part = (distinct // np.uint64(step)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*starts[1:], len(part)]
        return pa.record_batch({"range": part[starts], "keys": pa.array([pack(distinct[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                                "times": pa.array([total[a:b] for a, b in zip(starts, ends)], pa.list_(pa.int64()))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, n = [], 0
        for keys, times in keys_of(batches):
            some.append((keys, times))
            n += len(keys)
            if n > KEYS_AT_ONCE:
                yield by_range(*zip(*some))
                some, n = [], 0
        if n:
            yield by_range(*zip(*some))
        pa.default_memory_pool().release_unused()  # the Python process outlives its task

    def merge(table: pa.Table) -> pa.Table:
        keys, total = summed([unpack(k) for k in table["keys"].to_pylist()], [t.values.to_numpy() for t in table["times"]])
        return pa.table({"key": keys[total >= min_times].view(np.int64)})

    return rows.mapInArrow(count, "range long, keys binary, times array<long>").groupBy("range").applyInArrow(merge, "key long")


def summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, np.concatenate(times))
    return distinct, total


def pack(keys: np.ndarray) -> bytes:
    """Sorted numbers as the bytes of their differences: first all lowest bytes, last all highest ones, which are mostly zero."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)
