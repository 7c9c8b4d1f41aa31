"""The partition that a keyed producer gives a record: murmur2 of its key's bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED, FACTOR, WORD = 0x9747B28C, np.uint64(0x5BD1E995), np.uint64(0xFFFFFFFF)


def murmur2(keys: list[bytes]) -> np.ndarray:
    """The 32-bit hash of every key, four bytes of all keys at a time."""
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    data = np.frombuffer(b"".join(keys) + b"\0" * 4, np.uint8).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    mixed = np.uint64(SEED) ^ sizes.astype(np.uint64) & WORD
    held = np.arange(len(keys))  # keys with four more bytes
    for at in range(0, int(sizes.max(initial=0)) - 3, 4):
        held = held[sizes[held] >= at + 4]
        part = sum(data[starts[held] + at + i] << np.uint64(8 * i) for i in range(4)) * FACTOR & WORD
        part = (part ^ part >> np.uint64(24)) * FACTOR & WORD
        mixed[held] = mixed[held] * FACTOR & WORD ^ part
    rest, last = sizes % 4, starts + sizes // 4 * 4
    for i in range(3):
        mixed ^= np.where(rest > i, data[np.minimum(last + i, len(data) - 1)] << np.uint64(8 * i), np.uint64(0))
    mixed = np.where(rest > 0, mixed * FACTOR & WORD, mixed)
    mixed = (mixed ^ mixed >> np.uint64(13)) * FACTOR & WORD
    return mixed ^ mixed >> np.uint64(15)


def partition_of(key: Column, partitions: int) -> Column:
    """The partition of a text key among ``partitions``; null for a null key."""
    @F.pandas_udf("int")
    def place(keys):
        known = keys.notna()
        found = keys.where(known).astype("object")
        found[known] = (murmur2([k.encode() for k in keys[known]]) & np.uint64(0x7FFFFFFF)).astype(np.int64) % partitions
        return found

    return place(key)
