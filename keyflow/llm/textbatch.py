"""Whole texts as numpy arrays: batches of bounded size, word spans and span hashes.

Functions here run inside Spark tasks. A batch of texts is one array of UTF-8
bytes with the offset of each text, so per-byte work is vectorised and no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Text handled at once in a task; a longer text is a batch of its own. Arrays for each byte or word take up to 100 times
# as much memory. Steps that sum up what they find in a batch use larger ones, which give fewer rows.
SLICE_BYTES, BATCH_BYTES = 512 << 10, 2 << 20

# Random 64-bit values per byte and an odd multiplier: the hash of a span is
# the polynomial sum of its bytes' values modulo 2**64. Two different spans
# share a hash with a probability of about 2**-60.
_BYTE = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Every byte with A-Z in lower case, and a space for what is no digit, letter or part of a character beyond ASCII.
PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                max_bytes: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches at about ``max_bytes`` of text; yield rows, bytes and offsets. Null is empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            continue
        sizes = np.diff(offsets_of(column))
        part = np.cumsum(sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(column)]):
            yield batch.slice(lo, hi - lo), *bytes_of(column.slice(lo, hi - lo))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_binary array without nulls, and where each value begins."""
    offsets = offsets_of(column)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def offsets_of(column: pa.Array) -> np.ndarray:
    """Offsets of a large_string or large_binary array, its slice respected."""
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]


def map_slices(docs: DataFrame, fn: Callable, schema: str, text: str = "text", max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``fn(rows, data, offsets) -> dict of columns`` to every slice of ``docs``.

    ``schema`` lists "name type" for columns of plain types or arrays of them.
    """
    names = [column.split()[0] for column in schema.split(",")]

    def run(batches):
        for rows, data, offsets in text_slices(batches, text, max_bytes):
            out = fn(rows, data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(out[name]) for name in names], names)

    return docs.mapInArrow(run, schema)


def with_struct(docs: DataFrame, name: str, fn: Callable, schema: str) -> DataFrame:
    """All columns of ``docs`` and a struct of what ``fn`` finds for each of its rows."""
    names = [column.split()[0] for column in schema.split(",")]

    def run(batches):
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE_BYTES):
            found = fn(rows, data, offsets)
            yield rows.append_column(name, pa.StructArray.from_arrays([pa.array(found[n]) for n in names], names))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, StructType.fromDDL(schema))]))


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer by underscores if ``df`` has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of a number, from one table that grows as longer texts come."""
    if len(_tables.get(base, ())) < size:
        out = np.full(1 << max(16, (size - 1).bit_length()), base, np.uint64)
        out[0] = 1
        _tables[base] = np.multiply.accumulate(out, out=out)
    return _tables[base]


class SpanHash:
    """Hashes of any spans of a sequence after one pass over it."""

    def __init__(self, values: np.ndarray):
        values = _BYTE[values] if values.dtype == np.uint8 else values
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values))[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, len(self.sums))[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` values, by start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * _powers(_INVERSE, len(self.sums))[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than space and 0x09-0x0D, and
    the position in those arrays at which each text begins (one more than texts)."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(data) else solid
    after = np.concatenate([solid[1:], [False]]) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A mask of ``size`` positions that lie in any of the given spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def text_of_each(bounds: np.ndarray) -> np.ndarray:
    """For items that texts bound, the number of each item's text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def found_again(keys: np.ndarray) -> np.ndarray:
    """A mask of the keys that occur twice or more."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out
