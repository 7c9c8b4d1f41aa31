"""Remove long repeated byte strings with suffix arrays built by two-stage sorting.

Only suffixes smaller than their successor are sorted by comparing them. The
others follow from one scan over the buckets of first bytes: within a bucket
they stand in the order of their successors. A string stands twice where
neighbours of the array have a common prefix of its length.
"""

from __future__ import annotations

import hashlib

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from keyflow.llm.repeats import Windows, remove, repeats, span_mask
from keyflow.llm.textbatch import text_of_each

WIDTH = 400


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, in order of at least their first ``depth`` bytes."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    after = np.append(text[1:], 0)
    # smaller than its successor: by the first byte that differs; the end is smaller than all
    change = np.flatnonzero(text != after)
    decides = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    small = text[decides] < after[decides]
    direct = np.flatnonzero(small)
    rows = np.ascontiguousarray(sliding_window_view(padded, depth)[direct]).view(f"V{depth}").ravel()
    direct = direct[np.argsort(rows, kind="stable")]
    del rows
    firsts = np.searchsorted(text[direct], np.arange(257))
    # large suffixes wait in the bucket of their first byte, in order of their successors
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if not small[n - 1]:
        waiting[text[n - 1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = np.concatenate([np.empty(0, np.int64), *waiting[byte]])
        level = bucket
        while len(level):  # runs of this byte lengthen by one each time
            level = level[level > 0] - 1
            level = level[(text[level] == byte) & ~small[level]]
            bucket = np.concatenate([bucket, level])
        bucket = np.concatenate([bucket, direct[firsts[byte]:firsts[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte)]
        groups = before[np.argsort(text[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[groups])) + 1
        for part in np.split(groups, cuts):
            if len(part):
                waiting[text[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` has in common with the one before it, up to ``depth``; 0 for the first."""
    words = np.ascontiguousarray(sliding_window_view(np.append(text, np.zeros(depth + 8, np.uint8)), 8)).view("<u8").ravel()
    common = np.zeros(len(order), np.int64)
    equal = np.arange(1, len(order))  # as far as they were read, eight bytes at a time
    for at in range(0, depth, 8):
        differ = words[order[equal] + at] ^ words[order[equal - 1] + at]
        common[equal] = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.int64) // 8 + at
        equal = equal[differ == 0]
    end = len(text) - np.maximum(order[1:], order[:-1])
    common[1:] = np.minimum(common[1:], np.minimum(end, depth))
    return common


def repeated_in(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """For each text, which of its windows also start elsewhere among the texts."""
    start = np.zeros(len(data), bool)
    text = text_of_each(offsets)
    start[:max(0, len(data) - width + 1)] = text[:max(0, len(data) - width + 1)] == text[width - 1:]
    order = suffix_array(data, width)
    order = order[start[order]]
    same = common_prefixes(data, order, width)[1:] == width
    again = np.zeros(len(data), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return [again[a:b] for a, b in zip(offsets, offsets[1:])]


BYTES = Windows(WIDTH, 100, words=False)


def describe_bytes(data: np.ndarray, offsets: np.ndarray, spans) -> dict:
    """Sizes and digest of what is left of each text."""
    gone = span_mask(spans, offsets)
    begins = gone & ~np.concatenate([[False], gone[:-1]])
    begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
    total, runs = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(begins)])
    left = data[~gone].tobytes() if spans is not None else data.tobytes()
    kept = (offsets - total[offsets]).tolist()
    return {"n_bytes": np.diff(offsets), "n_removed": np.diff(total[offsets]), "n_spans": np.diff(runs[offsets]),
            "kept_sha256": [hashlib.sha256(left[a:b]).hexdigest() for a, b in zip(kept, kept[1:])]}


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``node``, ``text`` and ``spans`` (bytes, start and end in turn) of documents with repeated strings."""
    return repeats(docs, BYTES, repeated_in, earlier=False)


def deduplicated_bytes(docs: DataFrame) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the remaining bytes. Texts are UTF-8 bytes, null is
    empty; strings are judged on the input and never cross documents. Repeated
    rows are copies of each other.
    """
    return remove(docs, repeated_bytes(docs), describe_bytes, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
