"""Remove repeated passages with compressed full-text indexes (FM-indexes) over words.

An index holds the Burrows-Wheeler transform of its texts as a wavelet matrix:
one row of packed bits for each bit of the words' numbers. Counting a word up to
a position takes one look-up a row, and backward search finds a passage with two
counts a word, all windows of the texts at a time.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.repeats import Windows, remove, repeats, span_mask
from keyflow.llm.textbatch import SpanHash, covered, map_slices, unused, word_spans

WIDTH = 20
PASSAGES = Windows(WIDTH, 8, words=True)


class WaveletMatrix:
    """Counts of a symbol before a position of a sequence of numbers."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.rows = []
        for bit in range(int(symbols.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])
            self.rows.append((bit, packed, before, int(self.size - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # where each symbol begins in the last row, found by following position 0
        self.begins = self.follow(np.arange(int(symbols.max(initial=0)) + 1), 0)

    def follow(self, symbols: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        at = np.broadcast_to(at, symbols.shape).astype(np.int64)
        for bit, packed, before, zeros in self.rows:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        return self.follow(symbols, at) - self.begins[symbols]


class FmIndex:
    """Finds passages of up to ``depth`` symbols in a sequence of numbers."""

    def __init__(self, symbols: np.ndarray, depth: int):
        order, rank = sorted_suffixes(symbols, depth)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.last = WaveletMatrix(symbols[order - 1])
        # the first place of every passage of full depth, by its rank
        self.group = rank[order]
        self.first = np.minimum.reduceat(order, np.flatnonzero(np.diff(self.group, prepend=-1)))

    def search(self, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with each passage; ``passages[k]`` has their k-th symbols."""
        low = np.zeros(len(passages[0]), np.int64)
        high = np.full(len(passages[0]), self.last.size)
        for symbols in reversed(passages):
            low = self.smaller[symbols] + self.last.count(symbols, low)
            high = self.smaller[symbols] + self.last.count(symbols, high)
        return low, high

    def first_place(self, low: np.ndarray) -> np.ndarray:
        """The first place of the passages whose intervals begin at ``low``."""
        return self.first[self.group[low]]


def sorted_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` symbols, and the rank of each; equal ones share it."""
    def joined(left, right, distance):
        right = np.append(right[distance:], np.zeros(min(distance, len(right)), np.int64))
        return np.unique(left * (len(symbols) + 1) + right, return_inverse=True)[1]

    doubled, size, rank, done = symbols.astype(np.int64), 1, None, 0
    while True:  # the depth as a sum of powers of two
        if depth & size:
            rank = doubled if rank is None else joined(rank, doubled + 1, done)
            done += size
        size *= 2
        if size > depth:
            break
        doubled = joined(doubled, doubled + 1, size // 2)
    rank = np.unique(rank, return_inverse=True)[1]
    return np.argsort(rank, kind="stable"), rank


def started_earlier(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """For each text, which of its windows of words also start earlier among the texts."""
    starts, ends, bounds = word_spans(data, offsets)
    words = np.unique(SpanHash(data)(starts, ends), return_inverse=True)[1] + 1
    # texts one after the other, each closed by a 0 that no passage has
    shift = np.arange(len(bounds) - 1)
    place = np.arange(len(words)) + np.repeat(shift, np.diff(bounds))
    symbols = np.zeros(len(words) + len(shift), np.int64)
    symbols[place] = words
    index = FmIndex(symbols, width)
    n = np.diff(bounds) - width + 1
    begin = np.repeat(bounds[:-1] + shift - (np.cumsum(n) - n), n) + np.arange(n.sum())
    low, high = index.search([symbols[begin + k] for k in range(width)])
    earlier = (high - low > 1) & (index.first_place(low) < begin)
    return np.split(earlier, np.cumsum(n)[:-1])


def describe_words(data: np.ndarray, offsets: np.ndarray, spans) -> dict:
    """Numbers of words and digest of what is left of each text."""
    starts, ends, bounds = word_spans(data, offsets)
    gone = span_mask(spans, bounds)
    # words and one space after each, copied together
    keep, sizes = ~gone, ends - starts + 1
    begin, size = starts[keep], sizes[keep]
    at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
    left = np.append(data, np.uint8(32))[at]
    left[np.cumsum(size) - 1] = 32
    left = left.tobytes()
    cuts = np.concatenate([[0], np.cumsum(sizes * keep)])[bounds].tolist()
    total = np.concatenate([[0], np.cumsum(gone)])[bounds]
    return {"n_words": np.diff(bounds), "n_removed": np.diff(total),
            "kept_sha256": [hashlib.sha256(left[a:max(a, b - 1)]).hexdigest() for a, b in zip(cuts, cuts[1:])]}


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``node``, ``text`` and ``spans`` (words, start and end in turn) of documents with repeated passages."""
    return repeats(docs, PASSAGES, started_earlier, earlier=True)


def deduplicated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every document without passages of 20 words that also start earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the words
    left, joined by spaces. Earlier means a smaller ``doc_id`` or an earlier word
    of the same document; null comes before all ids, and of different texts
    with one id either may come first. Equal rows are one document and get the
    same result. A null text has no words.
    """
    return remove(docs, repeated_passages(docs), describe_words, "n_words long, n_removed long, kept_sha256 string")


def remaining_text(data: np.ndarray, offsets: np.ndarray, spans) -> dict:
    """Each text without the words of its spans; white space before what stays is kept."""
    starts, _, bounds = word_spans(data, offsets)
    gone = span_mask(spans, bounds)
    # a word goes with all that follows it, up to the next word or the end of its text
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = offsets[1:][np.diff(bounds) > 0]
    keep = ~covered(starts[gone], ends[gone], len(data))
    left, cuts = data[keep].tobytes(), np.concatenate([[0], np.cumsum(keep)])[offsets].tolist()
    return {"text": [left[a:b].decode() for a, b in zip(cuts, cuts[1:])]}


def without_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``; rows left without words go.

    So do null and empty texts. Rows that are equal in id and text are cut alike; very long texts are read whole.
    """
    found = map_slices(repeated_passages(docs), lambda rows, data, offsets: {
        "node": rows.column("node"), **remaining_text(data, offsets, rows.column("spans"))}, "node long, text string")
    row, left = unused(docs, "row_hash"), unused(docs, "text_left")
    found = found.select(F.col("node").alias(row), F.col("text").alias(left))
    return (docs.withColumn(row, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
            .join(found, row, "left").withColumn("text", F.coalesce(left, "text"))
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(row, left))
