"""Pack token sequences to a fixed length with minimum bin slack.

For each sequence a subset-sum over the lengths still to be placed finds the
fullest combination, which is then removed. Sums are the bits of one integer,
so adding a length to all sums is a shift. Only lengths and their counts
matter: a combination is used as often as its pieces last.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.textbatch import text_slices

END = 2  # closes every document
PART_BYTES = 16 << 20  # text packed together
# The split of texts into words before merging, as the vocabulary was trained with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""




@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; "<|endoftext|>" is the id after its last."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The available lengths, with how many of each, that fill ``room`` best."""
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, lot = min(int(counts[length]), room // length), 1
        while left > 0:  # 1, 2, 4, ... pieces at once reach every number of them
            lot = min(lot, left)
            steps.append((length, lot, sums))
            sums |= (sums << (length * lot)) & within
            left -= lot
            lot *= 2
        if sums >> room & 1:
            break
    at, used = sums.bit_length() - 1, {}
    for length, lot, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + lot
            at -= length * lot
    return used


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence and an offset for every piece; no piece is longer than ``size``."""
    counts = np.bincount(lengths, minlength=size + 1)
    counts[0] = 0
    by_length = np.argsort(lengths, kind="stable")
    following = np.concatenate([[0], np.cumsum(np.bincount(lengths, minlength=size + 1))])[:size + 1]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0
    for longest in range(size, 0, -1):
        while counts[longest]:
            # the longest piece first: what fits beside it only gets less
            counts[longest] -= 1
            used = fullest(counts, size - longest)
            counts[longest] += 1
            used[longest] = used.get(longest, 0) + 1
            times = min(int(counts[length]) // k for length, k in used.items())
            at = 0
            for length, k in used.items():
                for _ in range(k):
                    pieces = by_length[following[length]:following[length] + times]
                    sequence[pieces], offset[pieces] = np.arange(n, n + times), at
                    following[length] += times
                    at += length
                counts[length] -= k * times
            n += times
    return sequence, offset


def pack(docs: DataFrame, size: int = 1024, ranks: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Tokenise every document, close it, and place it in sequences of at most ``size`` tokens.

    Documents are dealt by a hash into parts of about 16 MB, so that each part has
    the lengths of the whole corpus, however its files are sorted, and is packed
    by itself. Longer documents are cut; their
    first piece takes what is left over, the others fill a sequence each. A
    null text is empty and takes one token. Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, if
    ``keep_ids``, the piece's ``ids``.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches):
        encode = byte_encoding(path).encode_to_numpy
        n_docs = 0
        doc_ids, piece_of, pieces, starts, lengths, sums, kept = [], [], [], [], [], [], []
        for rows, _, _ in text_slices(batches):
            doc_ids.append(rows.column(0))
            for i, text in enumerate(rows.column(1).fill_null("").to_pylist(), n_docs):
                ids = np.append(encode(text, allowed_special="all"), END).astype("<u4", copy=False)
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    piece_of.append(i)
                    pieces.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b]))
                    if keep_ids:
                        kept.append(ids[a:b].view("<i4"))
            n_docs += rows.num_rows
        if not lengths:
            return
        sequence, offset = place(np.array(lengths), size)
        ids = pa.chunked_array(doc_ids).take(pa.array(piece_of)).combine_chunks()
        sequence += TaskContext.get().partitionId() << 40
        columns = [ids, pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, sequence, offset))]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
        step = 4096
        for at in range(0, len(lengths), step):
            part = [c.slice(at, step) for c in columns]
            if keep_ids:
                part.append(pa.array(kept[at:at + step], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(part, names + ["ids"] * keep_ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # in a fixed order, so that a part packed again gets the same sequences
    dealt = docs.repartition(n_bytes // PART_BYTES + 1, F.xxhash64("doc_id", "text")).sortWithinPartitions("doc_id", "text")
    return dealt.mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
        + ", ids array<int>" * keep_ids)
