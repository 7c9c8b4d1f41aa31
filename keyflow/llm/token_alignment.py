"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Both tokenizers cut the same bytes. Two tokens are linked where they overlap.
An inverted index holds, for each pair of ids, the documents with such links as
bitmaps: plane k has the documents whose number of links has bit k set. All
planes of a pair together are its documents, and the planes weighted by their
bit are its links. Words of 64 documents without any bit are left out.

The index has one row for each part of the corpus. Only counts of pairs are
added up over all parts; they come back to each part, and its bitmaps lead
them to the documents.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.lineage import cut
from keyflow.llm.packing import byte_encoding
from keyflow.llm.textbatch import text_slices

PART_BYTES = 16 << 20  # text in a row of the index
DOCUMENTS = "doc_id long, n_a int, n_b int, n_groups int, groups_sha256 string"
INDEX = (f"part long, documents array<struct<{DOCUMENTS}>>, groups array<string>, "
         "pairs array<long>, holding array<long>, links array<long>, words binary, places binary, bits binary")


class Pieces:
    """What a vocabulary's ids stand for, in bytes."""

    def __init__(self, pieces: list[bytes]):
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.sizes) - self.sizes
        width = len(str(len(pieces)))
        self.digits = np.array([str(i) for i in range(len(pieces))], f"S{width}").view(np.uint8).reshape(-1, width)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.sizes[ids]
        return self.bytes[np.arange(size.sum()) + np.repeat(self.starts[ids] - np.cumsum(size) + size, size)]


@lru_cache(maxsize=2)
def byte_level(path: str):
    """Encoder of texts after a space, and the pieces, of a rank file."""
    encoding = byte_encoding(path)
    pieces = Pieces([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)])
    return (lambda texts: [encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]), pieces


@lru_cache(maxsize=2)
def piece_level(path: str):
    """Encoder of texts, which puts a space before them, and the pieces, of a model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = Pieces([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                     else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())])
    return (lambda texts: model.encode(texts, num_threads=1)), pieces


def tokens(texts: list[str], encoder, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, list[bool]]:
    """All ids, how many each text has, and which texts the pieces give back."""
    found = encoder(texts)
    ids = np.fromiter(chain.from_iterable(found), np.int64) if isinstance(found[0], list) else np.concatenate(found).astype(np.int64)
    count = np.fromiter(map(len, found), np.int64, len(found))
    sizes = np.concatenate([[0], np.cumsum(pieces.sizes[ids])])[np.concatenate([[0], np.cumsum(count)])].tolist()
    joined = pieces.joined(ids).tobytes()
    return ids, count, [joined[a:b] == b" " + t.encode() for a, b, t in zip(sizes, sizes[1:], texts)]


def overlaps(a: np.ndarray, b: np.ndarray, pieces_a: Pieces, pieces_b: Pieces):
    """Every overlap of a token of ``a`` with one of ``b``, which cut the same bytes: the numbers of
    both, and whether both end there. Between two ends lies one token of each."""
    ends_a, ends_b = np.cumsum(pieces_a.sizes[a]), np.cumsum(pieces_b.sizes[b])
    ends = np.zeros(int(ends_a[-1]) + 1, np.uint8)
    ends[ends_a] = 1
    ends[ends_b] |= 2
    ends = ends[ends > 0]
    of_a, of_b = ends & 1, ends >> 1
    return np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b, ends == 3


def groups_of(a, b, of_a, of_b, together, pieces_a: Pieces, pieces_b: Pieces) -> np.ndarray:
    """The ids in decimal, group by group, those of ``a`` before those of ``b``: a row of bytes
    for each token, filled up with zeros, with the sign that follows it at the end."""
    group = np.cumsum(together) - together
    last_a, last_b = (np.flatnonzero(np.diff(x, append=-1)) for x in (of_a, of_b))
    group_a, group_b = group[last_a], group[last_b]
    rows = np.zeros((len(a) + len(b), max(pieces_a.digits.shape[1], pieces_b.digits.shape[1]) + 1), np.uint8)
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
    for place, ids, pieces, last, sign in ((place_a, a, pieces_a, last_a, "|"), (place_b, b, pieces_b, last_b, ";")):
        rows[place, :pieces.digits.shape[1]] = pieces.digits[ids]
        rows[place, -1] = np.where(together[last], ord(sign), ord(","))
    return rows


def merged(pair: np.ndarray, place: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmap words in order of pair and place, those of the same place joined."""
    order = np.lexsort((place, pair))
    pair, place, bits = pair[order], place[order], bits[order]
    new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    return pair[new], place[new], np.bitwise_or.reduceat(bits, new) if len(new) else bits


def planes(pair: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmap words of links: their pair, place (64 times the number of the word, plus the plane) and bits."""
    order = np.lexsort((doc, pair))
    pair, doc = pair[order], doc[order]
    new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    times, pair, doc = np.diff(new, append=len(pair)), pair[new], doc[new]
    parts = [np.flatnonzero(times >> k & 1) for k in range(int(times.max(initial=0)).bit_length())]
    at, plane = np.concatenate([*parts, new[:0]]), np.repeat(np.arange(len(parts)), [*map(len, parts)])
    return merged(pair[at], doc[at] // 64 * 64 + plane, np.uint64(1) << (doc[at] % 64).astype(np.uint64))


def counted(pair: np.ndarray, place: np.ndarray, bits: np.ndarray):
    """For each pair its words, documents and links."""
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    word = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(place // 64, prepend=-1) != 0))
    if not len(first):
        return pair, first, first, first
    holding = np.bitwise_count(np.bitwise_or.reduceat(bits, word)).astype(np.int64)
    links = np.bitwise_count(bits).astype(np.int64) << place % 64
    return (pair[first], np.diff(first, append=len(pair)), np.add.reduceat(holding, np.searchsorted(word, first)),
            np.add.reduceat(links, first))


def index_pairs(docs: DataFrame, ranks: str, model: str, keep_groups: bool = False) -> DataFrame:
    """The inverted index: a row for each part with its documents, pairs and bitmaps."""
    def run(batches):
        encode_a, pieces_a = byte_level(ranks)
        encode_b, pieces_b = piece_level(model)
        found, documents, groups, size, part = [], [], [], 0, TaskContext.get().partitionId() << 32

        def row():
            pair, place, bits = merged(*(np.concatenate(x) for x in zip(*found)))
            pairs, words, holding, links = counted(pair, place, bits)
            types = pa.struct([("doc_id", pa.int64()), *((n, pa.int32()) for n in ("n_a", "n_b", "n_groups")), ("groups_sha256", pa.string())])
            columns = {"part": [part], "documents": pa.array([documents], pa.list_(types)), "groups": pa.array([groups], pa.list_(pa.string()))}
            columns |= {n: pa.array([x], pa.list_(pa.int64())) for n, x in (("pairs", pairs), ("holding", holding), ("links", links))}
            columns |= {n: [x.tobytes()] for n, x in (("words", words.astype("<u4")), ("places", place.astype("<u4")), ("bits", bits))}
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))

        for rows, data, _ in text_slices(batches):
            if size and size + len(data) > PART_BYTES:
                yield row()
                found, documents, groups, size, part = [], [], [], 0, part + 1
            size += len(data)
            n, texts = len(documents), rows.column(1).fill_null("").to_pylist()
            documents += [(i, 0, 0, 0, "") for i in rows.column(0).to_pylist()]
            groups += [""] * len(texts) if keep_groups else []
            a, count_a, good_a = tokens(texts, encode_a, pieces_a)
            b, count_b, good_b = tokens(texts, encode_b, pieces_b)
            good = np.array([x and y and t != "" for x, y, t in zip(good_a, good_b, texts)])
            a, b = a[np.repeat(good, count_a)], b[np.repeat(good, count_b)]
            if not len(a):
                found.append(planes(a, a))
                continue
            at, count_a, count_b = np.flatnonzero(good), count_a[good], count_b[good]
            of_a, of_b, together = overlaps(a, b, pieces_a, pieces_b)
            doc = np.repeat(at, count_a)[of_a]
            found.append(planes(a[of_a] * len(pieces_b.sizes) + b[of_b], n + doc))
            shown = groups_of(a, b, of_a, of_b, together, pieces_a, pieces_b)
            n_groups = np.bincount(doc[together], minlength=len(texts))
            ends = np.cumsum(count_a + count_b).tolist()
            for i, first, last, n_a, n_b in zip(at.tolist(), [0, *ends], ends, count_a.tolist(), count_b.tolist()):
                text = shown[first:last].tobytes().translate(None, b"\0")[:-1]
                documents[n + i] = (documents[n + i][0], n_a, n_b, int(n_groups[i]), hashlib.sha256(text).hexdigest())
                if keep_groups:
                    groups[n + i] = text.decode()
        if documents:
            yield row()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX)


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair``, and in how many ``documents`` and ``links`` of the whole corpus it occurs."""
    held = index.select(F.inline(F.arrays_zip("pairs", "holding", "links")))
    return held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holding").alias("documents"), F.sum("links").alias("links"))


def scored_documents(index: DataFrame, counts: DataFrame, size_b: int) -> DataFrame:
    """Each document with its links, how many of them are the most common one of their first id, and the sum of their counts."""
    # an id has at most as many partners as the other vocabulary has ids
    partners = Window.partitionBy(F.floor(F.col("pair") / size_b))
    counts = counts.select("pair", "documents", (F.col("documents") == F.max("documents").over(partners)).alias("best"))
    back = (index.select("part", F.explode("pairs").alias("pair")).join(counts, "pair")
            .groupBy("part").agg(F.collect_list(F.struct("pair", "documents", "best")).alias("counts")))

    def run(batches):
        for rows in batches:
            for i in range(rows.num_rows):
                row = {name: rows.column(name)[i] for name in rows.schema.names}
                documents = row["documents"].values
                n_links, n_best, count_sum = np.zeros((3, len(documents)), np.int64)
                if row["counts"].is_valid:
                    pair, count, best = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in row["counts"].values.flatten())
                    order = np.argsort(pair)
                    words, places = (np.frombuffer(row[name].as_buffer(), "<u4").astype(np.int64) for name in ("words", "places"))
                    bits, of = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(-1, 8), np.repeat(order, words)
                    for first in range(0, len(of), 1 << 18):
                        at = np.flatnonzero(np.unpackbits(bits[first:first + (1 << 18)], bitorder="little"))
                        word = first + at // 64
                        doc, times = places[word] // 64 * 64 + at % 64, 1 << places[word] % 64
                        np.add.at(n_links, doc, times)
                        np.add.at(n_best, doc, times * best[of[word]])
                        np.add.at(count_sum, doc, times * count[of[word]])
                columns = dict(zip([f.name for f in documents.type], documents.flatten()))
                columns |= {"n_links": n_links, "n_best": n_best, "count_sum": count_sum}
                columns["groups"] = row["groups"].values if len(row["groups"].values) else pa.nulls(len(documents), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))

    together = index.select("part", "documents", "groups", "words", "places", "bits").join(back, "part", "left")
    return together.mapInArrow(run, f"{DOCUMENTS}, n_links long, n_best long, count_sum long, groups string")


def align(docs: DataFrame, ranks: str | None = None, model: str | None = None, keep_groups: bool = False) -> DataFrame:
    """How each text's tokens of a byte-level vocabulary (a) and a piece vocabulary (b) correspond.

    Both encode a space and the text. Where tokens of both end together, a
    group ends. Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (overlapping pairs), ``n_best`` (links whose pair of ids is in
    more documents than any other of its first id, ties included),
    ``count_sum`` (documents with the pair, summed over links) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``, with
    ``keep_groups`` also these ``groups``.

    Null and empty texts, and those that a vocabulary does not give back
    byte by byte, have no tokens: zeros and ''. Repeated rows count each.
    Very long texts are encoded whole.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks, model = ranks or os.path.join(folder, "byte_bpe_50k.tiktoken"), model or os.path.join(folder, "piece_bpe_32k.model")
    index = cut(index_pairs(docs, ranks, model, keep_groups))
    size_b = len(piece_level(model)[1].sizes)
    found = scored_documents(index, cut(pair_counts(index)), size_b)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return found.select(*(F.col(c).cast("long").alias(c) if c.startswith("n_") else c for c in columns), *["groups"] * keep_groups)
