"""Near-duplicate documents by ProbMinHash over word shingles.

A sketch keeps, for each of its registers, the shingle that arrives there
first. Every different shingle of a text arrives at the same rate, however
often it is repeated, so two texts agree in a register with the Jaccard
similarity of their sets. Texts that agree in a band of registers are compared
exactly, by the same measure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.lineage import cut
from keyflow.llm.textbatch import SpanHash, map_slices, mix, text_of_each, word_spans

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4  # texts of similarity 0.8 share a band with probability 0.9998
# A longer sketch tells texts apart that share a band above but are less alike: texts of similarity 0.8
# share one of its 160 bands with probability 0.99, those of 0.6 with 0.04 and those of 0.5 with 0.002.
LONG_TURNS, LONG_ROWS = 10, 16
ODD_WORDS = 16  # 64-bit words of a text's odd sketch
WIDTH, WIDER = 32, 16  # texts of a band compared with each other at first, and how many times more in each next round
_GOLDEN = 0x9E3779B97F4A7C15


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different shingle of each text, in that order.

    A text of fewer words is one shingle; a text without words has none.
    """
    starts, ends, bounds = word_spans(data, offsets)
    spans = SpanHash(SpanHash(data)(starts, ends))
    owner, size = text_of_each(bounds), np.diff(bounds)
    first = np.arange(len(starts))
    whole = first + words <= bounds[1:][owner]
    whole[bounds[:-1][size > 0]] = True
    first = first[whole]
    hashes = spans(first, np.minimum(first + words, bounds[1:][owner[first]]))
    order = np.lexsort((hashes, owner[first]))
    hashes, text = hashes[order], owner[first][order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])) if len(text) else order
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


def sketch(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """The first shingle to arrive in each register of each text (0 for texts without any)."""
    times = np.full(n_texts * registers, np.inf)
    first = np.zeros(n_texts * registers, np.uint64)
    clock, turn = np.zeros(len(text)), 1
    while len(text):
        draw = mix(hashes + np.uint64(turn * _GOLDEN % 2**64))
        clock = clock - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / weights
        register = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, register, clock)
        won = times[register] == clock
        first[register[won]] = hashes[won]
        # a shingle later than every register of its text can't arrive first any more
        live = clock < times.reshape(n_texts, registers).max(1)[text]
        text, hashes, weights, clock = text[live], hashes[live], weights[live], clock[live]
        turn += 1
    return first.reshape(n_texts, registers)


def odd_sketch(text: np.ndarray, hashes: np.ndarray, n_texts: int, words: int = ODD_WORDS) -> np.ndarray:
    """For each text, one bit for each part of the hash space: whether an odd number of its shingles fall there.

    Where the bits of two texts differ, a shingle stands in only one of them. So
    two sets have at least as many shingles apart as their sketches have bits.
    """
    place = hashes % np.uint64(64 * words)
    odd = np.zeros(n_texts * words, np.uint64)
    np.bitwise_xor.at(odd, text * words + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return odd


def may_be_similar(similarity: float) -> Column:
    """Whether the sets of ``x_size``, ``x_odd`` and ``size``, ``odd`` can have this similarity; false only if they can't."""
    apart = sum(F.bit_count(F.col("x_odd")[i].bitwiseXOR(F.col("odd")[i])) for i in range(ODD_WORDS))
    both = F.col("x_size") + F.col("size")
    most = (both - apart) / 2  # shingles in common
    return most >= similarity * (both - most)


def sketches(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, words: int = WORDS, turns: int = 1) -> DataFrame:
    """``doc_id``, ``node`` (a hash of the text) and the hash of each band of ``turns`` sketches, null for texts without words.

    With them come ``size``, the number of different shingles, and ``odd``, their odd sketch.
    """
    def run(batch, data, offsets):
        text, hashes, _ = shingles(data, offsets, words)
        n, found = batch.num_rows, []
        for turn in range(turns):
            own = mix(hashes + np.uint64(turn)) if turn else hashes
            keys = SpanHash(sketch(text, own, np.ones(len(text)), n, bands * rows).ravel())
            at, number = np.arange(0, n * bands * rows, rows), turn * bands + np.arange(n * bands) % bands
            found.append(mix(keys(at, at + rows) + number.astype(np.uint64) * np.uint64(_GOLDEN)).view(np.int64).reshape(n, bands))
        found = np.concatenate(found, axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, bands * turns), pa.int32()), pa.array(found.ravel()))
        size = np.bincount(text, minlength=n)
        empty = size == 0
        odd = pa.ListArray.from_arrays(pa.array(np.arange(0, n * ODD_WORDS + 1, ODD_WORDS), pa.int32()),
                                       pa.array(odd_sketch(text, hashes, n).view(np.int64)))
        return {"doc_id": batch.column(0), "node": batch.column(2), "size": size, "odd": odd,
                "bands": pa.array([None if e else x for e, x in zip(empty, lists)], lists.type) if empty.any() else lists}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text", F.xxhash64("text").alias("node")), run,
                      f"doc_id {id_type}, node long, size long, odd array<long>, bands array<long>")


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of texts to compare first: each text with the first, the last and the central one of its bands.

    The central text is the one with most company over all of its bands, as an
    original has among copies that were changed in different places. First and
    last go by four orders, so a text meets many others of a large group. That
    takes a few pairs for each text, not all pairs of a band.
    """
    salt = F.xxhash64(F.col("band").bitwiseAND(3))
    members = nodes.select("node", F.explode("bands").alias("band"))
    place = F.col("node").bitwiseXOR(salt)
    # tables of their own, so that joins with them split very common bands
    ends = cut(members.groupBy("band").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n"))
               .where("low < high")
               .select("band", F.col("low").bitwiseXOR(salt).alias("low"), F.col("high").bitwiseXOR(salt).alias("high"), "n"))
    shared = cut(members.join(ends, "band"))
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    central = cut(shared.select("node", "band").join(company, "node")
                  .groupBy("band").agg(F.max(F.struct("company", "node")).alias("most"))
                  .select("band", F.col("most.node").alias("central")))
    return (shared.join(central, "band")
            .select("node", F.explode(F.array("low", "high", "central")).alias("other")).where("node != other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def verified(pairs: DataFrame, docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """The pairs whose sets of shingles have at least this Jaccard similarity."""
    # a table, so that its size is known: a small one filters the texts before they cross the network
    wanted = cut(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())

    def run(batch, data, offsets):
        text, hashes, _ = shingles(data, offsets, words)
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        # half of the hash is enough to tell the shingles of two texts apart
        return {"node": batch.column(1), "shingles": pa.ListArray.from_arrays(bounds, hashes.astype(np.uint32).view(np.int32))}

    # one copy of each text: of equal rows, only the first by id is read
    texts = docs.select("text", F.xxhash64("text").alias("node")).join(wanted, "node", "left_semi").dropDuplicates(["node"])
    sets = map_slices(texts.select("text", "node"), run, "node long, shingles array<int>")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node connected with it, for every node of ``edges`` (a, b).

    Alternates large and small stars: neighbours are linked to the least node
    around them until every component is one star. Only minima are gathered,
    so a node may have any number of neighbours.
    """
    edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut(small.where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def joined(nodes: DataFrame, roots: DataFrame, compared: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``roots`` after all texts of different components that share a band were compared.

    Each round deals the texts of a band into groups and compares within these.
    Groups grow until one holds the whole band; what was joined in earlier
    rounds is not compared any more. At least one text of a pair lies outside
    the band's largest component, so that one is never compared with itself.
    Only pairs whose odd sketches allow the similarity have their sets read.
    """
    width = WIDTH
    while True:
        placed = (nodes.join(roots, "node", "left")
                  .select("node", F.coalesce("root", "node").alias("root"), F.explode("bands").alias("band")))
        bands = cut(placed.groupBy("band", "root").agg(F.count("*").alias("n"))
                    .groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("roots"))
                    .where("roots > 1").select("band", "n", F.col("largest.root").alias("largest")))
        most = bands.agg(F.max("n")).first()[0]
        if most is None:
            return roots
        group = F.pmod(F.xxhash64("node", F.lit(width)), F.ceil(F.col("n") / width))
        members = cut(placed.join(bands, "band")
                      .select("band", group.alias("group"), "node", "root", (F.col("root") != F.col("largest")).alias("outside"))
                      .join(nodes.select("node", "size", "odd"), "node"))
        left = members.where("outside").select("band", "group", *(F.col(old).alias(new) for old, new in (
            ("node", "x"), ("root", "x_root"), ("size", "x_size"), ("odd", "x_odd"))))
        pairs = (left.join(members, ["band", "group"]).where("x_root != root and (x < node or not outside)")
                 .where(may_be_similar(similarity))
                 .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct())
        pairs = cut(pairs.join(compared, ["a", "b"], "left_anti"))
        if not pairs.isEmpty():
            links = cut(verified(pairs, docs, similarity))
            if not links.isEmpty():
                roots = components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        if width >= most:
            return roots
        compared = compared.unionByName(pairs)
        width *= WIDER


def apart(nodes: DataFrame, roots: DataFrame, docs: DataFrame) -> DataFrame:
    """Longer sketches of the texts that share a band with a text of another component."""
    placed = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.explode("bands").alias("band"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    wanted = cut(placed.join(mixed, "band", "left_semi").select("node").distinct())
    texts = docs.withColumn("node", F.xxhash64("text")).join(wanted, "node", "left_semi").dropDuplicates(["node"]).drop("node")
    return cut(sketches(texts, rows=LONG_ROWS, turns=LONG_TURNS))


def classes(docs: DataFrame, similarity: float = SIMILARITY, exhaustive: bool = False) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text) and ``root`` of every document; copies share a root.

    A text without words has no root. Texts that share a band and are still
    apart after the first comparisons are compared if their longer sketches
    meet too, or all of them if ``exhaustive``: that finds the last few links
    too, but the time grows with the square of a large family of less similar texts.
    """
    docs = docs.select("doc_id", "text")
    rows = cut(sketches(docs))
    nodes = rows.where("bands is not null").dropDuplicates(["node"])
    pairs = cut(candidates(nodes))
    roots = cut(components(verified(pairs, docs, similarity)))
    roots = joined(nodes if exhaustive else apart(nodes, roots, docs), roots, pairs, docs, similarity)
    return (rows.join(roots, "node", "left")
            .select("doc_id", "node", F.when(F.col("bands").isNotNull(), F.coalesce("root", "node")).alias("root")))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, exhaustive: bool = False) -> DataFrame:
    """``doc_id``, ``class_id`` and ``class_size`` of every document; near and exact copies share a class.

    The class is named by its least ``doc_id`` (null only if all are). Links run
    over texts of at least this similarity. Texts of fewer than five words are
    compared whole; a null text or one without words has a class of its own,
    and its ``class_id`` is its ``doc_id``. Repeated rows repeat in the result.
    """
    found = cut(classes(docs, similarity, exhaustive))
    names = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("name"), F.count("*").alias("size"))
    return (found.join(names, "root", "left")
            .select("doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("class_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("class_size")))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the one of least ``doc_id``, then of least text hash."""
    found = cut(classes(docs, similarity))
    first = (found.groupBy(F.coalesce("root", F.xxhash64("doc_id", "node")))
             .agg(F.min(F.struct("doc_id", "node")).alias("first")).select("first.*")
             .select(F.xxhash64("doc_id", "node").alias("row_hash")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("row_hash"))
    return rows.join(first, "row_hash", "left_semi").dropDuplicates(["row_hash"]).select("row.*")
