"""Find every place of a corpus whose next ``width`` bytes or words stand elsewhere too.

Equal windows have the same least gram (short part) at the same distance, so a
window is filed under its least gram, its anchor. Only documents that share an
anchor are looked at again, and only windows of one anchor are compared. Windows
that follow each other under one anchor travel together, as a run; runs with the
same text are compared once, however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.lineage import cut
from keyflow.llm.textbatch import SpanHash, bytes_of, covered, map_slices, text_of_each, word_spans

BLOCK_BYTES = 256 << 10  # run texts that are indexed together
HOT_RUNS = 1000  # an anchor with more different runs is compared by window hashes, spread over tasks


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` bytes or words, anchored at grams of ``gram``."""

    width: int
    gram: int
    words: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each unit, the texts' bounds among them, and a value for each."""
        if self.words:
            starts, ends, bounds = word_spans(data, offsets)
            return starts, ends, bounds, SpanHash(data)(starts, ends)
        at = np.arange(len(data) + 1)
        return at[:-1], at[1:], offsets, data

    def runs(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first window, number of windows and anchor of each run."""
        grams = SpanHash(values).windows(self.gram)
        size = self.width - self.gram + 1
        n = len(values) - self.width + 1
        if n <= 0:
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
        # least gram of each window, the first of equal ones: minima up to and from fixed borders
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        table = np.append(ranked, np.full(-len(grams) % size, 2**64 - 1, np.uint64)).reshape(-1, size)
        upto = np.minimum.accumulate(table, 1).ravel()
        since = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
        least = (np.minimum(since[:n], upto[size - 1:size - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        owner = text_of_each(bounds)
        inside = np.flatnonzero(owner[:n] == owner[self.width - 1:])
        if not len(inside):
            return (inside,) * 3 + (np.empty(0, np.uint64),)
        least = least[inside]
        first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[inside[1:]] != owner[inside[:-1]])]))
        return owner[inside[first]], inside[first], np.diff(np.append(first, len(inside))), grams[least[first]]


def runs_of(texts: DataFrame, windows: Windows, anchors_only: bool = False) -> DataFrame:
    """Runs of ``texts`` (``node``, ``text``): ``node``, ``anchor`` and, unless left out, ``content`` (hash), ``start``, ``n``."""
    def run(rows, data, offsets):
        _, _, bounds, values = windows.units(data, offsets)
        text, start, n, anchor = windows.runs(values, bounds)
        found = {"node": rows.column("node").take(pa.array(text)), "anchor": anchor.view(np.int64)}
        if anchors_only:
            return found
        content = SpanHash(values)(start, start + n + windows.width - 1)
        return {**found, "content": content.view(np.int64), "start": start - bounds[text], "n": n.astype(np.int32)}

    return map_slices(texts.select("node", "text"), run,
                      "node long, anchor long" + ", content long, start long, n int" * (not anchors_only))


def sharing(docs: DataFrame, windows: Windows) -> DataFrame:
    """The documents that have an anchor in common with another place, equal rows as one with their number."""
    anchors = runs_of(docs, windows, anchors_only=True)
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    return (docs.join(anchors.join(again, "anchor", "left_semi").select("node").distinct(), "node", "left_semi")
            .groupBy("node").agg(F.first("place").alias("place"), F.first("text").alias("text"), F.count("*").alias("rows")))


def ranges(marks: np.ndarray) -> np.ndarray:
    """A mask as first and end of each run of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))


def mark_by_index(pieces: DataFrame, index: Callable) -> DataFrame:
    """Compare the runs of an anchor in one index, together with those of other anchors.

    ``index(data, offsets)`` gets the texts in order of their places and
    returns, for each, a mask of its windows.
    """
    size = pieces.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = size // BLOCK_BYTES + 1

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("node", "ascending"), ("start", "ascending")])
        found = index(*bytes_of(pa.concat_arrays(rows["text"].cast(pa.large_binary()).chunks)))
        return pa.table({"anchor": rows["anchor"], "content": rows["content"],
                         "marked": pa.array([ranges(x) for x in found], pa.list_(pa.int64()))})

    return (pieces.groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(run, "anchor long, content long, marked array<long>")
            .where(F.size("marked") > 0))


def mark_by_hash(pieces: DataFrame, windows: Windows, earlier: bool) -> DataFrame:
    """The same by one row for each window, spread by its hash: for anchors with very many runs."""
    def run(rows, data, offsets):
        _, _, bounds, values = windows.units(data, offsets)
        n = np.diff(bounds) - windows.width + 1
        text = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(text)) - (np.cumsum(n) - n)[text]
        hashes = SpanHash(values).windows(windows.width)[bounds[text] + at]
        columns = {name: rows.column(name).take(pa.array(text)) for name in ("anchor", "content", "place", "node", "start")}
        return {**columns, "offset": at, "window": hashes.view(np.int64)}

    rows = map_slices(pieces, run, "anchor long, content long, place long, node long, start long, offset long, window long")
    order = F.struct("place", "node", (F.col("start") + F.col("offset")).alias("at"))
    known = rows.groupBy("window").agg(F.count("*").alias("n"), F.min(order).alias("least")).where("n > 1")
    marked = rows.join(known, "window").where(order > F.col("least") if earlier else F.lit(True))
    return (marked.groupBy("anchor", "content")
            .agg(F.flatten(F.collect_list(F.array("offset", F.col("offset") + 1))).alias("marked")))


def repeated_spans(texts: DataFrame, windows: Windows, index: Callable, earlier: bool) -> DataFrame:
    """``node`` and ``spans``, the units (start, end) that repeated windows cover, of documents that have any.

    ``texts`` has ``node``, ``place`` (a number that orders documents), ``text``
    and ``rows``, how many equal rows stand for it. With ``earlier`` a window
    counts if its text also starts at an earlier place, else if it also starts
    at any other. Equal rows are one document for ``earlier``, and copies of
    each other otherwise.
    """
    rows = F.lit(1) if earlier else F.col("rows")
    runs = runs_of(texts, windows).join(texts.select("node", "place", rows.alias("rows")), "node")
    again = runs_of(texts, windows, anchors_only=True).join(texts.select("node", rows.alias("rows")), "node")
    again = again.groupBy("anchor").agg(F.sum("rows").alias("n")).where("n > 1").select("anchor")
    runs = cut(runs.join(again, "anchor", "left_semi"))
    # every content once, at its first place, with the number of its places
    contents = cut(runs.groupBy("anchor", "content")
                   .agg(F.min(F.struct("place", "node", "start", "n")).alias("first"), F.sum("rows").alias("copies")))
    several = contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    wanted = (contents.join(several, "anchor")
              .select("first.*", F.struct("first.start", "first.n", "anchor", "content", (F.col("contents") > HOT_RUNS).alias("hot")).alias("run"))
              .groupBy("node").agg(F.collect_list("run").alias("runs")))

    def slices(rows, data, offsets):
        first, last, bounds, _ = windows.units(data, offsets)
        text = rows.column("runs").value_parent_indices()
        run = dict(zip(("start", "n", "anchor", "content", "hot"), rows.column("runs").flatten().flatten()))
        at = np.asarray(run["start"]) + bounds[np.asarray(text)]
        ends = last[at + np.asarray(run.pop("n")) + windows.width - 2]
        raw = data.tobytes()
        return {**run, "place": rows.column("place").take(text), "node": rows.column("node").take(text),
                "text": pa.array([raw[a:b] for a, b in zip(first[at].tolist(), ends.tolist())], pa.binary())}

    pieces = cut(map_slices(texts.join(wanted, "node"), slices,
                            "anchor long, content long, hot boolean, place long, node long, start long, text binary"))
    marks = (mark_by_index(pieces.where("not hot"), index)
             .unionByName(mark_by_hash(pieces.where("hot"), windows, earlier)))
    # a run with copies (before it) is covered wholly, others where they are marked
    copied = F.col("copies") > 1
    if earlier:
        copied = copied & (F.struct("place", "node", "start") > F.struct("first.place", "first.node", "first.start"))
    whole = F.array(F.lit(0).cast("long"), F.col("n").cast("long"))
    found = (runs.join(contents.join(marks, ["anchor", "content"], "left"), ["anchor", "content"])
             .select("node", "start", F.when(copied, whole).otherwise(F.col("marked")).alias("marked"))
             .where("marked is not null"))
    return (found.select("node", F.transform("marked", lambda x, i: x + F.col("start") + F.when(i % 2 == 1, windows.width - 1).otherwise(0)).alias("spans"))
            .groupBy("node").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def repeats(docs: DataFrame, windows: Windows, index: Callable, earlier: bool) -> DataFrame:
    """``node``, ``text`` and ``spans`` to remove of every document (``doc_id``, ``text``) with repeated windows.

    ``node`` is a hash of both columns; ids are whole numbers, null comes first.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"node": F.xxhash64("doc_id", "text"), "place": place})
    texts = cut(sharing(docs, windows))
    return texts.join(repeated_spans(texts, windows, index, earlier), "node").select("node", "text", "spans")


def remove(docs: DataFrame, found: DataFrame, describe: Callable, schema: str) -> DataFrame:
    """Describe what is left of every document, ``describe(rows, data, offsets, spans)``.

    ``found`` comes from ``repeats``. Only documents with repeats cross
    the network with their text.
    """
    node = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    names = [column.split()[0] for column in schema.split(", ")]
    plain = map_slices(docs.select("doc_id", "text", node.alias("node")),
                       lambda rows, data, offsets: {"doc_id": rows.column("doc_id"), "node": rows.column("node"),
                                                    **describe(data, offsets, None)},
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, node long, {schema}")
    changed = map_slices(found, lambda rows, data, offsets: {"node": rows.column("node"), **describe(data, offsets, rows.column("spans"))},
                         f"node long, {schema}").select("node", F.struct(*names).alias("changed"))
    return (plain.join(changed, "node", "left")
            .select("doc_id", *(F.when(F.col("changed").isNull(), F.col(n)).otherwise(F.col("changed")[n]).alias(n) for n in names)))


def span_mask(spans: pa.Array | None, bounds: np.ndarray) -> np.ndarray:
    """A mask of the units that lie in the spans of their text."""
    if spans is None:
        return np.zeros(bounds[-1], bool)
    text = np.asarray(spans.value_parent_indices())
    flat = np.asarray(spans.flatten()) + bounds[text]
    return covered(flat[::2], flat[1::2], int(bounds[-1]))
