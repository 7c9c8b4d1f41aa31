"""Ranks all documents for each of many items by scanning the texts for the items' terms.

No index of the documents is built. The terms of the items form an automaton
(Aho-Corasick) that finds all of them in one pass over a text. Each term is
guarded by separators on both sides, so it is only found as a whole. What the
automaton reports leads to the items that hold the term.

Terms are runs of digits, letters and all characters beyond ASCII; only A-Z
are lower-cased. Scores are whole numbers, so they add up alike in any order.
"""

from __future__ import annotations

import math
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.lineage import cut
from keyflow.llm.textbatch import PLAIN, map_slices

ITEM_BYTES = 4 << 20  # text of the items whose terms are looked for together
CELLS = 4 << 20  # shares of scores added up at once


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order, their UTF-8 bytes as characters."""
    return (text or "").encode().translate(PLAIN.tobytes()).decode("latin-1").split(" ")


def automaton_of(terms: list[str]) -> ahocorasick.Automaton:
    """Reports the number of each term that stands between two separators."""
    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        found.add_word(f" {term} ", i)
    found.make_automaton()
    return found


def count_terms(automaton: ahocorasick.Automaton, data: np.ndarray, offsets: np.ndarray):
    """Text, term and count of each of the automaton's terms in each text, and how many terms of any kind each text has."""
    gaps = offsets + np.arange(len(offsets))  # a separator before, between and behind the texts
    line = np.full(gaps[-1] + 1, 32, np.uint8)
    inside = np.ones(len(line), bool)
    inside[gaps] = False
    line[inside] = PLAIN[data]
    begun = np.concatenate([[0], np.cumsum((line[1:] != 32) & (line[:-1] == 32))])
    hits = np.fromiter(chain.from_iterable(automaton.iter(line.tobytes().decode("latin-1"))) if len(automaton) else (), np.int64)
    text = np.searchsorted(gaps, hits[::2]) - 1
    pairs, counts = np.unique(text << 32 | hits[1::2], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, np.diff(begun[gaps])


def scan(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, ``n`` (terms of any kind) and the numbers and counts of the given terms in each text."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    built: list[ahocorasick.Automaton] = []  # one for each task

    def run(rows, data, offsets):
        if not built:
            built.append(automaton_of(shared.value))
        text, term, count, n = count_terms(built[0], data, offsets)
        bounds = pa.array(np.searchsorted(text, np.arange(len(n) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (term, count)]
        return {"doc_id": rows.column(0), "n": n, "terms": lists[0], "counts": lists[1]}

    return map_slices(docs, run, "doc_id long, n long, terms array<int>, counts array<int>")


def first_of_each(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each item, by item; of equal scores the smaller ids."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return item[place < k], score[place < k], doc[place < k]


def best_documents(scanned: DataFrame, weights: np.ndarray, holders: list[list[int]], n_items: int,
                   n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``item``, ``score`` and ``doc_id`` of the ``k`` best documents for each item, of each task."""
    shared = scanned.sparkSession.sparkContext.broadcast(
        (weights, np.cumsum([0, *map(len, holders)]), np.fromiter(chain.from_iterable(holders), np.int64)))

    def run(batches):
        weight, bounds, items = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(n_items, np.int64)  # the score that a document needs to be among an item's best
        for rows in batches:
            ids, n = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            term, count = (rows.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            doc = np.repeat(np.arange(len(ids)), rows.column(2).value_lengths().to_numpy())
            norm = 10 + 90 * n * n_docs // n_terms
            share = weight[term] * (10**9 * count // (1000 * count + 8 * norm[doc]))
            holding = np.diff(bounds)[term]
            part = np.cumsum(n_items + np.bincount(doc, holding, len(ids)).astype(np.int64)) // CELLS
            for p in np.unique(part):
                first, last = np.searchsorted(part, [p, p + 1])
                here = slice(*np.searchsorted(doc, [first, last]))
                each = np.repeat(np.arange(here.start, here.stop), holding[here])
                nth = np.arange(len(each)) - np.repeat(np.cumsum(holding[here]) - holding[here], holding[here])
                scores = np.zeros((n_items, last - first), np.int64)
                np.add.at(scores.reshape(-1), items[bounds[term[each]] + nth] * (last - first) + doc[each] - first, share[each])
                item, place = np.nonzero(scores >= least[:, None])
                new = item, scores[item, place], ids[first + place]
                best = first_of_each(*(np.concatenate(x) for x in zip(best, new)), k)
                item, score, _ = best
                full = np.flatnonzero(np.bincount(item, minlength=n_items) == k)
                least[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "score", "doc_id"])

    return scanned.where("doc_id is not null").mapInArrow(run, "item long, score long, doc_id long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents that match each item best.

    A term weighs more the fewer documents hold it; its share in a score grows
    with its count in the document and falls with the document's length. Equal
    scores are ranked by ascending ``doc_id``; documents without any of an
    item's terms are not ranked. Null and empty texts have no terms. Rows that
    share an ``item_id`` are one item. Repeated documents are ranked each for
    itself; one without an id counts in the statistics only. Very long texts
    are scanned whole.

    Items are handled in blocks of about ``ITEM_BYTES`` of text, so what the
    workers are sent has a fixed size; each block takes one pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    ranked = []
    for block in range(blocks):
        held: dict[object, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held.setdefault(row.item_id, set()).update(terms_of(row.text))
        terms = sorted(set().union(*held.values()) - {""})
        holders: dict[str, list[int]] = {term: [] for term in terms}
        for i, own in enumerate(held.values()):
            for term in own - {""}:
                holders[term].append(i)
        scanned = cut(scan(docs, terms))
        n_docs, n_terms = scanned.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(terms), np.int64)
        for term, n in scanned.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        found = best_documents(scanned, weights, list(holders.values()), len(held), n_docs, max(1, n_terms), k)
        names = spark.createDataFrame(list(enumerate(held)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                      .join(names, "item").select("item_id", "rank", "doc_id", "score"))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionByName(more)
    return result
