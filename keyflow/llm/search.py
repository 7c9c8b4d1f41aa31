"""Exact top-k search by BM25: an inverted index for each shard of the documents, searched with block-max pruning.

Statistics of words are global, so scores of different shards compare. Within a
shard, texts stand in blocks, and for each common word the greatest share it
adds to any text of a block is known. A block is summed for a query only if
these bounds reach the score that enough texts are known to have, in this shard
or an earlier one. Sums are rough at first; texts that lead over all shards
then get exact scores.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.lineage import cut, save, shared_folder
from keyflow.llm.textbatch import SpanHash, map_slices, text_of_each, text_slices, word_spans

K1, B = 1.2, 0.75
SHARD_BYTES = 16 << 20  # text indexed by one task
BLOCK_WORDS = 1 << 18  # different words of the queries that one task answers together
TASK_BLOCKS = 8  # blocks of queries that meet a shard in one task
SHARES = 16  # tasks that go through the shards for the same queries
BLOCK = 128  # texts of a shard that share their bounds
COMMON = 0.05  # words in at least this share of a shard's texts are summed as matrices
MATRIX = 1 << 14  # of these words at most; lists serve the others
EXACT = 1 - 2 ** -8  # sums of so many words in single precision differ from exact ones by less than this factor
CELLS = 1 << 20  # scores of queries and texts that are in memory at once

SHARD_COLUMNS, BLOCK_COLUMNS = ["ids", "copies", "sizes", "words", "df", "places", "counts", "by_text"], ["queries", "lengths", "of", "terms", "idf"]
TYPES = dict.fromkeys(SHARD_COLUMNS + BLOCK_COLUMNS, "<i8") | dict.fromkeys(["copies", "df", "places", "counts", "by_text"], "<u4") | {"idf": "<f8"}

Likely = tuple[np.ndarray, np.ndarray, np.ndarray]  # number of the query, text, rough score


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different word of each text, and the texts' numbers of words."""
    starts, ends, bounds = word_spans(data, offsets)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    words, owner = SpanHash(lower)(starts, ends), text_of_each(bounds)
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])) if len(words) else order
    return owner[new], words[new].view(np.int64), np.diff(np.append(new, len(words))), np.diff(bounds)


def index_shard(texts: pa.Table) -> pa.Table:
    """One row with a shard's different texts, their documents and, for each word, the texts that have it and how often.

    Texts are sorted by their most common word and their length, so that those
    of a block are alike and its bounds are tight. ``by_text`` lists the same
    places text by text, and ``ids`` the documents of each text in order.
    """
    texts = texts.sort_by("doc_id")
    parts, sizes, whole, n = [], [], [], 0
    for _, data, offsets in text_slices(iter(texts.select(["text"]).to_batches())):
        text, term, count, size = terms_of(data, offsets)
        parts.append(((text + n).astype(np.int32), term, count.astype("<u4")))
        sizes.append(size)
        whole.append(SpanHash(data)(offsets[:-1], offsets[1:]))
        n += len(size)
    ids, texts, data = texts["doc_id"].to_numpy(), None, None  # the text is not needed any more
    _, first, copy_of = np.unique(np.concatenate(whole), return_index=True, return_inverse=True)
    sizes = np.concatenate(sizes)[first]
    # postings are the bulk of a shard, so each array of them goes as soon as it is used
    for i, (text, term, count) in enumerate(parts):
        kept = first[copy_of[text]] == text
        parts[i] = copy_of[text[kept]].astype(np.int32), term[kept], count[kept]
    term = np.concatenate([part[1] for part in parts])
    text, count = (np.concatenate([part[i] for part in parts]) for i in (0, 2))
    del parts
    words, df = np.unique(term, return_counts=True)
    of = np.searchsorted(words, term).astype(np.int32)
    del term
    common = np.zeros(len(first), np.int64)
    np.maximum.at(common, text, df[of] * len(words) + of)
    order = np.lexsort((sizes, common))
    place = np.empty(len(first), np.int32)
    place[order] = np.arange(len(first))
    text, copy_of = place[text], place[copy_of]
    by_word = np.lexsort((text, of)).astype(np.int32)
    del of
    text, count = text[by_word], count[by_word]
    del by_word
    columns = {"ids": ids[np.argsort(copy_of, kind="stable")], "copies": np.bincount(copy_of).astype("<u4"),
               "sizes": sizes[order], "words": words, "df": df.astype("<u4"), "places": text.astype("<u4"), "counts": count,
               "by_text": np.argsort(text, kind="stable").astype("<u4")}
    return pa.table({name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()})


def block_of_queries(asked: pa.Table) -> pa.Table:
    """One row with queries, how many words each has, which these are, and the different words with their inverse document frequencies."""
    asked = asked.sort_by([("query_id", "ascending"), ("term", "ascending")])
    queries, n = np.unique(asked["query_id"].to_numpy(), return_counts=True)
    terms, first, of = np.unique(asked["term"].to_numpy(), return_index=True, return_inverse=True)
    columns = {"queries": queries, "lengths": n, "of": of, "terms": terms, "idf": asked["idf"].to_numpy()[first]}
    return pa.table({name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()})


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several spans, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """A shard's index, ready to answer queries."""

    def __init__(self, row: dict[str, np.ndarray], mean_words: float):
        self.ids, self.words = row["ids"], row["words"]
        self.copies, self.df, self.places = row["copies"].astype(np.int64), row["df"].astype(np.int64), row["places"].astype(np.int64)
        self.documents = np.cumsum(self.copies) - self.copies
        self.starts = np.cumsum(self.df) - self.df
        norm = K1 * (1 - B + B * row["sizes"] / mean_words)
        self.shares = row["counts"] * (K1 + 1) / (row["counts"] + norm[self.places])
        word = np.repeat(np.arange(len(self.df), dtype=np.int32), self.df)
        self.text_words, self.text_shares = word[row["by_text"]], self.shares[row["by_text"]]
        self.lengths = np.bincount(self.places, minlength=len(self.copies))
        self.texts = np.cumsum(self.lengths) - self.lengths
        self.weights = np.zeros(len(self.df))  # of the present query's words
        common = np.flatnonzero(self.df >= COMMON * len(self.copies))
        common = common[np.argsort(-self.df[common], kind="stable")[:MATRIX]]
        self.column = np.full(len(self.df), -1)
        self.column[common] = np.arange(len(common))
        self.blocks = -(-len(self.copies) // BLOCK)
        self.common = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        at = spans(self.starts[common], self.df[common])
        self.common[np.repeat(np.arange(len(common)), self.df[common]), self.places[at]] = self.shares[at]
        self.bounds = self.common.reshape(len(common), self.blocks, BLOCK).max(axis=2)

    def sums(self, words: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """What some words add to each text."""
        sizes = self.df[words]
        at = spans(self.starts[words], sizes)
        return np.bincount(self.places[at], np.repeat(idf, sizes) * self.shares[at], self.blocks * BLOCK)

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """Whole scores. Words are added in the order of their hashes, so equal texts have equal scores in every shard."""
        at = spans(self.texts[texts], self.lengths[texts])
        return np.bincount(np.repeat(np.arange(len(texts)), self.lengths[texts]),
                           self.weights[self.text_words[at]] * self.text_shares[at], len(texts))

    def likely(self, words: np.ndarray, idf: np.ndarray, lengths: np.ndarray, least: np.ndarray, k: int) -> Likely:
        """Texts that can be among the best ``k`` of several queries and reach what each has already (``least``, or 0).

        Rare words are summed from their lists. The common ones are added as a
        product of matrices, for the blocks and queries whose bounds allow it.
        """
        ends, column = np.cumsum(lengths), self.column[words]
        known = np.empty((len(lengths), self.blocks * BLOCK), np.float32)
        asked = np.zeros((len(lengths), len(self.common)), np.float32)
        for i, (a, b) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
            rare = column[a:b] < 0
            known[i] = self.sums(words[a:b][rare], idf[a:b][rare])
        of = np.repeat(np.arange(len(lengths)), lengths)
        asked[of[column >= 0], column[column >= 0]] = idf[column >= 0]
        new, least = np.flatnonzero(least == 0), least.astype(np.float32)
        few = len(self.copies) <= k
        if not few:
            least[new] = np.partition(known[new], -k - 1, axis=1)[:, -k - 1]
        reach = known.reshape(len(lengths), self.blocks, BLOCK).max(axis=2) + asked @ self.bounds >= least[:, None] * EXACT
        for block in range(self.blocks):
            queries, texts = np.flatnonzero(reach[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            if len(queries):
                known[queries, texts] += asked[queries] @ self.common[:, texts]
        if not few:
            least[new] = np.partition(known[new], -k - 1, axis=1)[:, -k - 1]
        query, text = np.nonzero((known >= least[:, None] * EXACT) & (known > 0))
        return query, text, known[query, text]

    def best(self, query: int, words: np.ndarray, idf: np.ndarray, k: int,
             texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` documents but the query's own, and their scores; of equal scores the first ids.

        ``texts`` are those that can be among the best, if they are known.
        """
        if texts is None:
            texts = self.likely(words, idf, np.array([len(words)]), np.zeros(1), k)[1]
        self.weights[words] = idf
        scores = self.scores(texts)
        self.weights[words] = 0
        first = np.minimum(self.copies[texts], k + 1)  # one may be the query
        ids, scores = self.ids[spans(self.documents[texts], first)], np.repeat(scores, first)
        ids, scores = ids[ids != query], scores[ids != query]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def reached(query: np.ndarray, score: np.ndarray, queries: int, k: int) -> np.ndarray:
    """The score that more than ``k`` texts have for each query, as one of them may be its own; 0 if there are fewer."""
    order = np.lexsort((-score, query))
    last = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) == k]
    least = np.zeros(queries, np.float32)
    least[query[last]] = score[last]
    return least


def likely_texts(shard: Shard, asked: dict[str, np.ndarray], least: np.ndarray, k: int) -> Likely:
    """Number of the query, text and rough score of what a shard may add to the best ``k`` of a block of queries."""
    at = np.searchsorted(shard.words, asked["terms"])
    known = (np.append(shard.words, 0)[at] == asked["terms"]) & (at < len(shard.words))
    known, at, idf = known[asked["of"]], at[asked["of"]], asked["idf"][asked["of"]]
    ends = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(asked["lengths"])])]
    words, idf = at[known], idf[known]
    step = max(1, CELLS // (shard.blocks * BLOCK + len(shard.common)))
    found = []
    for i in range(0, len(least), step):
        a, b = ends[i], ends[min(i + step, len(least))]
        query, text, score = shard.likely(words[a:b], idf[a:b], np.diff(ends[i:i + step + 1]), least[i:i + step], k)
        found.append((query + i, text, score))
    return tuple(map(np.concatenate, zip(*found)))


def best_documents(shard: Shard, folder: str, rows: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, document and exact score for the texts of a shard that ``rows`` lists by block and number of the query."""
    block, query, text = (rows[c].to_numpy() for c in ("block", "query", "text"))
    order = np.lexsort((text, query, block))
    block, query, text = block[order], query[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (query[1:] != query[:-1])]))
    number = asked = None
    for a, b in zip(new.tolist(), [*new[1:].tolist(), len(text)]):
        if block[a] != number:
            number, asked = block[a], read(folder, f"block-{block[a]}", BLOCK_COLUMNS, "r")
            ends = np.cumsum(asked["lengths"])
        of = asked["of"][ends[query[a]] - asked["lengths"][query[a]]:ends[query[a]]]
        terms, idf = asked["terms"][of], asked["idf"][of]
        at = np.minimum(np.searchsorted(shard.words, terms), len(shard.words) - 1)
        known = shard.words[at] == terms
        ids, scores = shard.best(asked["queries"][query[a]], at[known], idf[known], k, text[a:b])
        yield np.full(len(ids), asked["queries"][query[a]]), ids, scores


def stored(rows: DataFrame, number: Column, make: Callable[[pa.Table], pa.Table], folder: str, name: str) -> DataFrame:
    """Group ``rows`` by ``number`` and keep what ``make`` builds of each group in ``folder``; returns the numbers, as ``name``."""
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        made = make(group)
        columns = {c: np.frombuffer(made[c][0].as_buffer(), TYPES[c]) for c in made.column_names}
        # unsigned numbers in as few bytes as they need
        save(folder, f"{name}-{key[0].as_py()}", **{
            c: x.astype(np.min_scalar_type(x.max(initial=0))) if x.dtype.kind == "u" else x for c, x in columns.items()})
        return pa.table({name: pa.array([key[0].as_py()], pa.int64())})

    return cut(rows.groupBy(number).applyInArrow(run, f"{name} long"))


def read(folder: str, name: str, columns: list[str], mode: str | None = None) -> dict[str, np.ndarray]:
    return {c: np.load(os.path.join(folder, f"{name}.{c}.npy"), mode).astype(TYPES[c], copy=False) for c in columns}


def word_counts(indexed: DataFrame, folder: str, shards: int) -> DataFrame:
    """``term`` and the number ``n`` of a shard's documents that have it; the row without a term has all its documents and ``words``."""
    def run(batches):
        for rows in batches:
            for s in rows.column("shard").to_pylist():
                shard = read(folder, f"shard-{s}", ["copies", "sizes", "words", "df", "places"])
                copies = shard["copies"].astype(np.int64)
                yield pa.RecordBatch.from_pydict({"term": pa.array([None], pa.int64()), "n": [copies.sum()], "words": [(copies * shard["sizes"]).sum()]})
                if len(shard["words"]):
                    n = np.add.reduceat(copies[shard["places"]], np.cumsum(shard["df"], dtype=np.int64) - shard["df"])
                    yield from pa.table({"term": shard["words"], "n": n, "words": np.zeros(len(n), np.int64)}).to_batches(1 << 16)

    return indexed.repartition(shards).mapInArrow(run, "term long, n long, words long")


def top_k(indexed: DataFrame, folder: str, queries: DataFrame, mean_words: float, k: int, shards: int, blocks: int) -> DataFrame:
    """``query_id``, ``doc_id``, ``score`` of documents that include the best ``k`` of each query.

    ``indexed`` lists the shards whose indexes are in ``folder``. ``queries``
    has a row for each ``query_id`` and ``term`` (a hash) with its ``idf``.
    Blocks of queries are stored there too; then every shard meets every
    block. A task reads one shard and one block at a time, so that no index
    passes through Spark's rows. What a query has found in one shard is the
    threshold for the next. Only texts that still lead when all shards are read
    get exact scores.
    """
    asked = stored(queries, F.pmod(F.xxhash64("query_id"), F.lit(blocks)), block_of_queries, folder, "block")

    def search(batches):
        number = shard = None
        found = {}  # for each block: number of the query, text, rough score, shard
        for rows in batches:
            for s, b in zip(*(rows.column(c).to_pylist() for c in ("shard", "block"))):
                if s != number:
                    shard = None  # one at a time in memory
                    number, shard = s, Shard(read(folder, f"shard-{s}", SHARD_COLUMNS), mean_words)
                block = read(folder, f"block-{b}", BLOCK_COLUMNS)
                n, before = len(block["queries"]), found.get(b)
                least = np.zeros(n, np.float32) if before is None else reached(before[0], before[2], n, k)
                more = likely_texts(shard, block, least, k)
                more = *more, np.full(len(more[0]), s)
                every = more if before is None else tuple(map(np.concatenate, zip(before, more)))
                good = every[2] >= reached(every[0], every[2], n, k)[every[0]] * EXACT
                found[b] = tuple(x[good] for x in every)
        for b, (query, text, score, s) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(s), b), query, text, score, s)],
                                             ["block", "query", "text", "score", "shard"])

    # a task for some blocks and a share of the shards
    part, share = F.floor(F.col("block") / TASK_BLOCKS), F.col("shard") % SHARES
    found = (indexed.crossJoin(asked).repartitionByRange(min(shards, SHARES) * -(-blocks // TASK_BLOCKS), share, part)
             .sortWithinPartitions("shard").mapInArrow(search, "block long, query long, text long, score float, shard long"))
    leading = found.groupBy("block", "query").agg(
        F.sort_array(F.collect_list(F.struct("score", "shard", "text")), asc=False).alias("texts"))
    enough = F.coalesce(F.get("texts", F.lit(k))["score"], F.lit(0)) * EXACT
    leading = (leading.select("block", "query", F.explode(F.filter("texts", lambda text: text["score"] >= enough)).alias("text"))
               .select("block", "query", "text.shard", "text.text"))

    def score(key, rows):
        shard = Shard(read(folder, f"shard-{key[0].as_py()}", SHARD_COLUMNS), mean_words)
        columns = map(np.concatenate, zip(*best_documents(shard, folder, rows, k)))
        return pa.table(dict(zip(["query_id", "doc_id", "score"], columns)))

    # small rows, but much work: a number of partitions keeps Spark from merging them
    return leading.repartition(shards, "shard").groupBy("shard").applyInArrow(score, "query_id long, doc_id long, score double")


def similar_documents(docs: DataFrame, chosen: Column, k: int = 10) -> DataFrame:
    """For every document that ``chosen`` selects, the ``k`` other documents that best match its text.

    The query is every different word of the text that another document has
    too, however long the text is. Returns ``query_id``, ``rank``,
    ``doc_id`` and ``score``; of equal scores the smaller id comes first.
    Documents with the query's own id, and without any of its words, are never
    results. Ids are whole numbers; a document without an id is not searched.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, folder = int(size // SHARD_BYTES + 1), shared_folder(docs, "search-index")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = stored(texts, F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)), index_shard, folder, "shard")
    counts = word_counts(indexed, folder, shards)
    n_docs, n_words = counts.where("term is null").agg(F.sum("n"), F.sum("words")).first()

    def words(rows, data, offsets):
        text, term, _, _ = terms_of(data, offsets)
        return {"query_id": rows.column(0).take(pa.array(text)), "term": term}

    mean = max(1.0, (n_words or 0) / max(1, n_docs or 0))
    frequency = counts.where("term is not null").groupBy("term").agg(F.sum("n").alias("df")).where("df > 1")
    idf = F.log(1 + (F.lit(n_docs or 0) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    # the words of the corpus are too many to broadcast, though Spark takes them for few
    queries = cut(map_slices(docs.where(chosen).dropDuplicates(["doc_id"]), words, "query_id long, term long")
                  .join(frequency.hint("merge"), "term").select("query_id", "term", idf.alias("idf")))
    found = top_k(indexed, folder, queries, mean, k, shards, queries.count() // BLOCK_WORDS + 1)
    merged = found.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "doc_id"))), 1, k).alias("best"))
    return (merged.select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.doc_id", (-F.col("hit.order")).alias("score")))
