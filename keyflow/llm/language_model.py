"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts pairs of neighbouring tokens, spread by the first one. Each task
writes its part of the model as sorted arrays of hashes with their counts to a
folder that all executors share; workers map these files into memory, so the
model is never held whole by a process nor passes through the session's driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.language import fold
from keyflow.llm.lineage import cut, save, shared_folder
from keyflow.llm.textbatch import BATCH_BYTES, SpanHash, map_slices, mix, sums_by_text, word_spans

SHARD_BYTES = 24 << 20  # text counted by one task
END = np.uint64(0xE0F)  # the token after the last word; also stands before the first


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of all tokens, each text closed by END, and the texts' bounds."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, bounds = word_spans(data, offsets)
    words = SpanHash(lower)(starts, ends) >> np.uint64(16)
    out = np.full(len(words) + len(offsets) - 1, END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))] = words
    return out, bounds + np.arange(len(bounds))


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; texts are closed, so the first has END before it."""
    return np.concatenate([[END], tokens[:-1]])[:len(tokens)].astype(np.uint64)


def short(values: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def long(raw: list[bytes]) -> np.ndarray:
    six = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (0, 2))).view("<u8").ravel()


def counts_of(raw: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(raw), "<u4").astype(np.int64)


def starts_of(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the sums over all of them."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]

    def find(self, table: str, shard_by: np.ndarray, keys: np.ndarray, columns: tuple[str, ...]) -> list[np.ndarray]:
        """Values of sorted, mapped arrays at ``keys``, 0 where there is none."""
        shard = (shard_by % np.uint64(self.shards)).astype(np.int64)
        order = np.lexsort((keys, shard))
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        out = [np.zeros(len(keys), np.int64) for _ in columns]
        for s in np.flatnonzero(np.diff(cuts)).tolist():
            rows = order[cuts[s]:cuts[s + 1]]
            known = mapped(self.folder, f"{table}-{s}.key")
            if known is None or not len(known):
                continue
            at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
            hit = known[at] == keys[rows]
            for column, values in zip(columns, out):
                values[rows[hit]] = mapped(self.folder, f"{table}-{s}.{column}")[at[hit]]
        return out

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in the training tokens and log10 probability of each token."""
        words, at = np.unique(tokens, return_inverse=True)
        count, variety = self.find("word", words, words, ("count", "contexts"))
        spare = sum(d * n for d, n in zip(self.word_discounts, mapped(self.folder, "totals.word_classes")[:3])) / max(1, self.pairs)
        word = np.maximum(variety - discount(variety, self.word_discounts), 0) / max(1, self.pairs) + spare / (self.vocabulary + 1)
        if not self.pairs:
            word[:] = 1.0
        contexts, of = np.unique(before(tokens), return_inverse=True)
        once, twice, more = self.find("context", contexts, contexts, ("once", "twice", "more"))
        total = self.find("word", contexts, contexts, ("count",))[0]
        once = np.where((total == 1), 1, once)  # followers of words seen once are not stored
        free = (self.pair_discounts[0] * once + self.pair_discounts[1] * twice + self.pair_discounts[2] * more) / np.maximum(total, 1)
        free, total = np.where(total > 0, free, 1.0)[of], np.maximum(total, 1)[of]
        pair = self.find("pair", contexts[of], pair_key(contexts[of], tokens), ("count",))[0]
        return count[at], np.log10(np.maximum(pair - discount(pair, self.pair_discounts), 0) / total + free * word[at])


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str) -> np.ndarray | None:
    path = os.path.join(folder, f"{name}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def discount(count: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(count, 3)]


def discounts(classes: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many items occur 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = classes
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def count_classes(count: np.ndarray) -> list[int]:
    return [int((count == k).sum()) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, folder: str | None = None) -> Model:
    """Count the tokens of ``text`` and write the model to ``folder``, new below the checkpoint folder by default."""
    folder = folder or shared_folder(docs, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def pairs(rows, data, offsets):
        tokens, _ = tokens_of(data, offsets)
        first = before(tokens)
        shard = (first % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((tokens, first, shard))
        shard, first, tokens = shard[order], first[order], tokens[order]
        new = starts_of(first, tokens)
        count = np.diff(np.append(new, len(tokens))).astype("<u4")
        shard, first, tokens = shard[new], first[new], tokens[new]
        cuts = starts_of(shard)
        out = {"shard": shard[cuts], "first": [], "followers": [], "second": [], "count": []}
        for a, b in zip(cuts, np.append(cuts[1:], len(shard))):
            words = starts_of(first[a:b])
            out["first"].append(short(first[a:b][words]))
            out["followers"].append(np.diff(np.append(words, b - a)).astype("<u4").tobytes())
            out["second"].append(short(tokens[a:b]))
            out["count"].append(count[a:b].tobytes())
        return out

    def merge_pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        raw = {name: table[name].to_pylist() for name in ("first", "followers", "second", "count")}
        first, second, count = np.repeat(long(raw["first"]), counts_of(raw["followers"])), long(raw["second"]), counts_of(raw["count"])
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = starts_of(first, second)
        count = np.add.reduceat(count[order], new)
        first, second = first[new], second[new]
        keys = pair_key(first, second)
        order = np.argsort(keys)
        shard = key[0].as_py()
        save(folder, f"pair-{shard}", key=keys[order], count=count[order].astype(np.uint32))
        words = starts_of(first)
        kinds = [np.add.reduceat(kind.astype(np.uint32), words) for kind in (count == 1, count == 2, count > 2)]
        often = np.add.reduceat(count, words) > 1
        save(folder, f"context-{shard}", key=first[words][often],
             **{name: kind[often] for name, kind in zip(("once", "twice", "more"), kinds)})
        classes = count_classes(count)
        # by second word: its tokens and in how many pairs it stands
        part = (second % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((second, part))
        part, second = part[order], second[order]
        new = starts_of(second)
        tokens, contexts = np.add.reduceat(count[order], new).astype("<u4"), np.diff(np.append(new, len(second))).astype("<u4")
        part, second = part[new], second[new]
        cuts = starts_of(part)
        ends = np.append(cuts[1:], len(part))
        return pa.table({"shard": part[cuts], "word": [short(second[a:b]) for a, b in zip(cuts, ends)],
                         "tokens": [tokens[a:b].tobytes() for a, b in zip(cuts, ends)],
                         "contexts": [contexts[a:b].tobytes() for a, b in zip(cuts, ends)],
                         "classes": pa.array([classes if i == 0 else [0] * 4 for i in range(len(cuts))], pa.list_(pa.int64()))})

    def merge_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        word, tokens, contexts = long(table["word"].to_pylist()), counts_of(table["tokens"].to_pylist()), counts_of(table["contexts"].to_pylist())
        order = np.argsort(word)
        word = word[order]
        new = starts_of(word)
        tokens, contexts = np.add.reduceat(tokens[order], new), np.add.reduceat(contexts[order], new)
        save(folder, f"word-{key[0].as_py()}", key=word[new], count=tokens.astype(np.uint32), contexts=contexts.astype(np.uint32))
        sums = [int(tokens.sum()), len(new), int(contexts.sum()), *count_classes(contexts), int((contexts > 2).sum())]
        return pa.table({"sums": pa.array([sums], pa.list_(pa.int64()))})

    counted = map_slices(docs.select("text"), pairs, "shard long, first binary, followers binary, second binary, count binary",
                         max_bytes=BATCH_BYTES)
    words = cut(counted.groupBy("shard").applyInArrow(
        merge_pairs, "shard long, word binary, tokens binary, contexts binary, classes array<long>"))
    classes = words.select(*(F.sum(F.col("classes")[i]) for i in range(4))).first()
    sums = (cut(words.select("shard", "word", "tokens", "contexts").groupBy("shard").applyInArrow(merge_words, "sums array<long>"))
            .select(*(F.sum(F.col("sums")[i]) for i in range(8))).first())
    classes, sums = [x or 0 for x in classes], [x or 0 for x in sums]
    save(folder, "totals", word_classes=np.array([sums[3], sums[4], sums[7]]))
    return Model(folder, int(shards), sums[0], sums[1], sums[2], discounts(classes), discounts(sums[3:7]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Token counts, a smoothed word-frequency score and the model's score of every document.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities of
    the whole text. A null text has the closing token only.
    """
    def run(rows, data, offsets):
        tokens, bounds = tokens_of(data, offsets)
        count, logs = model.score(tokens)
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        return {"doc_id": rows.column(0), "n_tokens": np.diff(bounds), "n_known": sums_by_text(count > 0, bounds),
                "train_tokens": np.full(len(offsets) - 1, model.tokens),
                "base_score": np.add.reduceat(base, bounds[:-1]), "score": np.add.reduceat(logs, bounds[:-1])}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), run,
                      f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_held_out(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents; score all and mark the fifth held out."""
    model = train(docs.where(fold() != 1))
    return score(docs, model).withColumn("held_out", fold() == 1)
