"""BPE by speculation: propose longest matches, check neighbours, merge only what fails.

For most words the greedy longest match already is the BPE result. It is
exactly when each token is what BPE makes of its own characters and no merge
could have joined two neighbours, which arrays of token pairs are tested for
at once. Only words that fail go through the merges one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keyflow.llm.textbatch import map_slices

CACHED_WORDS = 1 << 19  # encoded words a worker keeps; beyond it the cache starts anew

MARK = 256  # added to the code of a word's last byte
NEVER = 1 << 60  # the rank of pairs that no merge joins


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 for itself, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encodes and decodes with a vocabulary file whose words end in a suffix.

    Texts are composed (NFC), white space is one space, letters are lower
    case; contractions, runs of letters, single digits and runs of other
    signs are the words. Strings of special tokens become their ids.
    """

    WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
    # the same for texts of Latin-1 characters whose only numbers are digits, with a faster engine
    LATIN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ÿ]+|[0-9]|[^a-zªµºß-öø-ÿ0-9\t-\r \x85\xa0]+")
    NOT_LATIN = re.compile("[²³¹¼½¾\u0100-\U0010ffff]")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        size = max(*self.vocab.values(), *self.special.values()) + 1
        # of each token: the merge that made it and its two parts
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, joined = self.vocab[a], self.vocab[b], self.vocab[a + b]
            self.merges.setdefault((a, b), (r, joined))
            if self.rank[joined] < 0:
                self.rank[joined], self.left[joined], self.right[joined] = r, a, b
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()])[order]
        self.pair_joined = np.array([j for _, j in self.merges.values()])[order]
        self.text = [""] * size
        for t, i in chain(self.vocab.items(), self.special.items()):
            self.text[i] = t
        # a word is a string of one character per byte, its last byte marked;
        # the token of each such character, then the tokens that may be proposed
        code = {c: b + 1 for b, c in enumerate(self.symbols)}
        self.units = np.zeros(513, np.int64)
        for c, b in code.items():
            self.units[b], self.units[b + MARK] = self.vocab[c], self.vocab[c + self.suffix]
        spelled = {}
        for t, i in self.vocab.items():
            ends_word = len(t) > len(self.suffix) and t.endswith(self.suffix)
            codes = [code[c] for c in (t[:-len(self.suffix)] if ends_word else t)]
            codes[-1] += MARK * ends_word
            spelled[i] = np.array(codes, "<u4")
        sizes = np.array([len(x) for x in spelled.values()])
        ids, bounds = self.merge(self.units[np.concatenate([*spelled.values()])], np.cumsum([0, *sizes]))
        self.proposed = ahocorasick.Automaton()
        for i, first, n in zip(spelled, bounds.tolist(), np.diff(bounds).tolist()):
            if n == 1 and ids[first] == i:  # BPE makes this token of its own characters
                self.proposed.add_word(spelled[i].tobytes().decode("utf-32-le"), i)
        self.proposed.make_automaton()
        self.cache: dict[str, bytes] = {}

    def pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (NEVER without one) and its place among the merges."""
        key = a * len(self.rank) + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), at

    def merge(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE of many words at once, as tokens and the bounds of each word.

        In each round every word joins its pair of lowest rank wherever it
        stands, from the left; words leave when nothing can be joined.
        """
        n_words = len(bounds) - 1
        word = np.repeat(np.arange(n_words), np.diff(bounds))
        done_ids, done_words = [], []
        while len(ids):
            rank, at = self.pairs(ids[:-1], ids[1:])
            rank, at = np.append(np.where(word[1:] == word[:-1], rank, NEVER), NEVER), np.append(at, 0)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            final = best == NEVER
            done_ids.append(ids[final])
            done_words.append(word[final])
            join = (rank == best) & ~final
            # in a run such as "aaaa" every second pair is joined
            index = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(join, 0, index + 1))
            join &= (index - run) % 2 == 0
            ids = np.where(join, self.pair_joined[at], ids)
            keep = ~final
            keep[1:] &= ~join[:-1]
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate([[], *done_ids]).astype(np.int64), np.concatenate([[], *done_words]).astype(np.int64)
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(n_words + 1))

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves tokens a and b, next to each other, apart.

        Both are taken apart in reverse order of their merges. A merge of the
        parts that met at their border at some time would have come first if
        its rank is below the rank of the merge that used up either part.
        """
        ok = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        until_a = np.full(len(a), NEVER)
        until_b = until_a.copy()
        while len(live):
            rank, _ = self.pairs(a, b)
            joined = (rank < until_a) & (rank <= until_b) & (rank < NEVER)
            ok[live[joined]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~joined & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb, until_a, until_b = (x[go] for x in (live, a, b, ra, rb, until_a, until_b))
            first = ra > rb
            # of equal tokens the right one was merged later
            until_a, a = np.where(first, ra, until_a), np.where(first, self.right[a], a)
            until_b, b = np.where(first, until_b, rb), np.where(first, b, self.left[b])
        return ok

    def learn(self, words: list[str]) -> None:
        """Encode new words into the cache."""
        if not words:
            return
        raw = [w.encode() for w in words]
        bounds = np.cumsum([0, *map(len, raw)])
        codes = np.frombuffer(b"".join(raw), np.uint8).astype("<u4") + 1
        codes[bounds[1:] - 1] += MARK
        # longest matches from the left; none reaches past a marked byte, which ends a word
        found = np.array(list(self.proposed.iter_long(codes.tobytes().decode("utf-32-le"))), np.int64)
        ends, tokens = found[:, 0] + 1, found[:, 1]
        word = np.searchsorted(bounds, ends - 1, "right") - 1
        near = np.flatnonzero(word[1:] == word[:-1])
        failed = np.zeros(len(words), bool)
        failed[word[near[~self.compatible(tokens[near], tokens[near + 1])]]] = True
        exact, exact_bounds = self.merge(
            self.units[codes[np.repeat(failed, np.diff(bounds))]], np.cumsum([0, *np.diff(bounds)[failed]]))
        tokens, exact = tokens.astype("<u4").tobytes(), exact.astype("<u4").tobytes()
        spans = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        for i, w in enumerate(words):
            self.cache[w] = tokens[spans[i]:spans[i + 1]]
        for i, a, b in zip(np.flatnonzero(failed).tolist(), exact_bounds * 4, exact_bounds[1:] * 4):
            self.cache[words[i]] = exact[a:b]

    def words_of(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if not text.isascii():
            # letters are lowered one by one: no final form of sigma
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text = text.lower()
        return (self.WORDS if self.NOT_LATIN.search(text) else self.LATIN).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [[p if p in self.special else self.words_of(p) for p in self.split_special.split(t)]
                 if "<|" in t else [self.words_of(t)] for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = set(chain.from_iterable(p for text in parts for p in text if isinstance(p, list))).difference(self.cache)
        self.learn(list(new))
        get = self.cache.__getitem__
        return [b"".join([self.special[p].to_bytes(4, "little") if isinstance(p, str) else b"".join(map(get, p))
                          for p in text]) for text in parts]

    def decode(self, ids: bytes) -> str:
        """Tokens as the vocabulary writes them, joined by spaces, special ones included."""
        return " ".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """One encoder per worker process and file."""
    return WordBpe(path)


def vocabulary(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document; a null text has none."""
    path = vocabulary(path, "word_bpe_49k.json")

    def run(rows, data, offsets):
        ids = word_bpe(path).encode(texts_of(rows))
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        flat = np.frombuffer(b"".join(ids), np.int32)
        return {"doc_id": rows.column(0), "ids": pa.ListArray.from_arrays(ends.astype(np.int32), flat)}

    return map_slices(docs.select("doc_id", "text"), run, f"doc_id {id_type(docs)}, ids array<int>")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every document; compare runs by digests instead of whole texts.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8). A null text counts as an empty one; repeated rows repeat.
    """
    path = vocabulary(path, "word_bpe_49k.json")

    def run(rows, data, offsets):
        bpe = word_bpe(path)
        ids = bpe.encode(texts_of(rows))
        return {"doc_id": rows.column(0), "n_tokens": np.array([len(x) // 4 for x in ids], np.int64),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]}

    return map_slices(docs.select("doc_id", "text"), run,
                      f"doc_id {id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def texts_of(rows: pa.RecordBatch) -> list[str]:
    """The second column as strings, null as empty."""
    return rows.column(1).fill_null("").to_pylist()


def id_type(docs: DataFrame) -> str:
    """The SQL type of the documents' ids."""
    return docs.schema["doc_id"].dataType.simpleString()
