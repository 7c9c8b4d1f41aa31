"""Language identification by cross parsing: how few phrases of known text spell a document.

A text is cut into the longest pieces that occur in a sample of a language. In
its own language the pieces are long, so it takes few. A suffix automaton of
each sample recognises exactly its substrings, so one walk over a word finds
its pieces; each different word of a batch is walked once, for all languages
at a time.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.textbatch import SpanHash, map_slices, mix, sums_by_text, unused, with_struct

SAMPLE_DOCUMENTS = 200  # labelled documents read for each language
SAMPLE_CHARACTERS = 30_000  # and how much of their text is learned
ALL_CHARACTERS = 256 * SAMPLE_CHARACTERS  # of more languages each learns less
LONGEST_WORD = 64  # longer runs of letters, as in scripts without spaces, are read in pieces
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(sys.maxunicode + 1)], np.uint32)


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton for all substrings of ``text``; state 0 is the start."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = follow[p][c]
        if length[q] > length[p] + 1:
            copy = len(follow)
            follow.append(dict(follow[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and follow[p].get(c) == q:
                follow[p][c] = copy
                p = link[p]
            q = copy
        link[new] = q
    return follow


@dataclass
class CrossParser:
    """Automata of one text sample per language, as sorted arrays of transitions."""

    samples: dict[str, str]
    languages: list[str] = field(init=False)

    def __post_init__(self):
        self.languages = sorted(self.samples)
        cleaned = {lang: " " + " ".join("".join(
            chr(x) if x else " " for x in _lower_letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")]).split()) + " "
            for lang, text in self.samples.items()}
        self.alphabet = np.array([32, *sorted({ord(c) for t in cleaned.values() for c in t} - {32})], np.uint32)
        self.size = len(self.alphabet) + 1  # the last class: letters that no sample has
        code = {chr(c): i for i, c in enumerate(self.alphabet.tolist())}
        keys, values, self.roots = [], [], []
        first = 0
        for lang in self.languages:
            follow = suffix_automaton(cleaned[lang])
            keys += [(first + s) * self.size + code[c] for s, row in enumerate(follow) for c in row]
            values += [first + t for row in follow for t in row.values()]
            self.roots.append(first)
            first += len(follow)
        keys = np.array(keys, np.int64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array(values, np.int32)[order]
        # most states go on with one letter only, which needs no search
        state = self.keys // self.size
        self.one = np.searchsorted(state, np.arange(first)).clip(0, len(state) - 1).astype(np.int32)
        self.many = np.bincount(state, minlength=first) > 1
        self.bits = np.log2([max(2, len(cleaned[lang])) for lang in self.languages])  # to name a place in the sample
        self.samples = {}

    def classes(self) -> np.ndarray:
        """For every code point its place in the alphabet, 0 where it is no letter."""
        letters = _lower_letters()
        at = np.minimum(np.searchsorted(self.alphabet[1:], letters), len(self.alphabet) - 2) + 1 if len(self.alphabet) > 1 else 0
        return np.where(letters == 0, 0, np.where(self.alphabet[at] == letters, at, self.size - 1)).astype(np.uint16)

    def step(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The state after a letter, -1 where the sample has no such continuation."""
        key = state * self.size + letter
        at = self.one[state]
        found = self.keys[at] == key
        out = np.where(found, self.values[at], -1)
        search = np.nonzero(~found & self.many[state])
        wanted = key[search]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out[search] = np.where(self.keys[at] == wanted, self.values[at], -1)
        return out

    def phrases(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The phrases that each word takes, between spaces, for each language."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first, so that words leave from the end
        starts, sizes = starts[order], (ends - starts)[order]
        roots = np.array(self.roots, np.int64)
        state = np.tile(roots, (len(starts), 1))
        count = np.zeros(state.shape, np.int64)
        for k in range(int(sizes[0]) + 2 if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -(k - 1), "right"))
            if k == 0:
                letter = np.zeros((n, 1), np.int64)
            else:  # after the last letter comes a space
                letter = np.where(k <= sizes[:n], letters[np.minimum(starts[:n] + k - 1, len(letters) - 1)], 0)[:, None].astype(np.int64)
            now = state[:n]
            after = self.step(now, letter)
            ended = np.nonzero(after < 0)
            count[:n][ended] += now[ended] != roots[ended[1]]
            again = self.step(roots[ended[1]], letter[ended[0], 0])
            count[:n][ended] += again < 0  # a letter that the sample lacks is a phrase of its own
            after[ended] = np.where(again < 0, roots[ended[1]], again)
            state[:n] = after
        count += state != roots
        out = np.empty_like(count)
        out[order] = count
        return out


@lru_cache(maxsize=2)
def _classes(alphabet: bytes, size: int, parser_type=CrossParser) -> np.ndarray:
    parser = parser_type.__new__(parser_type)
    parser.alphabet, parser.size = np.frombuffer(alphabet, np.uint32), size
    return parser.classes()


def predict(parser: CrossParser, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of a batch."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _classes(parser.alphabet.tobytes(), parser.size)[points]
    inner = np.zeros(len(letters) + 1, bool)
    inner[1:-1] = (letters[1:] > 0) & (letters[:-1] > 0)
    inner[at] = False
    starts = np.flatnonzero((letters > 0) & ~inner[:-1])
    ends = np.flatnonzero((letters > 0) & ~inner[1:]) + 1
    parts = (ends - starts + LONGEST_WORD - 1) // LONGEST_WORD
    begun = np.repeat(starts - LONGEST_WORD * (np.cumsum(parts) - parts), parts) + LONGEST_WORD * np.arange(parts.sum())
    starts, ends = begun, np.minimum(begun + LONGEST_WORD, np.repeat(ends, parts))
    _, first, word = np.unique(SpanHash(mix(letters.astype(np.uint64)))(starts, ends), return_index=True, return_inverse=True)
    count = parser.phrases(letters, starts[first], ends[first])[word]
    bounds = np.searchsorted(starts, at)
    cost = np.stack([sums_by_text(count[:, i], bounds) * parser.bits[i] for i in range(len(parser.languages))], 1)
    best = cost.argmin(1)
    ranked = np.sort(cost, 1)
    some = ranked[:, 0] > 0
    score = np.ones(len(cost)) if cost.shape[1] < 2 else 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9)
    return [parser.languages[i] if ok else UNKNOWN for i, ok in zip(best, some)], np.where(some, score, 0.0)


def learn(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> CrossParser | None:
    """Automata from a bounded, repeatable sample of ``doc_id``, ``text`` and ``lang`` rows.

    Rows are chosen by a hash of their id, about ``documents`` a language, and
    have equal shares in the ``characters`` that are learned.
    All labels are learned. Without labelled rows there is no parser.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    characters = min(characters, max(1, ALL_CHARACTERS // len(counts)))
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, documents / n))) for k, n in counts.items()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = (labelled.where(place < F.try_element_at(share, F.col("lang")))
            .select("lang", place.alias("place"), F.substring("text", 1, characters).alias("text"))
            .orderBy("place", "text").limit(2 * documents * len(counts)).collect())
    samples: dict[str, dict[str, None]] = {k: {} for k in counts}
    for r in rows:
        samples[r.lang][r.text] = None  # copies count once
    return CrossParser({k: "\n".join(equal_shares(list(texts), characters)) for k, texts in samples.items() if texts})


def equal_shares(texts: list[str], characters: int) -> list[str]:
    """The beginning of each text, equally long in all; what short texts leave over goes to the longer ones."""
    share = 0
    for n, size in enumerate(sorted(map(len, texts))):
        share = characters // (len(texts) - n)
        if size > share:
            break
        characters -= size
        share = size
    return [text[:share] for text in texts]


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A fixed split of documents by their id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def relabel(docs: DataFrame, parser: CrossParser | None) -> DataFrame:
    """The rows of ``docs`` whose language is known, with ``lang`` as found from their text.

    Rows whose text is null or has no letter go. Repeated rows are judged each; very long texts are read whole.
    """
    if parser is None:
        return docs.limit(0)
    name = unused(docs, "found")
    found = with_struct(docs, name, lambda _, data, offsets: {"lang": predict(parser, data, offsets)[0]}, "lang string")
    return found.where(F.col(f"{name}.lang") != UNKNOWN).withColumn("lang", F.col(f"{name}.lang")).drop(name)


def identify(docs: DataFrame, parser: CrossParser | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

    The score is how much cheaper the best language spells the text than the
    next one. A text that is null or has no letter is "und" with score 0, as is
    every text without a parser; a tie goes to the first language by name.
    """
    def run(rows, data, offsets):
        found, score = predict(parser, data, offsets) if parser else ([UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows))
        return {"doc_id": rows.column(0), "lang_pred": found, "score": score}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), run, f"doc_id {id_type}, lang_pred string, score double")


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents; label all and mark the fifth held out."""
    parser = learn(docs.where(fold() != 0))
    return identify(docs, parser).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")
