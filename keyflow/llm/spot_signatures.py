"""Fingerprints of texts from the words that follow common ones (SpotSigs).

Function words such as "the" are spread evenly over prose and rare in menus and
lists. Each of them anchors a signature: itself and the chain of content words
behind it. The set of a text's signatures is its fingerprint; fingerprints
compare by the Jaccard similarity of their sets.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.textbatch import PLAIN, SpanHash, bytes_of, mix, text_of_each, text_slices, word_spans

# Common function words of English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
au avec ce dans des du elle en est et la le les par pas pour que qui sur un une
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
al con de del el es la las los no para por se su una y
""".split()
CHAIN = 2  # content words in a signature
PART_BYTES = 32 << 20  # text compared by one task
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bytes_of_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and where each begins."""
    return bytes_of(pa.array(texts, pa.large_string()).cast(pa.large_binary()))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word in lower case, without punctuation."""
    plain = PLAIN[data]
    starts, ends, bounds = word_spans(plain, offsets)
    return text_of_each(bounds), SpanHash(plain)(starts, ends)


def signatures(texts: list[str], anchors: list[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """The different signatures of all texts, sorted: the text's number in the upper 32 bits, the hash in the lower.

    The beginning of a text is an anchor too, so each text with a word has a
    signature. Near its end chains are shorter. A text of anchors alone takes
    them for content.
    """
    text, word = word_hashes(*bytes_of_texts(texts))
    common = np.isin(word, word_hashes(*bytes_of_texts(anchors))[1])
    common &= np.bincount(text, ~common, len(texts))[text] > 0
    owner, content = text[~common], word[~common]
    # behind each anchor, and at the beginning of each text, the next content word
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    following = np.cumsum(~common)[common]
    at, of = np.concatenate([first, following]), np.concatenate([owner[first], text[common]])
    found = np.concatenate([np.zeros(len(first), np.uint64), word[common]])
    here = at < len(owner)
    here[here] = owner[at[here]] == of[here]
    at, of, found = at[here], of[here], found[here]
    for k in range(chain):
        last = np.minimum(at + k, len(owner) - 1)
        inside = (at + k < len(owner)) & (owner[last] == of)
        found = mix(found * _STEP + np.where(inside, content[last], np.uint64(k)))
    return np.unique(of.astype(np.uint64) << np.uint64(32) | found >> np.uint64(32))


def sizes(found: np.ndarray, n: int) -> np.ndarray:
    """How many signatures each of ``n`` texts has."""
    return np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=n)


def likeness(a: np.ndarray, b: np.ndarray, n: int, least: float = 0.0) -> np.ndarray:
    """The Jaccard similarity of text i of ``a`` and text i of ``b``, for ``n`` pairs; two empty sets are alike.

    No similarity is above the ratio of the sets' lengths. Pairs that this
    puts below ``least`` are not compared and get 0.
    """
    size_a, size_b = sizes(a, n), sizes(b, n)
    small, large = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    worth = (small > 0) & (small >= least * large)
    if not worth.all():
        a, b = (x[worth[(x >> np.uint64(32)).astype(np.int64)]] for x in (a, b))
    common = sizes(np.intersect1d(a, b, assume_unique=True), n)
    return np.where(large == 0, 1.0, common / np.maximum(1, size_a + size_b - common))


def texts_of_fingerprints(found: np.ndarray, n: int) -> list[str]:
    """Each text's sorted 32-bit signatures in base64."""
    packed, ends = found.astype("<u4").tobytes(), 4 * np.cumsum(sizes(found, n))
    return [base64.b64encode(packed[a:b]).decode() for a, b in zip([0, *ends.tolist()], ends.tolist())]


def beside_next(docs: DataFrame) -> DataFrame:
    """The rows in order of ``key`` within each ``place``, where a last row with ``follows`` belongs to the next place.

    Places are ranges of ids of about ``PART_BYTES`` of text. They begin at ids
    taken from a sample, as in Spark's own range partitioning. The first row of
    each place also goes to the one before, so every row meets its successor
    though each text is sent once.
    """
    n_bytes, n, least = docs.agg(F.sum(F.octet_length("text")), F.count("*"), F.min("key")).first()
    parts = (n_bytes or 0) // PART_BYTES + 1
    sampled = docs.select("key").sample(min(1.0, 8 * parts / max(1, n)), seed=1).distinct().toPandas()["key"]
    begins = np.unique([least or 0, *np.sort(sampled.to_numpy(np.int64))[::8][1:]]).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(begins)

    @F.pandas_udf("array<int>")
    def places(key):
        begins = shared.value
        place = np.searchsorted(begins, key, "right") - 1
        return type(key)([[p, (p - 1) % len(begins)] if first else [p]
                          for p, first in zip(place.tolist(), (begins[place] == key).tolist())])

    dealt = docs.select("*", F.posexplode(places("key")).alias("follows", "place"))
    return dealt.repartitionById(len(begins), "place").sortWithinPartitions("place", "follows", "key", "text")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """The fingerprint of every text and of its edited text, and how alike it is to that and to the next document's.

    The edited text has its second half replaced by as much of the beginning
    of the next document by ``doc_id``; the first follows the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text is
    empty; a text without words has an empty fingerprint. Equal texts have
    equal fingerprints. Null ids come first, and rows that share an id are
    ordered by their text; each gives a row. Very long texts count whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("key"))

    def run(batches):
        held = None  # the last row so far; its successor comes with the next batch
        for rows, _, _ in text_slices(batches):
            rows = pa.Table.from_batches([rows] if held is None else [held, rows])
            held = rows.slice(len(rows) - 1).combine_chunks().to_batches()[0]
            texts, n = rows["text"].to_pylist(), len(rows) - 1
            edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
            own, new = signatures(texts), signatures(edited)
            following = own[own >= np.uint64(1 << 32)] - np.uint64(1 << 32)
            own = own[own < np.uint64(n << 32)]
            place = rows["place"].to_numpy()
            keep = pa.array((rows["follows"].to_numpy()[:n] == 0) & (place[:n] == place[1:]))
            yield pa.RecordBatch.from_arrays([pa.array(x).filter(keep) for x in (
                rows["doc_id"].combine_chunks()[:n], np.array([len(t) for t in texts[:n]], np.int64),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(texts_of_fingerprints(own, n), pa.string()), pa.array(texts_of_fingerprints(new, n), pa.string()),
                likeness(own, new, n), likeness(own, following, n))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return beside_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
