"""Quality rules: how well a public vocabulary fits a text, beside plain text statistics.

Text in a language reads as a few long tokens drawn from a rich set. Shouted
words, symbol noise and broken encodings split into short pieces or single
bytes, and repeated filler uses few different tokens.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.textbatch import (SpanHash, found_again, sums_by_text, text_of_each, unused, with_struct,
                                   word_spans)


@dataclass(frozen=True)
class Band:
    """What a text of one language may measure; outside of it the text is rejected."""

    min_chars_per_token: float  # letters and digits only, so that strewn symbols count against a text
    max_byte_share: float
    min_entropy: float  # bits, of a text's tokens


# Languages with accents split a little finer. "other" holds for scripts of
# which the vocabulary knows single letters or bytes only.
BANDS = {
    "en": Band(1.85, 0.05, 3.5),
    "de": Band(1.9, 0.05, 3.5),
    "fr": Band(1.7, 0.05, 3.5),
    "es": Band(1.65, 0.05, 3.5),
    "other": Band(0.3, 1.0, 3.0),
}

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_alnum long, n_tokens long, n_byte_tokens long, token_entropy double")


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def text_statistics(data: np.ndarray, offsets: np.ndarray, vocabulary: str) -> dict[str, np.ndarray]:
    """``STATISTICS`` of each text of a batch."""
    starts, ends, words = word_spans(data, offsets)
    spans, n_texts = SpanHash(data), len(offsets) - 1
    hashes = spans(starts, ends)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    out = {
        "n_words": np.diff(words),
        "word_chars": sums_by_text(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums_by_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), offsets),
    }
    lower = data | 0x20
    alnum = (data >= 0xC0) | ((lower >= 97) & (lower <= 122)) | ((data >= 48) & (data <= 57))
    out["n_alnum"] = sums_by_text(alnum, offsets)
    # lines: a text's start or what follows a \n, up to the next
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks[breaks + 1 < len(data)] + 1]))
    line_starts = line_starts[data[line_starts] != 10]
    stops = np.unique(np.concatenate([breaks, offsets[1:]]))
    line_ends = stops[np.searchsorted(stops, line_starts, "right")]
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    of = np.searchsorted(offsets, line_starts, "right") - 1
    lines = spans(line_starts, line_ends) ^ (of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.unique(lines, return_index=True)[1]
    out["n_dup_lines"] = np.bincount(of, minlength=n_texts) - np.bincount(of[distinct], minlength=n_texts)
    # words in windows of eight that the text holds twice
    owner = text_of_each(words)
    windows = SpanHash(hashes).windows(8)
    inside = np.flatnonzero(owner[:len(windows)] == owner[7:7 + len(windows)])
    again = inside[found_again(windows[inside] ^ (owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    depth = np.bincount(again, minlength=len(starts) + 1) - np.bincount(again + 8, minlength=len(starts) + 1)[:len(starts) + 1]
    out["n_repeat_words"] = sums_by_text(np.cumsum(depth)[:len(starts)] > 0, words)
    # tokens: each different word is encoded once, then counted as often as it occurs
    model, is_byte = _pieces(vocabulary)
    _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    tokens = model.encode([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())], num_threads=1)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = np.fromiter(chain.from_iterable(tokens), np.int64, int(sizes.sum()))
    first = np.cumsum(sizes) - sizes
    each = sizes[word]
    out["n_tokens"] = sums_by_text(each, words)
    index = np.repeat(first[word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    ids, text = flat[index], np.repeat(owner, each)
    out["n_byte_tokens"] = np.bincount(text, is_byte[ids], n_texts).astype(np.int64)
    pairs = np.sort(text * len(is_byte) + ids)
    runs = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.empty(0, int)
    count = np.diff(np.append(runs, len(pairs)))
    total = np.maximum(out["n_tokens"], 1)
    out["token_entropy"] = np.log2(total) - np.bincount(pairs[runs] // len(is_byte), count * np.log2(count), n_texts) / total
    return out


def verdict(found: str, language: Column, bands: dict[str, Band] = BANDS) -> tuple[Column, Column]:
    """Whether the base rules reject a text, and whether it is kept, by the struct ``found`` of ``STATISTICS``."""
    words, tokens = F.col(f"{found}.n_words"), F.col(f"{found}.n_tokens")
    failed = (words < 20) | (100 * F.col(f"{found}.n_repeat_words") > 30 * words)
    limit = F.create_map(*chain.from_iterable(
        (F.lit(k), F.array(F.lit(b.min_chars_per_token), F.lit(b.max_byte_share), F.lit(b.min_entropy)))
        for k, b in bands.items()))
    band = F.coalesce(F.try_element_at(limit, F.coalesce(language, F.lit("other"))),
                      F.try_element_at(limit, F.lit("other")))
    fits = ((F.col(f"{found}.n_alnum") >= band[0] * tokens) & (F.col(f"{found}.n_byte_tokens") <= band[1] * tokens)
            & (F.col(f"{found}.token_entropy") >= band[2]))
    return failed, ~failed & fits


def measured(docs: DataFrame, name: str, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with a struct ``name`` of ``STATISTICS``; ``vocabulary`` is a sentencepiece model with byte fallback."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_struct(docs, name, lambda _, data, offsets: text_statistics(data, offsets, path), STATISTICS)


def quality(docs: DataFrame, vocabulary: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are not read.
    A null text has no words and fails; a language without a band, or null,
    takes the band "other". Repeated rows give repeated results.
    """
    failed, kept = verdict("found", F.col("lang"), bands)
    return (measured(docs.select("doc_id", "text", "lang"), "found", vocabulary)
            .select("doc_id", "found.*", failed.alias("base_failed"), kept.alias("kept")))


def keep_good(docs: DataFrame, vocabulary: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    A null or empty text has too few words and goes. Repeated rows are judged each; very long texts count whole.
    """
    found = unused(docs, "found")
    _, kept = verdict(found, F.col("lang"), bands)
    return measured(docs, found, vocabulary).where(kept).drop(found)
