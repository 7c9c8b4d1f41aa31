import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import repeats
from keyflow.llm.fm_index import PASSAGES, deduplicated_passages, without_passages
from keyflow.llm.suffix_array import BYTES, common_prefixes, deduplicated_bytes, suffix_array


def made_texts():
    pick = random.Random(11)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randrange(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared, long_shared = prose(45), prose(130)
    return [None, "", " \n", "short", "x" * 900, "ab " * 400, prose(300), prose(30) + " " + shared, shared + "\n" + prose(50),
            prose(60) + " " + long_shared + "  " + prose(9), long_shared, prose(3) + " " + long_shared + " " + long_shared,
            *([prose(200)] * 3), *(prose(5) + " " + shared + " " + prose(5) for _ in range(12))]


def left_bytes(texts, width=400):
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + width] for b in raw for i in range(len(b) - width + 1))
    for b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - width + 1):
            gone[i:i + width] |= count[b[i:i + width]] > 1
        yield b, gone[:-1]


def test_bytes_left_equal_a_plain_count_of_all_strings(frame):
    texts = made_texts()
    got = {r.doc_id: r for r in deduplicated_bytes(frame(texts)).collect()}
    for i, (b, gone) in enumerate(left_bytes(texts)):
        left = bytes(np.frombuffer(b, np.uint8)[~gone])
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(b) else 0
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), int(gone.sum()), spans), i
        assert got[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def left_words(texts, width=20):
    seen = set()
    for t in texts:
        words = [w for w in (t or "").replace("\n", " ").split(" ") if w]
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        yield words, gone


def check_words(frame):
    texts = made_texts()
    got = {r.doc_id: r for r in deduplicated_passages(frame(texts)).collect()}
    for i, (words, gone) in enumerate(left_words(texts)):
        left = " ".join(w for w, g in zip(words, gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone)), i
        assert got[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_words_left_equal_a_plain_search_for_earlier_passages(frame):
    check_words(frame)


def test_passages_of_very_many_documents_give_the_same_result(frame, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_RUNS", 2)
    check_words(frame)


def test_equal_rows_are_copies_of_bytes_but_one_document_of_words(frame):
    text = " ".join(f"word{i}" for i in range(100))
    docs = frame([text, text], ids=[7, 7])
    assert [r.n_removed for r in deduplicated_bytes(docs).collect()] == [len(text)] * 2
    assert [r.n_removed for r in deduplicated_passages(docs).collect()] == [0, 0]


def test_cut_documents_keep_their_other_words_and_columns(frame):
    shared = " ".join(f"s{i}" for i in range(25))
    docs = frame([shared + ".\nfirst", "before  " + shared + ".\nafter it", shared + "."], ids=[1, 2, None])
    got = {r.doc_id: r for r in without_passages(docs).collect()}
    assert got[None].text == shared + "." and got[1].text == "first" and got[2].text == "before  after it"
    assert got[2].source == "made up"


def test_suffixes_are_in_order():
    pick = random.Random(2)
    for n in range(1, 120):
        text = bytes(pick.choice(b"abc"[:1 + n % 3]) for _ in range(n))
        order = suffix_array(np.frombuffer(text, np.uint8), 8).tolist()
        assert sorted(order) == list(range(n))
        assert [text[i:i + 8] for i in order] == sorted(text[i:i + 8] for i in order)


def test_no_rows(frame):
    assert deduplicated_bytes(frame(["x"]).limit(0)).count() == 0
    assert deduplicated_passages(frame(["x"]).limit(0)).count() == 0


def test_common_prefixes_of_neighbours():
    pick = random.Random(5)
    for size in (0, 1, 7, 60, 400):
        text = bytes(pick.choice(b"\x00\x00ab") for _ in range(size)) * 2
        order = suffix_array(np.frombuffer(text, np.uint8), 30) if text else np.empty(0, np.int64)
        want = [0] * bool(text) + [min(30, len(os.path.commonprefix([text[a:], text[b:]]))) for a, b in zip(order, order[1:])]
        assert common_prefixes(np.frombuffer(text, np.uint8), order, 30).tolist() == want


class InThisProcess:
    """Stands for a table, so that what runs in tasks can be called here."""

    def select(self, *_):
        return self

    def mapInArrow(self, run, _):
        return run


@pytest.mark.parametrize("windows", [PASSAGES, BYTES])
def test_runs_of_many_texts_are_found_in_little_memory(windows):
    pick = np.random.default_rng(6)
    texts = [" ".join(map(str, pick.integers(0, 10**6, 400))) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"node": list(range(3000)), "text": texts})
    find = repeats.runs_of(InThisProcess(), windows)
    tracemalloc.start()
    found = sum(rows.num_rows for rows in find(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 3000 and peak < 80 << 20, (found, peak)
