import math
import random
import re
from collections import Counter

from keyflow.llm import term_scan

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(items, texts, k):
    """The same scores, document by document."""
    counts = [Counter(terms(t)) for t in texts]
    df = Counter(t for c in counts for t in c)
    n_docs, n_terms = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, c in enumerate(counts):
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "item_id int, text string, doc_id string")


def sample():
    pick = random.Random(3)
    words = ["the", "The", "then", "a", "über", "ÜBER", "İ", "日本", "x1", "don't", "a_b", "é", "𝄞"] + [f"w{i}" for i in range(40)]
    prose = lambda n: pick.choice([" ", "\n", "--"]).join(pick.choice(words) for _ in range(n))
    texts = [prose(pick.randrange(1, 60)) for _ in range(150)] + [None, "", " .,;", "the " * 5000, "the"]
    texts[40:60] = [texts[40]] * 20  # copies: equal scores
    items = [(i, prose(pick.randrange(1, 12))) for i in range(25)] + [(90, None), (91, "?"), (92, "unseen"), (93, texts[40])]
    return items, texts


def test_ranks_equal_a_scan_by_hand(spark, frame):
    items, texts = sample()
    got = term_scan.rank_documents(table(spark, [(*item, "clash") for item in items]), frame(texts), k=7)
    assert sorted(map(tuple, got.collect())) == by_hand(items, texts, 7)


def test_blocks_of_items_and_scores_give_the_same_ranks(spark, frame, monkeypatch):
    items, texts = sample()
    monkeypatch.setattr(term_scan, "ITEM_BYTES", 800)
    monkeypatch.setattr(term_scan, "CELLS", 100)
    got = term_scan.rank_documents(table(spark, [(*item, "") for item in items]), frame(texts), k=3)
    assert sorted(map(tuple, got.collect())) == by_hand(items, texts, 3)


def test_rows_of_one_item_and_repeated_documents(spark, frame):
    items = table(spark, [(1, "red", ""), (1, "blue", ""), (None, "red", "")])
    docs = frame(["red blue", "red", "red", "green", "red"], ids=[5, 6, 6, 7, None])
    got = sorted((r.item_id or 0, r.rank, r.doc_id) for r in term_scan.rank_documents(items, docs).collect())
    assert got == [(0, 1, 6), (0, 2, 6), (0, 3, 5), (1, 1, 5), (1, 2, 6), (1, 3, 6)]


def test_no_rows(spark, frame):
    some = table(spark, [(1, "a text", "")])
    assert term_scan.rank_documents(some, frame(["x"]).limit(0)).count() == 0
    assert term_scan.rank_documents(some.limit(0), frame(["x"])).count() == 0
    assert term_scan.rank_documents(some, frame([None, ""])).count() == 0
