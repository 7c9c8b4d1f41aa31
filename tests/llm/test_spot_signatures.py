import base64
import hashlib
import random

from keyflow.llm import spot_signatures as spots


def prose(pick, n, tag="w"):
    return " ".join(pick.choice(["the", "of", "und", "la", *[f"{tag}{pick.randrange(500)}" for _ in range(9)]]) for _ in range(n))


def set_of(fingerprint):
    data = base64.b64decode(fingerprint)
    return {data[i:i + 4] for i in range(0, len(data), 4)}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def check(rows, docs):
    """Every column against the texts, which follow each other in a ring."""
    docs = sorted(docs)
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs) == len(got)
    for (i, text), (after, following) in zip(docs, docs[1:] + docs[:1]):
        r, half = got[i], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == jaccard(set_of(r.fingerprint), set_of(r.edited_fingerprint))
        assert r.near_next == jaccard(set_of(r.fingerprint), set_of(got[after].fingerprint))
        if edited == text:
            assert r.fingerprint == r.edited_fingerprint


def test_every_text_meets_its_successor_whatever_the_places(frame, monkeypatch):
    pick = random.Random(2)
    texts = [prose(pick, pick.randrange(1, 80)) for _ in range(300)] + ["", "...", "the of", "日本語 ", "é" * 9, "a𝄞b" * 50, prose(pick, 20000)]
    texts[20:30] = [texts[20]] * 10
    ids = pick.sample(range(-5000, 5000), len(texts))
    for size in (spots.PART_BYTES, 2000, 1):
        monkeypatch.setattr(spots, "PART_BYTES", size)
        rows = spots.compare_with_edited(frame(texts, ids=ids)).collect()
        check(rows, list(zip(ids, texts)))
    same = {r.fingerprint for r in rows if r.doc_id in ids[20:30]}
    assert len(same) == 1


def test_half_of_a_text_stays_alike_and_other_texts_do_not(frame):
    pick = random.Random(3)
    rows = spots.compare_with_edited(frame([prose(pick, 200, f"t{i}x") for i in range(40)])).collect()
    assert all(0.2 < r.near_edited < 0.5 and r.near_next < 0.05 for r in rows)


def test_signatures_are_chains_of_content_words_behind_anchors():
    """Case, punctuation and what stands before an anchor don't matter; the chain does."""
    first, second, third = (set((spots.signatures([t]) & spots._STEP.dtype.type(0xFFFFFFFF)).tolist()) for t in (
        "start here. The quick, and brown fox", "other words the QUICK and brown: fox", "start here the slow and red fox"))
    assert len(first & second) >= 2 and len(first & third) == 1


def test_pairs_of_very_different_length_are_not_compared():
    few, many = spots.signatures(["the one two"]), spots.signatures(["the one two " + " ".join(f"the w{i}" for i in range(50))])
    assert spots.likeness(few, many, 1)[0] > 0 == spots.likeness(few, many, 1, least=0.8)[0]


def test_repeated_and_missing_ids(frame):
    rows = spots.compare_with_edited(frame(["b", "a", None, "c"], ids=[1, 1, None, None])).collect()
    # by id and text: empty, "c", "a", "b"
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert spots.compare_with_edited(frame(["only"])).first().near_next == 1.0
    assert spots.compare_with_edited(frame(["x"]).limit(0)).count() == 0
