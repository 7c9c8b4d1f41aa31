import random

import numpy as np

from keyflow.llm import near_duplicates as module
from keyflow.llm.near_duplicates import near_duplicates, odd_sketch


def edited(words, places, tag):
    """The words with a made-up one at each of some places."""
    out = list(words)
    for i in places:
        out[i] = f"{tag}x{i}"
    return " ".join(out)


def test_copies_that_resemble_only_their_original_share_its_class(frame):
    """Each copy has four words changed: alike to the original (0.87), not to each other (0.76)."""
    pick = random.Random(5)
    words = [f"w{pick.randrange(5000)}" for _ in range(300)]
    copies = [edited(words, [pick.randrange(i, i + 60) for i in range(5, 295, 75)], f"c{n}") for n in range(400)]
    others = [" ".join(f"o{pick.randrange(5000)}" for _ in range(80)) for _ in range(20)]
    texts = copies[:250] + [" ".join(words)] + copies[250:] + others
    got = {r.doc_id: r for r in near_duplicates(frame(texts)).collect()}
    together = [i for i in range(401) if got[i].class_id == 0]
    assert len(together) == 401, len(together)
    assert all(got[i].class_size == 1 for i in range(401, 421))


def test_a_copy_with_a_much_repeated_end_shares_the_class(frame):
    """The sets of shingles are alike (0.98), though most of the copy is repetition."""
    texts = []
    for n in range(6):
        words = [f"n{n}w{i}" for i in range(200)]
        texts += [" ".join(words), " ".join(words + words[-20:] * 50)]
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(texts)).collect()}
    assert got == {i: i - i % 2 for i in range(12)}


def test_pairs_within_a_large_family_of_less_similar_texts_are_found(frame):
    """Texts of one template are mostly below the threshold (0.71); some have a partner just above it (0.82)."""
    pick = random.Random(11)
    words = [f"t{i}" for i in range(300)]
    places = lambda n: [pick.randrange(i + 5, i + 300 // n - 5) for i in range(0, 300 - 300 // n + 1, 300 // n)]
    texts = [edited(words, places(5), f"f{n}") for n in range(500)]
    texts += [edited(text.split(), places(6), f"p{n}") for n, text in enumerate(texts[:60])]
    sets = [{hash(tuple(w[i:i + 5])) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and (common := len(a & sets[j])) >= 0.8 * (len(a) + len(sets[j]) - common):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert 400 < len(set(root)) < 510
    assert {r.doc_id: r.class_id for r in near_duplicates(frame(texts)).collect()} == dict(enumerate(root))


def test_few_texts_of_a_family_of_less_similar_ones_are_compared_in_full(frame, monkeypatch):
    """600 texts of one template, each pair just below the threshold (0.71): their sets are not read for all pairs."""
    pick = random.Random(3)
    words = [f"t{i}" for i in range(300)]
    texts = [edited(words, [pick.randrange(i + 5, i + 55) for i in range(0, 300, 60)], f"f{n}") for n in range(600)]
    compared, verified = [], module.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(module, "verified", counted)
    near_duplicates(frame(texts)).collect()
    assert len(compared) == 1 or sum(compared[1:]) < len(texts), compared  # the first are a few for each text


def test_odd_sketches_differ_in_no_more_bits_than_sets_differ_in_shingles():
    pick = np.random.default_rng(4)
    for size in (0, 1, 30, 2000):
        shared, left, right = (pick.integers(0, 2**63, n, np.uint64) for n in (500, size, size // 3))
        both = [np.concatenate([shared, own]) for own in (left, right)]
        x, y = odd_sketch(np.repeat([0, 1], [len(b) for b in both]), np.concatenate(both), 2).reshape(2, -1)
        assert min(size, 25) <= np.bitwise_count(x ^ y).sum() <= len(left) + len(right)
