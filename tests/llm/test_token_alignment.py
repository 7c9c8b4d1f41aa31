import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from keyflow.llm import token_alignment
from keyflow.llm.bpe import byte_symbols


@pytest.fixture(scope="module")
def encoders():
    """Both vocabularies by their own libraries: ids and byte pieces of a text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_symbols())}

    def pieces_a(text):
        found = a.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in found.ids]

    def pieces_b(text):
        return [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                for i in b.encode(text) for p in [b.id_to_piece(i)]]

    return pieces_a, pieces_b


def by_hand(texts, encoders):
    """Links, groups and counts by comparing the byte range of every token with every other."""
    links, shown = [], []
    for text in texts:
        a, b = ([], []) if not text else (encode(text) for encode in encoders)
        whole = b" " + (text or "").encode()
        if b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            a = b = []
        spans = [[(i, end - len(p), end) for (i, p), end in zip(x, [sum(len(q) for _, q in x[:k + 1]) for k in range(len(x))])]
                 for x in (a, b)]
        links.append(Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e))
        groups, start = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, e in x if start < e <= end) for x in spans))
            start = end
        shown.append((len(a), len(b), groups))
    holding = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (i, _), n in holding.items():
        most[i] = max(most[i], n)
    return [(n_a, n_b, len(groups), sum(found.values()), sum(n for p, n in found.items() if holding[p] == most[p[0]]),
             sum(n * holding[p] for p, n in found.items()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             ";".join(groups)) for (n_a, n_b, groups), found in zip(shown, links)]


def sample():
    pick = random.Random(5)
    words = ["the", "The", "alignment", "of", "tokens", "überall", "日本語", "🙂", "\n", "  ", "12345", "é", "don't", "<s>", "<|endoftext|>", "\t"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 25))) for _ in range(180)]
    return texts + [None, "", " ", "a▁b", "\u0000x", "\r\n", "<unk></s>", "the " * 70, *texts[:5]]


def test_links_groups_and_counts_equal_those_by_hand(frame, encoders):
    texts = sample()
    rows = sorted(map(tuple, token_alignment.align(frame(texts), keep_groups=True).collect()))
    assert rows == [(i, *found) for i, found in enumerate(by_hand(texts, encoders))]
    assert rows[183][1] == 0  # the sign that stands for a space in pieces does not come back


def test_parts_and_batches_do_not_change_the_result(frame, monkeypatch):
    docs = frame(sample())
    whole = sorted(token_alignment.align(docs).collect())
    monkeypatch.setattr(token_alignment, "PART_BYTES", 900)
    slices = token_alignment.text_slices
    monkeypatch.setattr(token_alignment, "text_slices", lambda batches: slices(batches, max_bytes=300))
    assert sorted(token_alignment.align(docs).collect()) == whole


def test_counts_of_pairs_over_the_corpus(frame):
    folder = os.environ["TOKENIZER_DIR"]
    index = token_alignment.index_pairs(frame(["the the", "the", None]), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    assert [(r.documents, r.links) for r in token_alignment.pair_counts(index).collect()] == [(2, 3)]


def test_no_rows(frame):
    assert token_alignment.align(frame(["x"]).limit(0)).count() == 0
    assert token_alignment.align(frame([None, ""])).first().n_links == 0
