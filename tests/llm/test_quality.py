import math
from collections import Counter

import os
import sentencepiece

from keyflow.llm.quality import quality

WORDS = "the river runs past a small town where people trade fish bread and old books every morning before rain".split()
CLEAN = " ".join(WORDS[i * 7 % 19] + " " + WORDS[(i * i + 3) % 19] for i in range(19))


def plain(text):
    """Base statistics, counted one by one."""
    spaces = " \t\n\v\f\r"
    split = lambda s: "".join(" " if c in spaces else c for c in s).split(" ")
    words = [w for w in split(text or "") if w]
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if any(w for w in split(line)):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, copies, len(repeated), failed


def test_base_statistics_equal_plain_counts(frame):
    texts = [CLEAN, None, "", "\n\n \t", "a\na\n a\na", "x y\nx y\r\nx y\n\n", "é # | über da", (CLEAN + "\n") * 3,
             "word " * 50, "one two three four five six seven eight " * 2 + CLEAN, CLEAN, "z" * 40000]
    rows = {r.doc_id: r for r in quality(frame(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert not (r.base_failed and r.kept)


def test_token_statistics_equal_the_library(frame):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = CLEAN + " ☃☃ naïve"
    ids = [i for w in text.split() for i in model.encode(w)]
    r = quality(frame([text])).first()
    shares = [n / len(ids) for n in Counter(ids).values()]
    assert r.n_tokens == len(ids) and r.n_byte_tokens == sum(model.is_byte(i) for i in ids)
    assert abs(r.token_entropy + sum(p * math.log2(p) for p in shares)) < 1e-9


def test_strewn_symbols_and_shouting_are_rejected_and_prose_is_kept(frame):
    noisy = " ".join(w + "###" for w in CLEAN.split())
    shouted = " ".join(w.upper() + "!!" for w in CLEAN.split())
    kept = {r.doc_id: r.kept for r in quality(frame([CLEAN, noisy, shouted, CLEAN], ["en", "en", "en", None])).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: True}
