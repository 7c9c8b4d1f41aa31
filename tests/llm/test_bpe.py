import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from keyflow.llm.bpe import encode_documents, round_trip

FILE = "word_bpe_49k.json"


def odd_texts():
    pick = random.Random(5)
    alphabets = ["abcdefghij klmno'", "THE quick, BROWN fox's 1234 !!??", "éèêçàœÉÈ ñ ß Σσς ½ ²", "日本語 한국어 עברית", "\t\n \x1c\x85\xa0 "]
    made = ["".join(pick.choice(pick.choice(alphabets)) for _ in range(pick.randrange(1, 300))) for _ in range(150)]
    return [*made, None, "", " ", "a<|endoftext|>b", "<|startoftext|>", "<|endof", "étude", "a" * 5000,
            "international " * 2000, "👍🏽 ok", "same", "same"]


def test_ids_and_decoded_text_equal_the_tokenizers_library(frame):
    texts = odd_texts()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    got = {r.doc_id: r for r in round_trip(frame(texts)).collect()}
    assert len(got) == len(texts)
    ids = {r.doc_id: r.ids for r in encode_documents(frame(texts)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want, text
        assert got[i].n_tokens == len(want)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        decoded = library.decode(want, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_no_rows(frame):
    assert round_trip(frame(["x"]).limit(0)).count() == 0
