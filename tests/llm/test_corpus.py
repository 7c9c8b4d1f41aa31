import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.llm import language, language_model, near_duplicates, packing, search

WORDS = {
    "en": "the river that runs with three white things there and when they think".split(),
    "de": "der fluss durch zwischen schnell nicht auch wissen schon über große zeit".split(),
}


def prose(pick, words, n):
    return " ".join(pick.choice(words) for _ in range(n))


def vocabulary(pick, n):
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 8))) for _ in range(n)]


def test_held_out_languages_are_found(frame):
    pick = random.Random(1)
    langs = ["en", "de"] * 60
    texts = [prose(pick, WORDS[lang], 30) for lang in langs]
    rows = {r.doc_id: r for r in language.identify_held_out(
        frame([*texts, None, "", "12 !?", "日本", texts[0]], [*langs, "en", None, "en", "en", "en"])).collect()}
    assert all(rows[i].lang_pred == lang for i, lang in enumerate(langs))
    assert [rows[i].lang_pred for i in (120, 121, 122)] == ["und"] * 3
    assert rows[123].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())


def test_without_labels_every_language_is_unknown(frame):
    assert {r.lang_pred for r in language.identify_held_out(frame(["a text"], [None])).collect()} == {"und"}


def test_every_sampled_document_has_a_share_in_what_is_learned(frame, monkeypatch):
    monkeypatch.setattr(language, "CrossParser", lambda samples: samples)
    texts = [chr(ord("a") + i) * (5000 if i % 2 else 20) for i in range(20)]
    sample = language.learn(frame(texts), characters=1000)["en"]
    assert {c: sample.count(c) for c in set(sample) - {"\n"}} == {t[0]: 80 if len(t) > 80 else 20 for t in texts}


def test_phrases_are_the_longest_matches():
    parser = language.CrossParser({"x": "abcab", "y": "zzz"})
    data = "abca cabz".encode()
    import numpy as np
    letters = parser.classes()[np.frombuffer(data, np.uint8)]
    # " abca" + " "; " " + "cab" + "z" + " "
    assert parser.phrases(letters, np.array([0, 5]), np.array([4, 9]))[:, 0].tolist() == [2, 4]


def test_sequences_are_gapless_and_full(frame):
    pick = random.Random(4)
    texts = [prose(pick, vocabulary(pick, 50), pick.randrange(1, 900)) for _ in range(120)] + [None, "", "a<|endoftext|>b"]
    rows = packing.pack(frame(texts).coalesce(1), size=256).collect()
    encode = packing.byte_encoding(packing.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken").encode
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(documents[i], key=lambda r: r.piece)
        assert [t for r in pieces for t in r.ids] == [*encode(text or "", allowed_special="all"), packing.END]
        assert all(r.length == 256 for r in pieces[1:]) and pieces[0].start == 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 2


def test_input_sorted_by_length_fills_sequences(frame):
    """Documents of a bit over half a sequence need the short ones, which stand in other partitions."""
    texts = ["a " * 150] * 200 + ["a " * 102] * 200
    docs = frame(texts).repartitionByRange(4, "doc_id")
    rows = packing.pack(docs, size=256).collect()
    assert len({r.sequence_id for r in rows}) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_classes_equal_the_components_of_all_similar_pairs(frame):
    pick = random.Random(6)
    words, texts = vocabulary(pick, 900), [None, "", " ", "two words", "two words", "other words"]
    for _ in range(25):
        base = [pick.choice(words) for _ in range(pick.randrange(40, 250))]
        for _ in range(pick.randrange(1, 5)):
            copy = list(base)
            for _ in range(pick.randrange(0, 3)):
                copy[pick.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]) and a:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(frame(texts)).collect()}
    assert got == dict(enumerate(root))
    assert near_duplicates.one_of_each(frame(texts)).count() == len(set(root))


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.root for r in near_duplicates.components(edges).where("node < 50").collect()} == {0}


def test_best_documents_equal_a_full_scan(frame):
    pick = random.Random(8)
    words = vocabulary(pick, 120)
    texts = [prose(pick, words, pick.randrange(1, 60)) for _ in range(200)] + [None, "", "unseen"]
    texts[50:60] = [texts[40]] * 10
    counts = [Counter((t or "").split()) for t in texts]
    df = Counter(w for c in counts for w in c)
    size = [sum(c.values()) for c in counts]
    mean, n = sum(size) / len(size), len(texts)
    share = lambda i, w: counts[i][w] / (counts[i][w] + 1.2 * (0.25 + 0.75 * size[i] / mean))
    idf = {w: math.log(1 + (n - k + 0.5) / (k + 0.5)) for w, k in df.items()}
    found = defaultdict(list)
    for r in search.similar_documents(frame(texts), F.col("doc_id") % 20 == 0, k=5).orderBy("rank").collect():
        found[r.query_id].append((r.doc_id, r.score))
    for q in range(0, n, 20):
        asked = [w for w in counts[q] if df[w] > 1]
        every = sorted(((-sum(2.2 * idf[w] * share(i, w) for w in asked), i) for i in range(n)
                        if i != q and any(w in counts[i] for w in asked)))[:5]
        assert len(found[q]) == len(every)
        assert all(abs(score + want) < 1e-9 for (_, score), (want, _) in zip(found[q], every)), q


def test_documents_that_share_only_common_words_of_a_long_text_are_found(frame):
    rare, common = [f"rare{i}" for i in range(30)], [f"common{i}" for i in range(8)]
    texts = [" ".join(rare + common), " ".join(rare)] + [" ".join(common)] * 12
    found = search.similar_documents(frame(texts), F.col("doc_id") == 0, k=10).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [1, *range(2, 11)]


def test_blocks_of_queries_and_shards_give_the_same_results(frame, monkeypatch):
    pick = random.Random(10)
    words = vocabulary(pick, 100)
    docs = frame([prose(pick, words, pick.randrange(1, 40)) for _ in range(150)])
    whole = search.similar_documents(docs, F.lit(True), k=3).collect()
    monkeypatch.setattr(search, "SHARD_BYTES", 5000)
    monkeypatch.setattr(search, "BLOCK_WORDS", 700)
    assert sorted(search.similar_documents(docs, F.lit(True), k=3).collect()) == sorted(whole)


def test_pruned_search_equals_whole_sums_and_scores_few_texts(monkeypatch):
    pick = random.Random(12)
    words = vocabulary(pick, 3000)
    texts = [" ".join(words[min(int(pick.expovariate(0.004)), 2999)] for _ in range(pick.randrange(5, 60))) for _ in range(1500)]
    texts += [texts[3]] * 40 + [texts[7] + " more"] + [""] * 3
    row = search.index_shard(pa.table({"doc_id": range(len(texts)), "text": texts}))
    types = {"copies": "<u4", "df": "<u4", "places": "<u4", "counts": "<u4", "by_text": "<u4"}
    shard = search.Shard({c: np.frombuffer(row[c][0].as_buffer(), types.get(c, "<i8")) for c in row.column_names}, 30.0)
    scored = []
    whole = search.Shard.scores
    monkeypatch.setattr(search.Shard, "scores", lambda self, docs: scored.append(len(docs)) or whole(self, docs))
    for query in range(0, len(texts), 20):
        asked = np.unique(shard.text_words[np.isin(shard.text_words, pick.sample(range(len(shard.words)), 60))])
        idf = np.log(1 + len(texts) / shard.df[asked])
        shard.weights[asked] = idf
        every = np.repeat(whole(shard, np.arange(len(shard.copies))), shard.copies)
        shard.weights[asked] = 0
        want = sorted((-s, i) for s, i in zip(every.tolist(), shard.ids.tolist()) if i != query and s > 0)[:10]
        ids, scores = shard.best(query, asked, idf, 10)
        assert list(zip((-scores).tolist(), ids.tolist())) == want
    assert np.mean(scored) < len(shard.copies) / 10


def test_probabilities_equal_a_plain_kneser_ney_model(frame):
    pick = random.Random(9)
    words = vocabulary(pick, 60)
    texts = [prose(pick, words[:pick.randrange(5, 60)], pick.randrange(1, 80)) for _ in range(90)] + [None, "", "UNSEEN word"]
    end = "</end>"
    tokens = [[*(t or "").lower().split(), end] for t in texts]
    train = [t for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 5 != 1]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([end, *t], t))
    before = Counter(b for _, b in pairs)
    kinds = lambda c: [sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]
    cut_pair, cut_word = ([0, *language_model.discounts(kinds(c))] for c in (pairs, before))
    spare = sum(cut_word[min(c, 3)] for c in before.values()) / len(pairs)

    def p(a, b):
        word = max(before[b] - cut_word[min(before[b], 3)], 0) / len(pairs) + spare / (len(count) + 1)
        free = sum(cut_pair[min(c, 3)] for (x, _), c in pairs.items() if x == a) / count[a] if count[a] else 1
        return max(pairs[a, b] - cut_pair[min(pairs[a, b], 3)], 0) / max(1, count[a]) + free * word

    assert abs(sum(p(words[0], w) for w in count) + p(words[0], "never seen") - 1) < 1e-9
    total = sum(count.values())
    for r in language_model.score_held_out(frame(texts)).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in count for w in t), total)
        assert abs(r.score - sum(math.log10(p(a, b)) for a, b in zip([end, *t], t))) < 1e-6
        assert abs(r.base_score - sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t)) < 1e-6


def test_no_rows(frame):
    none = frame(["x"]).limit(0)
    for job in (language.identify_held_out, packing.pack, near_duplicates.near_duplicates, language_model.score_held_out,
                lambda docs: search.similar_documents(docs, F.lit(True))):
        assert job(none).count() == 0
