import random
import time

import corpus_pipeline
from keyflow.llm import fm_index, html, language, near_duplicates, quality

WORDS = {
    "en": "the river that runs with three white things there and when they think about every other place".split(),
    "de": "der fluss durch zwischen schnell nicht auch wissen schon über große zeit jeder andere ort damit".split(),
}


def corpus(spark, folder):
    """Made-up documents of two languages: a copy, a near copy, a shared passage, one without letters, a null and an empty text."""
    pick = random.Random(8)
    prose = lambda lang, n: " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "s", "en", "ly", "er"]) for _ in range(n))
    rows = [(lang, prose(lang, pick.randrange(60, 200))) for lang in ("en", "de") * 60]
    passage = prose("en", 60)
    rows[10:12] = [("en", f"{prose('en', 80)} {passage} {prose('en', 50)}") for _ in range(2)]
    rows += [rows[0], ("en", rows[2][1] + " end"), ("en", "12 34 !?"), ("en", None), ("de", "")]
    docs = [(i, t, lang, ["web", "books", None][i % 3], len(t or "")) for i, (lang, t) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder, rows, passage


def test_stages_remove_what_they_should_and_the_report_adds_up(spark, scratch_dir):
    folder, rows, passage = corpus(spark, scratch_dir)
    kept = [docs.toPandas() for _, docs in corpus_pipeline.kept_documents(spark, folder)]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert all(sorted(k.columns) == sorted(columns) for k in kept)
    assert set(kept[0].doc_id) - set(kept[1].doc_id) == {122, 123, 124}
    assert {120, 121} & set(kept[2].doc_id) and not {120, 121} & set(kept[3].doc_id)
    texts = dict(zip(kept[4].doc_id, kept[4].text))
    assert passage in texts[10] and passage not in texts[11]
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed.doc_id) == set(texts)
    report = corpus_pipeline.report(spark, folder).toPandas()
    assert report.documents_removed.sum() == len(rows) - len(texts) and (report.documents_removed >= 0).all()
    left = sum(len(t.split()) for t in texts.values())
    assert report[report.stage_number == 1].tokens.sum() - report.tokens_removed.sum() == left


def test_the_report_counts_what_a_stage_keeps_once(spark, frame, monkeypatch):
    docs = frame(["a b c", "d e", "f", None])
    kept = [("input", docs), *((name, docs.where(f"doc_id < {n}")) for (name, _), n in zip(corpus_pipeline.STAGES, (3, 2, 2, 0)))]
    monkeypatch.setattr(corpus_pipeline, "kept_documents", lambda *_: iter(kept))
    report = corpus_pipeline.report(spark, "")
    assert report._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 5
    assert [tuple(r)[1:] for r in report.orderBy("stage_number").collect()] == [
        (1, "language identification", 4, 6, 1, 0), (2, "quality rules", 3, 6, 1, 1),
        (3, "near-duplicate removal", 2, 5, 0, 0), (4, "repeated-passage removal", 2, 5, 2, 5)]


def test_stages_keep_columns_named_like_their_own(spark, frame):
    text = " ".join(f"{w}{i}" for i in range(12) for w in WORDS["en"][:8])
    docs = frame([text, text, None]).selectExpr("*", "1 as found", "2 as ROW_HASH", "3 as text_left", "4 as row")
    for stage in (quality.keep_good, near_duplicates.one_of_each, fm_index.without_passages,
                  lambda d: language.relabel(d, language.learn(d))):
        out = stage(docs)
        assert out.columns == docs.columns
        assert {(r.found, r.ROW_HASH, r.text_left, r.row) for r in out.collect()} <= {(1, 2, 3, 4)}


def test_every_label_is_learned_within_the_bound(frame, monkeypatch):
    monkeypatch.setattr(language, "ALL_CHARACTERS", 3000)
    monkeypatch.setattr(language, "CrossParser", lambda samples: samples)
    learned = language.learn(frame([chr(0x4E00 + i) * 500 for i in range(300)], [f"l{i}" for i in range(300)]))
    assert len(learned) == 300 and sum(map(len, learned.values())) <= 3000


def test_time_for_a_page_grows_with_its_length():
    def seconds(page):
        start = time.process_time()
        html.parse(page).text(None)
        return time.process_time() - start

    for make in (lambda n: "<p>text</p><" + "a" * n, lambda n: "<div>" * n + "<p>deep text</p>"):
        assert seconds(make(16_000)) < 12 * seconds(make(4_000)) + 0.2
    assert html.parse("<div>" * 5000 + "<p>deep text</p>").text(None) == "deep text"
