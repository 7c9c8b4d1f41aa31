import pytest


@pytest.fixture()
def frame(spark):
    """Build a small documents table, with a column whose name results use too."""
    def build(texts, langs=None, ids=None):
        ids = range(len(texts)) if ids is None else ids
        langs = ["en"] * len(texts) if langs is None else langs
        rows = [(i, t, lang, "made up", 0) for i, t, lang in zip(ids, texts, langs)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long").repartition(3)

    return build
