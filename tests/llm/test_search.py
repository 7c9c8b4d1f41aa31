import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.llm import search


def test_indexing_a_shard_takes_little_more_memory_than_its_index():
    pick = np.random.default_rng(1)
    texts = pa.table({"doc_id": range(20_000), "text": [" ".join(map(str, pick.zipf(1.2, 300) % 100_000)) for _ in range(20_000)]})
    tracemalloc.start()
    index = search.index_shard(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7 * index.nbytes


def test_indexes_do_not_pass_through_the_rows_of_the_search(frame, capsys):
    """A row with a whole index, or several in one batch, would take many times its size in memory."""
    found = search.similar_documents(frame([f"one two three{i}" for i in range(30)]), F.lit(True), k=2)
    assert found.count() == 60
    found.explain("simple")
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "binary" not in plan and "places" not in plan


def test_a_shard_returns_only_texts_that_reach_what_earlier_ones_have():
    """Else the rows and exact scores grow with the number of shards times that of queries."""
    def shard(texts):
        row = search.index_shard(pa.table({"doc_id": range(len(texts)), "text": texts}))
        return search.Shard({c: np.frombuffer(row[c][0].as_buffer(), search.TYPES[c]) for c in row.column_names}, 4.0)

    near, far = shard([f"red green blue n{i}" for i in range(300)]), shard([f"red f{i} g{i} h{i}" for i in range(299)] + ["red green blue x"])
    terms = near.words[near.df == 300]
    asked = {"queries": np.array([-1]), "lengths": np.array([3]), "of": np.arange(3), "terms": terms, "idf": np.ones(3)}
    query, text, score = search.likely_texts(near, asked, np.zeros(1), 10)
    assert len(text) == 300  # all score the same
    least = search.reached(query, score, 1, 10)
    text = search.likely_texts(far, asked, least, 10)[1]
    assert far.ids[far.documents[text]].tolist() == [299]
