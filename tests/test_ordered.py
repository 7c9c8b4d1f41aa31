"""The sliced prefix operator against a brute force, with one very hot key."""

import random

import pandas as pd
from pyspark.sql import functions as F

from keyflow.operators.ordered import Prefix, offset_slice, prefix_before, running_count


def _rows():
    rnd = random.Random(11)
    rows = []
    for off in range(9000):
        # a third of all rows belong to one key; values are sometimes null
        key = "hot" if off % 3 == 0 else f"k{rnd.randrange(500)}"
        val = None if rnd.random() < 0.2 else rnd.randrange(1000)
        rows.append((key, off, val))
    rows.append((None, 9000, 5))
    return rows


def test_prefixes_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, offset bigint, v int").repartition(7)
    out = prefix_before(df, ["key"], ["offset"], offset_slice("offset", 64), [
        Prefix("n_before", "count"), Prefix("sum_before", "sum", F.col("v")),
        Prefix("max_before", "max", F.col("v")), Prefix("last_before", "last", F.col("v"))]).toPandas()
    pdf = pd.DataFrame([r for r in rows if r[0] is not None], columns=["key", "offset", "v"]).sort_values("offset")
    exp = {}
    for key, g in pdf.groupby("key"):
        n, total, best, last = 0, None, None, None
        for off, v in zip(g.offset, g.v):
            exp[off] = (n, total, best, last)
            n += 1
            if not pd.isna(v):
                total = (total or 0) + int(v)
                best = int(v) if best is None else max(best, int(v))
                last = int(v)
    assert len(out) == len(exp)
    norm = (lambda x: None if pd.isna(x) else int(x))
    for r in out.itertuples():
        assert (int(r.n_before), norm(r.sum_before), norm(r.max_before), norm(r.last_before)) == exp[r.offset]


def test_running_count_spreads_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, offset bigint, v int")
    out = running_count(df, ["key"], ["offset"], offset_slice("offset", 64)).where("key = 'hot'")
    counts = [r["count"] for r in out.orderBy("offset").collect()]
    assert counts == list(range(1, 3001))
    # no slice of the hot key holds more than the slice width
    biggest = df.where("key = 'hot'").groupBy(F.floor(F.col("offset") / 64)).count().agg(F.max("count")).first()[0]
    assert biggest <= 64


def test_copies_count_once(spark):
    rows = [(*r, r[1] % 2) for r in _rows()]
    schema = "key string, offset bigint, v int, partition int"
    prefixes = [Prefix("n", "count"), Prefix("s", "sum", F.col("v")), Prefix("m", "max", F.col("v")), Prefix("l", "last", F.col("v"))]
    once = prefix_before(spark.createDataFrame(rows, schema), ["key"], ["offset"], offset_slice("offset", 64), prefixes)
    copied = spark.createDataFrame(rows + rows[::5] + rows[::15], schema).repartition(7)
    got = prefix_before(copied, ["key"], ["offset"], offset_slice("offset", 64), prefixes, ["partition", "offset"])
    assert got.columns == once.columns
    assert sorted(got.collect(), key=lambda r: r.offset) == sorted(once.collect(), key=lambda r: r.offset)
