import regex

# Java's \w under UNICODE_CHARACTER_CLASS, as a brute-force tokenizer.
_NON_WORD = regex.compile(r"[^\p{Alphabetic}\p{Mn}\p{Me}\p{Mc}\p{Nd}\p{Pc}\p{Join_Control}]+")


def brute_tokens(line):
    if line is None:
        return None
    low = line.lower()
    if low == "":
        return [""]
    parts = _NON_WORD.split(low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_frequent_items_error_bound_with_few_counters(spark):
    from keyflow.operators.sketches import frequent_items
    import random
    rnd = random.Random(7)
    items = [f"w{min(int(rnd.paretovariate(1.2)), 500)}" for _ in range(20000)]
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(4)
    got = frequent_items(df, "item", support=0.05, error=0.01).toPandas().set_index("item")["est"]
    from collections import Counter
    truth = Counter(items)
    n = len(items)
    assert {w for w, c in truth.items() if c >= 0.05 * n} <= set(got.index)
    for w, e in got.items():
        assert truth[w] - 0.01 * n <= e <= truth[w]
