"""Bounded-memory summaries of large topics."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(col: str, counters: int):
    """Per-task Misra-Gries summary, fed Arrow batch by batch.

    Each batch is counted exactly (vectorized), merged into the running
    summary, and when more than ``counters`` items remain the (counters+1)-th
    largest count is subtracted from all and non-positive ones are dropped.
    This is the mergeable-summary reduction: an item's estimate undercounts
    by at most n / (counters + 1) and never overcounts.  The task's item total
    is emitted as a row with a null item.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            vc = pdf[col].value_counts(dropna=True)
            n += int(vc.sum())
            summary = summary.add(vc, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"item": pd.Series(list(summary.index) + [None], dtype=object),
                            "est": pd.Series(list(summary.values) + [n], dtype="int64")})
    return run


def frequent_items(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items whose frequency is at least ``support`` of all items, with
    estimated counts, in memory bounded by ``1/error`` counters per task.

    Guarantees (N = number of non-null items, c = exact count, e = estimate):
    every item with c >= support*N is returned, none with
    c < (support-error)*N is, and c - error*N <= e <= c.  Summaries of all
    tasks are summed by item (at most ``1/error`` rows per task cross the
    shuffle), so the error bound holds for the whole input.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    counters = math.ceil(1 / error)
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("est", T.LongType())])
    summaries = df.select(F.col(col).cast("string").alias(col)).mapInPandas(
        _misra_gries(col, counters), schema)
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"))
    total = summaries.where(F.col("item").isNull()).agg(F.sum("est").alias("n"))
    threshold = (F.lit(support - error) * total.scalar())
    return (merged.where(F.col("item").isNotNull() & (F.col("est") >= threshold))
            .select(F.col("item"), F.col("est").cast("bigint").alias("est")))
