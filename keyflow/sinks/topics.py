"""Batch sinks: topic folders that read back equal, text exports, actions.

A topic folder is Parquet.  Records keep their envelope columns; when a
writer publishes records that have no offsets yet, it numbers them in the
given order (per topic) with the skew-safe running count, so reading the
folder back and ordering by ``offset`` gives the publishing order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import running_count
from keyflow.session import checkpoint_root


def number_records(df: DataFrame, order: list[str], slice_col: Column, topic: str | None = None) -> DataFrame:
    """Add ``offset``: 0-based position of each record in ``order`` (per
    ``topic`` when given).  ``slice_col`` must not decrease along ``order``;
    it keeps a large topic from being numbered in one task."""
    keyed = df if topic else df.withColumn("__topic", F.lit(""))
    out = running_count(keyed, [topic or "__topic"], order, slice_col, name="__n")
    out = out.withColumn("offset", (F.col("__n") - 1).cast("bigint")).drop("__n")
    return out if topic else out.drop("__topic")


def write_numbered(df: DataFrame, path: str, order: list[str], first: int = 0) -> None:
    """Write records to a new folder with their ``offset``: their position in
    ``order``, counted from ``first``.

    The records are sorted over all tasks into a table in the shared
    checkpoint folder. One row for each of its sort ranges then says how many
    records come before that range.
    """
    spark = df.sparkSession
    staged = f"{checkpoint_root(spark)}/sorted-{uuid.uuid4().hex}"
    # the id has the number of the range in its upper bits and the place in it in the lower 33
    df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()).write.parquet(staged)
    rows = (spark.read.schema(df.schema.add("__place", "long")).parquet(staged)
            .withColumn("__range", F.shiftright("__place", 33)))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("__range").count().select(
        "__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    (rows.join(before, "__range")
     .withColumn("offset", F.lit(first) + F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)))
     .drop("__range", "__place", "__before").write.parquet(path))


def write_topic(df: DataFrame, path: str, by_topic: str | None = None, mode: str = "append") -> None:
    """Write records to a topic folder; with ``by_topic`` each record goes to
    the sub-folder of its own topic (``<path>/topic=<name>``)."""
    writer = df.write.mode(mode)
    if by_topic:
        writer = writer.partitionBy(by_topic)
    writer.parquet(path)


def write_lines(df: DataFrame, path: str, line: str = "line", order: list[str] | None = None) -> None:
    """Write one text line per row to a new folder.  With ``order`` the rows
    are globally sorted first (range partitioned, so files and lines follow
    the order)."""
    rows = df.orderBy(*order) if order else df
    rows.select(F.col(line)).write.mode("errorifexists").text(path)


def run_action(df: DataFrame, action: Callable[[Iterable], None]) -> None:
    """Run ``action`` once per partition of rows, on the workers."""
    df.foreachPartition(action)


def write_quarantine(decoded: DataFrame, path: str) -> None:
    """Write decoded frames once to a new folder, split by validity: valid records land in
    ``<path>/quarantined=false``, records with a bad key or value frame (both
    statuses kept as the reason) in ``<path>/quarantined=true``."""
    ok = F.col("key_status").isin("null", "ok") & F.col("value_status").isin("null", "ok")
    decoded.withColumn("quarantined", ~ok).write.mode("errorifexists").partitionBy("quarantined").parquet(path)
