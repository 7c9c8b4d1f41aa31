"""Database tables as sources: bulk scans, incremental polls and their cursor.

A :class:`TableSource` is a table as a JDBC scan sees it now.  It reads over
JDBC (parallel, range-partitioned on a numeric column) or, where the table
has been exported, from a Parquet snapshot with the same columns.  Poll
predicates are plain DataFrame filters on the un-cast cursor column, so they
reach the database (JDBC ``PushedFilters``) or the Parquet row-group
statistics.

Incremental ingestion is one batch job per poll: rows with
``low <= cursor < high``; rows whose cursor is null never match; deletes and
versions overwritten between polls are not seen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.sources.topics import read_table


@dataclass
class TableSource:
    name: str
    schema: T.StructType
    url: str | None = None
    properties: dict = field(default_factory=dict)
    snapshot_path: str | None = None
    partition_column: str | None = None
    num_partitions: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.name)
            for k, v in self.properties.items():
                reader = reader.option(k, v)
            if self.partition_column and self.num_partitions > 1:
                lo, hi = self._bounds(spark)
                reader = (reader.option("partitionColumn", self.partition_column)
                          .option("lowerBound", str(lo)).option("upperBound", str(hi))
                          .option("numPartitions", str(self.num_partitions)))
            return reader.load().select(*[F.col(f.name) for f in self.schema.fields])
        if not self.snapshot_path:
            raise ValueError(f"table {self.name}: give a JDBC url or a snapshot path")
        return read_table(spark, self.snapshot_path, self.schema)

    def _bounds(self, spark: SparkSession) -> tuple[int, int]:
        q = f"(SELECT MIN({self.partition_column}) AS lo, MAX({self.partition_column}) AS hi FROM {self.name}) b"
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", q)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        row = reader.load().first()
        return int(row[0] or 0), int(row[1] or 0)


def timestamp_poll(df: DataFrame, cursor: str, low: dt.datetime | None, high: dt.datetime) -> DataFrame:
    """Rows with ``low <= cursor < high`` (``low`` None: unbounded below)."""
    cond = F.col(cursor) < F.lit(high)
    if low is not None:
        cond = cond & (F.col(cursor) >= F.lit(low))
    return df.where(cond)


def incrementing_poll(df: DataFrame, column: str, last: int | None) -> DataFrame:
    """Rows whose ``column`` exceeds ``last`` (every row when ``last`` is None)."""
    return df if last is None else df.where(F.col(column) > F.lit(last))


def next_increment_mark(polled: DataFrame, column: str, last: int | None) -> int | None:
    """The mark after an incrementing poll: the greatest value returned, or
    ``last`` when nothing was returned."""
    top = polled.agg(F.max(column).alias("m")).first()["m"]
    return last if top is None else top


def cursor_null_check(df: DataFrame, table: str, cursor: str, strict: bool = False) -> DataFrame:
    """One row: ``table_name, cursor_column, rows, null_cursor``.  Tolerant
    mode returns it; strict mode fails the job when any cursor is null."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(cursor).isNull()).alias("null_cursor"))
    out = counts.select(F.lit(table).alias("table_name"), F.lit(cursor).alias("cursor_column"),
                        "rows", "null_cursor")
    if strict:
        msg = F.concat(F.lit(f"{table}.{cursor}: "), F.col("null_cursor").cast("string"),
                       F.lit(" rows have a null cursor"))
        out = out.withColumn("null_cursor", F.when(F.col("null_cursor") > 0, F.raise_error(msg).cast("bigint"))
                             .otherwise(F.col("null_cursor")))
    return out


def poll_number(cursor: Column, start: dt.datetime, step_seconds: int) -> Column:
    """The poll of a schedule that covers a cursor value: poll k covers
    ``[start + (k-1)*step, start + k*step)``; poll 1 is unbounded below."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    since = F.unix_micros(cursor) - F.lit(int(start.timestamp() * 1_000_000))
    k = F.floor(since / F.lit(step_seconds * 1_000_000)) + 1
    return F.greatest(k, F.lit(1)).cast("bigint")


def assign_polls(df: DataFrame, cursor: str, start: dt.datetime, step_seconds: int) -> DataFrame:
    """Replay of a whole poll schedule in one pass: each row with a non-null
    cursor gets the number of the poll that emits it.  Equal to running the
    polls one by one against an unchanging table."""
    return df.where(F.col(cursor).isNotNull()).withColumn("poll", poll_number(F.col(cursor), start, step_seconds))
