"""Stateful incremental ingestion: a poller that stores its high-water mark,
and an idempotent merge of polled rows into a target table.

All state lives in folders the caller names (on a shared file system);
everything is written by Spark, so it works the same on local disk, HDFS or
object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sinks.topics import write_numbered
from keyflow.sinks.stored import StoredTable
from keyflow.sources.jdbc import TableSource, incrementing_poll, next_increment_mark, timestamp_poll

POLL_LOG_SCHEMA = "poll bigint, high_micros bigint, state string, attempt string, rows bigint, null_cursors bigint"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(moment: dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone is local, as Spark returns it."""
    return (moment.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class TimestampPoller:
    """Runs successive timestamp polls of a table, each covering
    ``[low, high)`` with ``high = start + k * step``.

    A record in the poll log names the range of a poll before it writes
    anything, with the number of rows whose cursor is null: these are never
    polled. Each attempt writes to a folder of its own. Then a second record
    commits it, naming that folder: its ``high`` is the stored high-water mark. A new poller over the same folders continues after the
    last committed poll; what an interrupted attempt wrote is never read.

    With ``order`` the rows also get an ``offset``: polls follow each other, and
    a poll's rows stand in that order. Only the new rows are sorted.
    """

    def __init__(self, spark: SparkSession, source: TableSource, cursor: str, state_dir: str,
                 output_dir: str, start: dt.datetime, step_seconds: int,
                 transform: Callable[[DataFrame], DataFrame] | None = None, order: list[str] | None = None):
        self.spark, self.source, self.cursor = spark, source, cursor
        self.log_path = f"{state_dir.rstrip('/')}/polls"
        self.output_dir = output_dir.rstrip("/")
        self.start, self.step = start, dt.timedelta(seconds=step_seconds)
        self.transform = transform or (lambda df: df)
        self.order = order

    def log(self) -> DataFrame:
        if not _path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], POLL_LOG_SCHEMA)
        return self.spark.read.schema(POLL_LOG_SCHEMA).parquet(self.log_path)

    def committed(self) -> DataFrame:
        return self.log().where("state = 'committed'")

    def _record(self, *entry) -> None:
        self.spark.createDataFrame([entry], POLL_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def high_water_mark(self) -> tuple[int, dt.datetime | None]:
        """(last committed poll, its high in UTC) or (0, None) before the first poll."""
        row = self.committed().agg(F.max(F.struct("poll", "high_micros")).alias("m")).first()["m"]
        return (0, None) if row is None else (row["poll"], EPOCH + dt.timedelta(microseconds=row["high_micros"]))

    def poll_once(self) -> int:
        """Run the next poll; returns its number."""
        k, low = self.high_water_mark()
        k += 1
        high = self.start + self.step * k
        table = self.source.read(self.spark)
        rows = self.transform(timestamp_poll(table, self.cursor, low, high))
        attempt = f"poll={k}/attempt={uuid.uuid4().hex}"
        unseen = table.where(F.col(self.cursor).isNull()).count()
        self._record(k, micros(high), "started", attempt, None, unseen)
        path = f"{self.output_dir}/{attempt}"
        if self.order:
            write_numbered(rows, path, self.order, first=self.committed().agg(F.sum("rows")).first()[0] or 0)
        else:
            rows.write.parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).count()
        self._record(k, micros(high), "committed", attempt, written, unseen)
        return k

    def output(self) -> DataFrame:
        """The rows of all committed polls, with their ``poll``."""
        attempts = [r.attempt for r in self.committed().where("rows > 0").select("attempt").collect()]
        if not attempts:
            rows = self.transform(self.source.read(self.spark)).limit(0)
            if self.order:
                rows = rows.withColumn("offset", F.lit(None).cast("bigint"))
            return rows.withColumn("poll", F.lit(None).cast("bigint"))
        rows = self.spark.read.option("basePath", self.output_dir).parquet(*(f"{self.output_dir}/{a}" for a in attempts))
        return rows.withColumn("poll", F.col("poll").cast("bigint")).drop("attempt")

    def run_until(self, cursor_max: dt.datetime, max_polls: int | None = None) -> int:
        """Poll until a poll's high exceeds ``cursor_max`` (or ``max_polls``
        polls ran in this call); returns the last committed poll."""
        done = 0
        k, high = self.high_water_mark()
        while (high is None or micros(high) <= micros(cursor_max)) and (max_polls is None or done < max_polls):
            k = self.poll_once()
            _, high = self.high_water_mark()
            done += 1
        return k


class IncrementingPoller:
    """Polls a table for rows whose ``column`` exceeds the largest value seen so far.

    The rows of a poll and the new mark are stored in one step, so a poll that
    stops midway is simply run again.
    """

    def __init__(self, spark: SparkSession, source: TableSource, column: str, output_dir: str):
        self.spark, self.source, self.column = spark, source, column
        self.stored = StoredTable(spark, output_dir)

    def poll_once(self) -> int | None:
        """Run the next poll; returns the mark after it."""
        after, state = self.stored.state()
        mark = state.get("mark")
        written = self.stored.write(incrementing_poll(self.source.read(self.spark), self.column, mark))["all"]
        mark = next_increment_mark(self.spark.read.schema(self.source.schema).parquet(f"{self.stored.folder}/{written}"), self.column, mark)
        self.stored.commit(after, {**state["parts"], f"poll-{after + 1}": written}, mark=mark)
        return mark

    def output(self) -> DataFrame | None:
        """The rows of all polls."""
        return self.stored.read()


def upsert_buckets(table: StoredTable, changes: DataFrame, key: str, version: str, buckets: int = 64) -> set[str]:
    """Merge ``changes`` into a stored table by ``key``, as :func:`merge_upsert` does.

    Keys are dealt into buckets. Only buckets that hold a changed key are read
    and replaced, all in one step; returns them.
    """
    after, state = table.state()
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    touched = [str(r[0]) for r in changes.select(bucket).distinct().collect()]
    merged = merge_upsert(table.read(touched), changes, key, version)
    parts = table.write(merged.withColumn("bucket", bucket).repartition("bucket"), by="bucket")
    table.commit(after, {**state["parts"], **parts})
    return set(parts)


def merge_upsert(target: DataFrame | None, changes: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``changes`` into ``target`` by ``key``: a change replaces the
    row when its ``version`` is at least the row's.  Applying the same
    changes again gives the same rows."""
    ch = changes.withColumn("__applied", F.lit(1))
    both = ch if target is None else target.withColumn("__applied", F.lit(0)).unionByName(ch)
    cols = [c for c in changes.columns]
    merged = both.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(version), F.col("__applied"))).alias("w"))
    return merged.select("w.*")


def upsert_table(spark: SparkSession, changes: DataFrame, target_dir: str, key: str, version: str) -> str:
    """Merge ``changes`` into the versioned table at ``target_dir``: the
    merge is written as the next version folder, so readers of the current
    version are never disturbed.  Returns the new version's path."""
    target_dir = target_dir.rstrip("/")
    current = latest_version(spark, target_dir)
    target = spark.read.parquet(f"{target_dir}/version={current}") if current is not None else None
    nxt = 0 if current is None else current + 1
    path = f"{target_dir}/version={nxt}"
    merge_upsert(target, changes, key, version).write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, target_dir: str) -> int | None:
    if not _path_exists(spark, target_dir):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
                if s.getPath().getName().startswith("version=") and
                fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(versions) if versions else None
