"""Streaming jobs over topic folders (Parquet files arriving over time).

Redelivered copies: a Kafka source delivers each offset once per query, but
topic dumps may hold copies in different files.  ``dedupe`` removes them
exactly (state: one entry per record); turn it off for sources that deliver
each offset once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.labels import java_concat, pair_label, print_line
from keyflow.operators.frames import bad_records, decode_frames, good_records
from keyflow.operators.joins import stream_interval_join
from keyflow.operators.tables import latest_by_key
from keyflow.plans.users import action_lines, print_lines
from keyflow.plans.words import count_words, serialize_counts, tokens
from keyflow.sources.registry import Registry
from keyflow.sources.topics import FRAMES_SCHEMA, RECORD_ID, TEXT_LINES_SCHEMA, USER_LOG_SCHEMA, read_stream


def _dedupe(df: DataFrame, dedupe: bool) -> DataFrame:
    return df.dropDuplicates(RECORD_ID) if dedupe else df


def _start(writer, name: str, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- word count ---------------------------------------------------------------------

def word_counts_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None,
                       glob: str | None = None, dedupe: bool = True) -> DataFrame:
    """The running count table of a text topic, as a streaming aggregate."""
    lines = read_stream(spark, topic_dir, TEXT_LINES_SCHEMA, max_files_per_trigger, glob)
    return count_words(tokens(_dedupe(lines, dedupe)))


def publish_word_counts(spark: SparkSession, topic_dir: str, output_dir: str, checkpoint: str,
                        name: str = "word_count", max_files_per_trigger: int | None = None,
                        glob: str | None = None, available_now: bool = True,
                        processing_time: str | None = "10 seconds",
                        print_label: str | None = None, **dedupe) -> StreamingQuery:
    """Run the word count and publish every micro-batch's count updates to
    an output topic: ``word, count, key_bytes`` (UTF-8 word),
    ``value_bytes`` (8-byte big-endian count), partitioned by ``batch_id``.

    Each batch overwrites only its own partition, so a batch replayed after
    a failure replaces its earlier output instead of doubling it.  With
    ``print_label`` every update is also printed as ``[label]: word, count``
    on the workers.  The default trigger, ten seconds, is the commit
    interval: a word's updates within one trigger leave as one row.
    """
    counts = word_counts_stream(spark, topic_dir, max_files_per_trigger, glob, **dedupe)

    def write(batch: DataFrame, batch_id: int) -> None:
        (serialize_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_dir))
        if print_label:
            lines = batch.select(java_concat(f"[{print_label}]: ", F.col("word"), ", ", F.col("count")).alias("line"))
            _run_partitions(lines, print_partition)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, name, checkpoint, available_now, processing_time)


def word_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current count table from the published updates (latest per word)."""
    upd = spark.read.parquet(output_dir)
    return (upd.groupBy("word").agg(F.max_by("count", "batch_id").alias("count")))


def word_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """The published updates: one row per word per micro-batch in which its
    count changed."""
    return spark.read.parquet(output_dir).select("batch_id", "word", "count")


# --- user topic -------------------------------------------------------------------------

def user_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None,
                glob: str | None = None, dedupe: bool = True) -> DataFrame:
    recs = read_stream(spark, topic_dir, USER_LOG_SCHEMA, max_files_per_trigger, glob)
    return _dedupe(recs, dedupe)


def copy_to_topic(spark: SparkSession, topic_dir: str, output_dir: str, checkpoint: str,
                  name: str = "copy_stream_to_topic", available_now: bool = True, **opts) -> StreamingQuery:
    """Copy a keyed stream unchanged to another topic folder (exactly once:
    the file sink commits each batch with the checkpoint)."""
    recs = user_stream(spark, topic_dir, **opts)
    writer = recs.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, name, checkpoint, available_now, None)


def decode_to_topic(spark: SparkSession, frames_dir: str, schemas_path: str, topic: str, output_dir: str, quarantine_dir: str,
                    checkpoint: str, name: str = "decode_frames", max_files_per_trigger: int | None = None,
                    glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Decode a topic of framed Avro user records into one that the other jobs read.

    Each micro-batch reads the schema table anew, so a schema registered while
    the stream runs is used from the next one on. Records with a bad frame go
    to ``quarantine_dir`` with their bytes and the reason. A batch that is
    run again replaces what it wrote; readers of the topic that saw both
    remove the copies.
    """
    frames = read_stream(spark, frames_dir, FRAMES_SCHEMA, max_files_per_trigger, glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch, Registry.load(batch.sparkSession, schemas_path, topic), topic)
        decoded.df = decoded.df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            value = F.when(F.col("value").isNotNull(), F.struct("name")).alias("value")
            for rows, path in (
                    (good_records(decoded).select("partition", "offset", "ts", F.col("key_text").alias("key"), value, "batch_id"), output_dir),
                    (bad_records(decoded).select("partition", "offset", "ts", "key", "value", "key_status", "value_status", "batch_id"), quarantine_dir)):
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        finally:
            decoded.df.unpersist()

    return _start(frames.writeStream.foreachBatch(write), name, checkpoint, available_now, None)


def _run_partitions(df: DataFrame, action: Callable[[Iterable], None]) -> None:
    df.foreachPartition(action)


def print_partition(rows: Iterable) -> None:
    """Standard output of the worker running the partition."""
    for r in rows:
        print(r["line"])


def fan_out(spark: SparkSession, topic_dir: str, checkpoint: str,
            print_action: Callable[[Iterable], None] = print_partition,
            record_action: Callable[[Iterable], None] = print_partition,
            name: str = "stream_fan_out", available_now: bool = True, **opts) -> StreamingQuery:
    """Read the user topic once and feed every record to two sinks: the
    labelled print lines and the per-record action (``key => name``), both
    run on the workers.  Each micro-batch is cached once for both."""
    recs = user_stream(spark, topic_dir, **opts)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _run_partitions(print_lines(batch).withColumn("branch", F.lit("print")), print_action)
            _run_partitions(action_lines(batch).withColumn("branch", F.lit("foreach")), record_action)
        finally:
            batch.unpersist()

    return _start(recs.writeStream.foreachBatch(write), name, checkpoint, available_now, None)


def windowed_self_join_stream(spark: SparkSession, topic_dir: str, output_dir: str, checkpoint: str,
                              within_ms: int = 5 * 60 * 1000, state_delay: str | None = None,
                              name: str = "windowed_self_join", available_now: bool = True,
                              print_label: str | None = None, **opts) -> StreamingQuery:
    """Stream-stream self-join of the user topic: same-key pairs at most
    ``within_ms`` apart, appended once each, however late a record comes.

    That keeps every record as state.  ``state_delay`` bounds the state to so
    much event time, and then records later than that join nothing; the batch
    query ``late_record_count`` counts them.

    Pairs go to a file sink (exactly once); with ``print_label`` each
    micro-batch is instead written to its own ``batch_id`` partition
    (replays overwrite it) and every pair is also printed on the workers as
    ``[label]: key, left=..., right=...``."""
    recs = user_stream(spark, topic_dir, **opts).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    if state_delay is not None:
        recs = recs.withWatermark("ts", state_delay)
    side = recs.select(
        "key", "partition", "offset", "ts", F.col("value.name").alias("name"))
    pairs = stream_interval_join(side, side, within_ms)
    out = pairs.select("key", "left_partition", "left_offset", "right_partition", "right_offset", "ts",
                       pair_label(F.col("left_name"), F.col("right_name")).alias("value"))
    if print_label is None:
        writer = out.writeStream.format("parquet").option("path", output_dir).outputMode("append")
        return _start(writer, name, checkpoint, available_now, None)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(output_dir))
            lines = batch.select(print_line(print_label, F.col("key"), F.col("value")).alias("line"))
            _run_partitions(lines, print_partition)
        finally:
            batch.unpersist()

    return _start(out.writeStream.outputMode("append").foreachBatch(write), name, checkpoint, available_now, None)


def latest_table_stream(spark: SparkSession, topic_dir: str, output_dir: str, checkpoint: str,
                        name: str = "table_latest_by_key", available_now: bool = True, **opts) -> StreamingQuery:
    """Keep the latest-value table current as records arrive: update mode,
    each micro-batch's changed keys written as an upsert batch."""
    recs = user_stream(spark, topic_dir, **{"dedupe": False, **opts})
    table = latest_by_key(recs, keep_tombstones=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_dir))

    writer = table.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, name, checkpoint, available_now, None)


def count_by_key_stream(spark: SparkSession, topic_dir: str, output_dir: str, checkpoint: str,
                        name: str = "count_by_key", available_now: bool = True, **opts) -> StreamingQuery:
    """Keep the all-time record count per key current as records arrive
    (update mode): each micro-batch writes the keys whose count changed."""
    from keyflow.operators.tables import count_by_key

    counts = count_by_key(user_stream(spark, topic_dir, **opts))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_dir))

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, name, checkpoint, available_now, None)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The count table kept by :func:`count_by_key_stream` (latest per key)."""
    upd = spark.read.parquet(output_dir)
    return upd.groupBy("key").agg(F.max_by("count", "batch_id").alias("count"))


def current_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Live keys of the table kept by :func:`latest_table_stream`."""
    upd = spark.read.parquet(output_dir)
    cols = [c for c in upd.columns if c != "batch_id"]
    latest = upd.groupBy("key").agg(F.max_by(F.struct(*cols), "batch_id").alias("w")).select("w.*")
    return latest.where(F.col("value").isNotNull())


def stream_table_enrich_stream(spark: SparkSession, topic_dir: str, table_topic_dir: str, output_dir: str,
                               checkpoint_dir: str, print_action: Callable[[Iterable], None] | None = print_partition,
                               name: str = "stream_table_enrich", available_now: bool = True,
                               **opts) -> list[StreamingQuery]:
    """The enrichment pipeline as two named streams: the user topic is
    copied to a table topic, and that topic is read as the latest-value
    table each record is joined to (the key's preceding record).  Joined
    records are written per micro-batch (``left_name``, ``right_name``,
    ``value = left=..., right=...``) and, with ``print_action``, printed on
    the workers as ``key => kskt=>value``.  Each stream keeps its own
    checkpoint below ``checkpoint_dir``; rerunning both continues from them.
    """
    from keyflow.plans.users import enrich_print_lines
    from keyflow.streaming.stateful import previous_value_stream

    copy = copy_to_topic(spark, topic_dir, table_topic_dir, f"{checkpoint_dir}/copy", name=f"{name}_copy",
                         available_now=available_now, **opts)
    if available_now:
        copy.awaitTermination()
    # The copy topic is read without a per-trigger file cap: each copy batch
    # lands as several files, and a key's records must arrive in order.
    table_side = read_stream(spark, table_topic_dir, USER_LOG_SCHEMA)
    joined = previous_value_stream(table_side).withColumn(
        "value", pair_label(F.col("left_name"), F.col("right_name")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(output_dir))
            if print_action is not None:
                _run_partitions(enrich_print_lines(batch), print_action)
        finally:
            batch.unpersist()

    writer = joined.writeStream.outputMode("append").foreachBatch(write)
    return [copy, _start(writer, name, f"{checkpoint_dir}/join", available_now, None)]
