"""Queries over the keyed user topic (``key STRING, value STRUCT<name STRING>``).

A record is a distinct ``(partition, offset)``; redelivered copies are equal
in every column.  A key's records share a topic partition and are ordered by
offset.  A null value is a tombstone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.labels import arrow_label, java_concat, pair_label, print_line, record_text
from keyflow.operators.joins import interval_join, interval_pair_counts
from keyflow.operators.records import filter_records as filter_op
from keyflow.operators.records import map_records as map_records_op
from keyflow.operators.records import map_values as map_values_op
from keyflow.operators.tables import (count_by_key as count_by_key_op, count_by_selector,
                                      count_changelog, latest_by_key, partition_stats, with_previous)
from keyflow.operators.windows import flag_late, key_window_counts
from keyflow.sources.topics import RECORD_ID, distinct_records, user_log

ENVELOPE = ["partition", "offset", "ts", "key", "value"]
# Label of the input stream's print sink: the name of the source processor.
SOURCE_PRINT_LABEL = "KSTREAM-SOURCE-0000000000"
JOIN_WINDOW_MS = 5 * 60 * 1000


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(user_log(spark, tables_dir))


def _live(df: DataFrame) -> DataFrame:
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


# --- reading and stateless transforms ----------------------------------------

def read_record_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user topic in the envelope, one row per record, everything verbatim."""
    return records(spark, tables_dir).select(*ENVELOPE)


def dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic dump without redelivered copies (producer retries kept)."""
    return records(spark, tables_dir).select(*ENVELOPE)


def dedupe_report(raw: DataFrame):
    """Deduplicated records plus an observation of the rows read and the
    records kept; copies removed = rows - records.  The numbers are filled
    in when the result is first computed (no extra pass over the data)."""
    from pyspark.sql import Observation
    read, kept = Observation("rows_read"), Observation("records_kept")
    counted = raw.observe(read, F.count(F.lit(1)).alias("rows"))
    out = distinct_records(counted).observe(kept, F.count(F.lit(1)).alias("records"))

    def copies_removed() -> int:
        return read.get["rows"] - kept.get["records"]

    return out, copies_removed


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, copies, offset and time range, keyless
    records and tombstones."""
    return partition_stats(user_log(spark, tables_dir))


def filter_records(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    """Records satisfying ``predicate(key, value)``; by default all pass."""
    return filter_op(records(spark, tables_dir), predicate).select(*ENVELOPE)


def _name_text(key, value):
    return value.getField("name").cast("string")


def map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key kept, value replaced by the name as text."""
    return map_records_op(records(spark, tables_dir), lambda k, v: k, _name_text).select(*ENVELOPE)


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value replaced by the name as text; a tombstone stays null."""
    return map_values_op(records(spark, tables_dir), lambda v: v.getField("name").cast("string")).select(*ENVELOPE)


def fn_field_as_string(spark: SparkSession, tables_dir: str, field: str = "name") -> DataFrame:
    """A named field of each value as text; null for tombstones."""
    return records(spark, tables_dir).select(
        "partition", "offset", F.col("value").getField(field).cast("string").alias("text"))


def fn_concat_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key => name`` and ``left=name, right=name`` with nulls printed as null."""
    name = F.col("value").getField("name")
    return records(spark, tables_dir).select(
        "partition", "offset", arrow_label(F.col("key"), name).alias("arrow"),
        pair_label(name, name).alias("pair"))


def print_lines(df: DataFrame, label: str = SOURCE_PRINT_LABEL) -> DataFrame:
    return df.select("partition", "offset",
                     print_line(label, F.col("key"), record_text("value", ["name"])).alias("line"))


def action_lines(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset",
                     arrow_label(F.col("key"), F.col("value").getField("name")).alias("line"))


def print_stream(spark: SparkSession, tables_dir: str, label: str = SOURCE_PRINT_LABEL) -> DataFrame:
    """Every record as its print line ``[label]: key, {"name": "..."}``."""
    return print_lines(records(spark, tables_dir), label)


def foreach_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-record action's output: ``key => name`` for every record."""
    return action_lines(records(spark, tables_dir))


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read feeding two sinks: the print branch and the action branch."""
    recs = records(spark, tables_dir)
    return (print_lines(recs).withColumn("branch", F.lit("print"))
            .unionByName(action_lines(recs).withColumn("branch", F.lit("foreach")))
            .select("branch", "partition", "offset", "line"))


def copy_stream_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy topic's content: each distinct record once, unchanged."""
    return records(spark, tables_dir).select(*ENVELOPE)


def utc_day(ts: Column) -> Column:
    """The calendar date in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# --- tables and aggregates ----------------------------------------------------

def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record count per key, tombstones and keyless records skipped."""
    kept = _live(user_log(spark, tables_dir)).select("partition", "offset", "key")
    return count_by_key_op(distinct_records(kept).withColumn("value", F.lit(True)))


def group_by_selector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records re-keyed by their name, counted per name."""
    kept = user_log(spark, tables_dir).where(F.col("value.name").isNotNull()).select(
        "partition", "offset", "value")
    return count_by_selector(distinct_records(kept), F.col("value.name"), "name")


def table_to_changelog(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    """Every change of the count-per-key table, in log order."""
    kept = _live(user_log(spark, tables_dir)).select("partition", "offset", "key")
    return count_changelog(kept.withColumn("value", F.lit(True)), slice_offsets, RECORD_ID).select("key", "partition", "offset", "count")


def table_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a table: each live key's latest record."""
    latest = latest_by_key(user_log(spark, tables_dir))
    return latest.select("key", F.col("value.name").alias("name"), "partition", "offset", "ts")


def compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log compaction: each key's newest record, tombstones included."""
    return latest_by_key(user_log(spark, tables_dir), keep_tombstones=True).select(*ENVELOPE)


def name_change_log(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    """Records that change their key's current name, with old and new name."""
    recs = records(spark, tables_dir).where(F.col("key").isNotNull())
    prev = with_previous(recs, ["value"], "prev", slice_offsets)
    old = F.col("prev.value.name")
    had = F.col("prev").isNotNull() & F.col("prev.value").isNotNull()
    changed = F.col("value").isNotNull() & ~(had & old.eqNullSafe(F.col("value.name")))
    return prev.where(changed).select(
        "key", "partition", "offset", "ts",
        F.when(had, old).alias("old_name"), F.col("value.name").alias("new_name"))


def _enriched(spark: SparkSession, tables_dir: str, slice_offsets: int) -> DataFrame:
    """Each live record beside the value of its key's preceding record, when
    that record exists and is not a tombstone (the stream-table join of a
    topic with the table built from the same topic)."""
    recs = records(spark, tables_dir).where(F.col("key").isNotNull())
    prev = with_previous(recs, ["value"], "prev", slice_offsets)
    return prev.where(F.col("value").isNotNull() & F.col("prev.value").isNotNull())


def join_table_lookup(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    """Each record's value replaced by its key's whole earlier table record."""
    return _enriched(spark, tables_dir, slice_offsets).select(
        "partition", "offset", "key", "ts", F.col("prev.value").alias("value"))


def stream_table_enrich(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    """Each record's name beside its key's earlier name: ``left=new, right=old``."""
    e = _enriched(spark, tables_dir, slice_offsets)
    left, right = F.col("value.name"), F.col("prev.value.name")
    return e.select("partition", "offset", "key", "ts", left.alias("left_name"),
                    right.alias("right_name"), pair_label(left, right).alias("value"))


def enrich_print_lines(df: DataFrame) -> DataFrame:
    """The enrichment's action output: ``key => kskt=>value``."""
    return df.select("partition", "offset", java_concat(F.col("key"), " => kskt=>", F.col("value")).alias("line"))


# --- time windows and joins ---------------------------------------------------

def _pairs(kept: DataFrame, within_ms: int) -> DataFrame:
    """Pairs of the records in ``kept``, which may have copies."""
    side = kept.select("key", "partition", "offset", "ts", F.col("value.name").alias("name"))
    j = interval_join(side, side, within_ms, record_id=RECORD_ID)
    return j.select("key", "left_partition", "left_offset", "right_partition", "right_offset", "ts",
                    pair_label(F.col("left_name"), F.col("right_name")).alias("value"))


def windowed_self_join(spark: SparkSession, tables_dir: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Every ordered pair of same-key records at most five minutes apart,
    labelled ``left=..., right=...``."""
    return _pairs(_live(user_log(spark, tables_dir)), within_ms)


def window_pair_counts(spark: SparkSession, tables_dir: str, within_ms: int = JOIN_WINDOW_MS,
                       slice_ms: int = 60_000) -> DataFrame:
    """Per key, the records and the number of windowed self-join pairs,
    counted without forming the pairs."""
    kept = _live(user_log(spark, tables_dir)).select("partition", "offset", "key", "ts")
    return interval_pair_counts(distinct_records(kept), within_ms, slice_ms=slice_ms).select(
        "key", "records", "pairs")


LATE_AFTER_SECONDS = 24 * 3600


def late_flagged(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    recs = records(spark, tables_dir)
    return flag_late(recs, LATE_AFTER_SECONDS, slice_offsets)


def stream_late_records(spark: SparkSession, tables_dir: str, within_ms: int = JOIN_WINDOW_MS,
                        slice_offsets: int = 1 << 18) -> DataFrame:
    """The windowed self-join without records that arrived more than a day
    behind their partition's stream time."""
    # a copy is as late as its record, so copies may stay until the join removes them
    flagged = flag_late(user_log(spark, tables_dir), LATE_AFTER_SECONDS, slice_offsets)
    return _pairs(_live(flagged.where(~F.col("late"))), within_ms)


def late_record_count(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    """One row: the number of records dropped as late."""
    return late_flagged(spark, tables_dir, slice_offsets).agg(F.count_if("late").alias("dropped"))


def windowed_key_anomalies(spark: SparkSession, tables_dir: str, window: str = "1 minute",
                           threshold: int = 3) -> DataFrame:
    """Keys with at least ``threshold`` records in one fixed window."""
    kept = _live(user_log(spark, tables_dir)).select("partition", "offset", "key", "ts")
    return key_window_counts(distinct_records(kept), window, threshold)


def hot_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the topic's live records (non-null
    key and value, copies once), with their record count and share: the keys
    that decide slice widths and skew handling."""
    counts = count_by_key(spark, tables_dir)
    total = counts.agg(F.sum("count").alias("n")).scalar()
    share = F.col("count") / total
    return counts.where(share >= min_share).select("key", "count", share.alias("share"))


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct live keys per UTC day (copies need no removal:
    they repeat a key, never add one)."""
    kept = _live(user_log(spark, tables_dir))
    return kept.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))


# --- SQL statements of the same results (DuckDB dialect) ----------------------

DISTINCT_USER_LOG = "(SELECT DISTINCT partition, \"offset\", ts, key, value FROM user_log)"
LIVE_USER_LOG = f"(SELECT * FROM {DISTINCT_USER_LOG} WHERE key IS NOT NULL AND value IS NOT NULL)"

READ_RECORD_TOPIC_SQL = f"SELECT * FROM {DISTINCT_USER_LOG}"

TOPIC_PARTITION_STATS_SQL = """
SELECT partition, count(*)::BIGINT AS records, (sum(n) - count(*))::BIGINT AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones
FROM (SELECT partition, "offset", any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value,
             count(*) AS n FROM user_log GROUP BY partition, "offset")
GROUP BY partition
"""

MAP_RECORDS_SQL = f"""
SELECT partition, "offset", ts, key, value.name AS value FROM {DISTINCT_USER_LOG}
"""

FN_CONCAT_LABELS_SQL = f"""
SELECT partition, "offset",
       coalesce(key, 'null') || ' => ' || coalesce(value.name, 'null') AS arrow,
       'left=' || coalesce(value.name, 'null') || ', right=' || coalesce(value.name, 'null') AS pair
FROM {DISTINCT_USER_LOG}
"""

COUNT_BY_KEY_SQL = f"SELECT key, count(*)::BIGINT AS count FROM {LIVE_USER_LOG} GROUP BY key"

GROUP_BY_SELECTOR_SQL = f"""
SELECT value.name AS name, count(*)::BIGINT AS count FROM {DISTINCT_USER_LOG}
WHERE value.name IS NOT NULL GROUP BY value.name
"""

TABLE_TO_CHANGELOG_SQL = f"""
SELECT key, partition, "offset",
       row_number() OVER (PARTITION BY key ORDER BY "offset", partition)::BIGINT AS count
FROM {LIVE_USER_LOG}
"""

TABLE_LATEST_BY_KEY_SQL = f"""
SELECT key, value.name AS name, partition, "offset", ts FROM {DISTINCT_USER_LOG}
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1
    AND value IS NOT NULL
"""

COMPACT_TOPIC_SQL = f"""
SELECT partition, "offset", ts, key, value FROM {DISTINCT_USER_LOG}
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1
"""

_PREVIOUS = f"""
(SELECT *, lag(value) OVER w AS prev_value, lag("offset") OVER w AS prev_offset
 FROM {DISTINCT_USER_LOG} WHERE key IS NOT NULL
 WINDOW w AS (PARTITION BY key ORDER BY "offset", partition))
"""

NAME_CHANGE_LOG_SQL = f"""
SELECT key, partition, "offset", ts, prev_value.name AS old_name, value.name AS new_name FROM {_PREVIOUS}
WHERE value IS NOT NULL AND (prev_value IS NULL OR prev_value.name IS DISTINCT FROM value.name)
"""

STREAM_TABLE_ENRICH_SQL = f"""
SELECT partition, "offset", key, ts, value.name AS left_name, prev_value.name AS right_name,
       'left=' || coalesce(value.name, 'null') || ', right=' || coalesce(prev_value.name, 'null') AS value
FROM {_PREVIOUS} WHERE value IS NOT NULL AND prev_value IS NOT NULL
"""

JOIN_TABLE_LOOKUP_SQL = f"""
SELECT partition, "offset", key, ts, prev_value AS value
FROM {_PREVIOUS} WHERE value IS NOT NULL AND prev_value IS NOT NULL
"""

WINDOWED_SELF_JOIN_SQL = f"""
SELECT l.key, l.partition AS left_partition, l."offset" AS left_offset,
       r.partition AS right_partition, r."offset" AS right_offset, greatest(l.ts, r.ts) AS ts,
       'left=' || coalesce(l.value.name, 'null') || ', right=' || coalesce(r.value.name, 'null') AS value
FROM {LIVE_USER_LOG} l JOIN {LIVE_USER_LOG} r
  ON l.key = r.key AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 300000
"""

WINDOW_PAIR_COUNTS_SQL = f"""
WITH k AS (SELECT key, count(*)::BIGINT AS records FROM {LIVE_USER_LOG} GROUP BY key),
p AS (SELECT l.key, count(*)::BIGINT AS pairs FROM {LIVE_USER_LOG} l JOIN {LIVE_USER_LOG} r
      ON l.key = r.key AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 300000 GROUP BY l.key)
SELECT k.key, k.records, p.pairs FROM k JOIN p USING (key)
"""

_LATE_FLAGS = f"""
(SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
 FROM {DISTINCT_USER_LOG})
"""

_ON_TIME = f"""
(SELECT * FROM {_LATE_FLAGS} WHERE key IS NOT NULL AND value IS NOT NULL
   AND NOT coalesce(ts < stream_time - INTERVAL 24 HOUR, false))
"""

STREAM_LATE_RECORDS_SQL = f"""
SELECT l.key, l.partition AS left_partition, l."offset" AS left_offset,
       r.partition AS right_partition, r."offset" AS right_offset, greatest(l.ts, r.ts) AS ts,
       'left=' || coalesce(l.value.name, 'null') || ', right=' || coalesce(r.value.name, 'null') AS value
FROM {_ON_TIME} l JOIN {_ON_TIME} r
  ON l.key = r.key AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 300000
"""

HOT_KEYS_SQL = f"""
SELECT key, count, count / sum(count) OVER () AS share FROM ({COUNT_BY_KEY_SQL})
QUALIFY count / sum(count) OVER () >= 0.01
"""

LATE_RECORD_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE ts < stream_time - INTERVAL 24 HOUR)::BIGINT AS dropped FROM {_LATE_FLAGS}
"""

FN_FIELD_AS_STRING_SQL = f"""
SELECT partition, "offset", value.name AS text FROM {DISTINCT_USER_LOG}
"""

WINDOWED_KEY_ANOMALIES_SQL = f"""
SELECT key, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS records
FROM {LIVE_USER_LOG} GROUP BY ALL HAVING count(*) >= 3
"""
