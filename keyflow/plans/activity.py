"""When keys of the user topic are active, which names they use, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.intervals import beside_different, merge_intervals
from keyflow.operators.ordered import Prefix, offset_slice, prefix_before
from keyflow.plans.users import DISTINCT_USER_LOG, JOIN_WINDOW_MS, LIVE_USER_LOG
from keyflow.sources.topics import distinct_records, user_log


def key_activity_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = JOIN_WINDOW_MS, slice_seconds: int = 86400) -> DataFrame:
    """Each key's runs of records with pauses of at most ``gap_ms``, wherever late records arrived."""
    kept = user_log(spark, tables_dir).where("key is not null and value is not null").select("partition", "offset", "key", "ts")
    active = distinct_records(kept).select("key", "ts", (F.col("ts") + F.expr(f"INTERVAL {gap_ms} MILLISECONDS")).alias("until"),
                                           F.col("ts").alias("session_end"), F.lit(1).alias("records"))
    runs = merge_intervals(active, "key", "ts", "until", {"session_end": "max", "records": "sum"}, slice_seconds)
    return runs.select("key", F.col("ts").alias("session_start"), "session_end", F.col("records").cast("bigint").alias("records"))


def name_conflict_incidents(spark: SparkSession, tables_dir: str, within_ms: int = JOIN_WINDOW_MS, slice_seconds: int = 3600) -> DataFrame:
    """Times in which a key appears under different names at most ``within_ms`` apart.

    A record in conflict spans the time to the nearest records with another
    name. Spans that touch belong to one incident: of any two names in
    conflict, a record between them differs from one.
    """
    kept = user_log(spark, tables_dir).where("key is not null and value.name is not null").select(
        "partition", "offset", "key", "ts", F.col("value.name").alias("name"))
    spans = beside_different(distinct_records(kept).select("key", "ts", "name"), "key", "ts", "name", within_ms, slice_seconds)
    found = merge_intervals(spans.select("key", "first_ts", "last_ts", F.lit(1).alias("records"), F.array("name").alias("names")),
                            "key", "first_ts", "last_ts", {"records": "sum", "names": "names"})
    return found.select("key", "first_ts", "last_ts", F.col("records").cast("bigint").alias("records"),
                        F.array_sort("names").alias("names"))


def topic_lateness(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18, slice_ms: int = 60_000) -> DataFrame:
    """How far records lie behind the newest time their partition had reached: exact quantiles per partition.

    Records are counted per partition and lateness; quantiles are read off the
    running totals of these counts, so no task holds a partition's values.
    """
    arrived = prefix_before(distinct_records(user_log(spark, tables_dir).select("partition", "offset", "ts")), ["partition"], ["offset"],
                            offset_slice("offset", slice_offsets), [Prefix("reached", "max", F.col("ts"))])
    late = F.greatest(F.lit(0), F.coalesce(F.unix_millis("reached") - F.unix_millis("ts"), F.lit(0)))
    counts = arrived.groupBy("partition", late.alias("late_ms")).agg(F.count("*").alias("n"))
    totals = counts.groupBy("partition").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("late_ms") > 0, F.col("n"))), F.lit(0)).alias("out_of_order"),
        F.max("late_ms").alias("max_ms"))
    ranked = prefix_before(counts, ["partition"], ["late_ms"], F.floor(F.col("late_ms") / slice_ms),
                           [Prefix("before", "sum", F.col("n"))]).join(totals, "partition")
    upto = F.coalesce("before", F.lit(0)) + F.col("n")
    least = lambda per_mille: F.min(F.when(1000 * upto >= per_mille * F.col("records"), F.col("late_ms")))
    return ranked.groupBy("partition", "records", "out_of_order", "max_ms").agg(
        least(990).alias("p99_ms"), least(999).alias("p999_ms")).select(
        "partition", "records", "out_of_order", "p99_ms", "p999_ms", "max_ms")


# --- SQL statements of the same results (DuckDB dialect) ----------------------

KEY_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT key, ts, "offset", partition, ts > lag(ts) OVER (PARTITION BY key ORDER BY ts, partition, "offset") + INTERVAL 5 MINUTE AS new FROM {LIVE_USER_LOG}),
s AS (SELECT key, ts, count(*) FILTER (WHERE new) OVER (PARTITION BY key ORDER BY ts, partition, "offset") AS n FROM r)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS records FROM s GROUP BY key, n
"""

TOPIC_LATENESS_SQL = f"""
WITH r AS (SELECT partition, ts, max(ts) OVER (PARTITION BY partition ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM {DISTINCT_USER_LOG}),
l AS (SELECT partition, greatest(0, coalesce(epoch_ms(reached) - epoch_ms(ts), 0)) AS late FROM r)
SELECT partition, count(*)::BIGINT AS records, count(*) FILTER (WHERE late > 0)::BIGINT AS out_of_order,
       quantile_disc(late, 0.99)::BIGINT AS p99_ms, quantile_disc(late, 0.999)::BIGINT AS p999_ms, max(late)::BIGINT AS max_ms
FROM l GROUP BY partition
"""
