"""User profiles from the framed topic: their history, a stored table kept up to date, and checks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.frames import GOOD, decode_frames
from keyflow.operators.ordered import Prefix, prefix_before, time_slice
from keyflow.operators.tables import latest_by_key
from keyflow.plans.frames import TOPIC, decoded, registry, valid_values
from keyflow.plans.users import utc_day
from keyflow.session import new_folder
from keyflow.sinks.stored import StoredTable
from keyflow.sources.registry import Registry
from keyflow.sources.topics import distinct_records, user_frames, user_log

PROFILE = {"name": "string", "age": "int", "email": "string"}


def good_frames() -> Column:
    return F.col("key_status").isin(*GOOD) & F.col("value_status").isin(*GOOD)


def monday(ts: Column) -> Column:
    """The first day of the UTC week."""
    day = utc_day(ts)
    return F.date_sub(day, F.weekday(day))


def profile_fields(df: DataFrame) -> list[Column]:
    """The fields of a profile; null where no known schema has them."""
    return [(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name) for name, kind in PROFILE.items()]


def valid_profiles(spark: SparkSession, tables_dir: str, work_dir: str, *more: Column) -> DataFrame:
    """Keyed records of the framed topic whose frames are valid: key, time, place, profile and whether it is a delete.

    The topic is decoded once into ``work_dir``. Records with a bad frame land
    beside the others there, in ``quarantined=true``, with partition, offset
    and reason.
    """
    rows = decoded(spark, tables_dir).df
    path = f"{work_dir}/decoded-{uuid.uuid4().hex}"
    (rows.select("partition", "offset", "ts", "key_status", "value_status", F.col("key_text").alias("key"),
                 F.col("value").isNull().alias("tombstone"), *profile_fields(rows), *more, (~good_frames()).alias("quarantined"))
     .write.partitionBy("quarantined").parquet(path))
    # partition folders without rows don't exist
    return spark.read.parquet(path).where("not quarantined and key is not null").drop("quarantined", "key_status", "value_status")


def profile_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None, slice_seconds: int = 86400) -> DataFrame:
    """Every profile a user has had, with the time it was valid (``valid_to`` excluded, null if it still is).

    Records count by their time, wherever they arrived. Equal neighbours are
    one period, and a delete ends one.
    """
    records = valid_profiles(spark, tables_dir, work_dir or new_folder(spark, "profiles"))
    state = F.struct("tombstone", *PROFILE)
    versions = records.groupBy("key", "ts").agg(F.max_by(state, F.struct("offset", "partition")).alias("state"))
    since = prefix_before(versions, ["key"], ["ts"], time_slice("ts", slice_seconds), [Prefix("before", "last", F.col("state"))])
    changes = since.where(~F.col("state").eqNullSafe(F.col("before"))).select("key", "ts", "state")
    # the next change is the last one before, seen from the end
    back = -F.unix_micros("ts")
    ended = prefix_before(changes.withColumn("back", back), ["key"], ["back"], F.floor(back / (slice_seconds * 1_000_000)),
                          [Prefix("valid_to", "last", F.col("ts"))])
    return ended.where("not state.tombstone").select(
        "key", F.col("ts").alias("valid_from"), "valid_to", *[f"state.{name}" for name in PROFILE])


# --- a stored table, loaded week by week -------------------------------------------

BUCKETS = 64


def load_changes(table: StoredTable, changes: DataFrame, buckets: int = BUCKETS, **facts) -> dict[str, int]:
    """Merge records into the stored table of current profiles; returns what the load changed.

    A key's record with the highest offset wins, whenever it is loaded. A
    delete is kept as a row, so an older record can't bring the key back. Keys
    are dealt into buckets, and only buckets with a new winner are replaced,
    all in one step. Loading the same records again changes nothing.
    """
    columns = ["key", "partition", "offset", "ts", "tombstone", *PROFILE]
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
    place = F.struct("offset", "partition")
    new = changes.groupBy("key").agg(F.max_by(F.struct(*columns[1:]), place).alias("w")).select("key", "w.*")
    after, state = table.state()
    stored = table.read()
    both = new.withColumn("stored", F.lit(False))
    if stored is not None:
        both = both.unionByName(stored.select(*columns, F.lit(True).alias("stored")))
    merged = both.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket", "key").agg(
        F.max_by(F.struct(*columns[1:], "stored"), F.struct("offset", "partition", "stored")).alias("w"),
        F.coalesce(F.bool_or(F.col("stored") & ~F.col("tombstone")), F.lit(False)).alias("was_live"))
    parts = table.write(merged.select("bucket", "key", "w.*", "was_live").withColumn("is_new", ~F.col("stored")).drop("stored"), by="bucket")
    written = (table.spark.read.parquet(*[f"{table.folder}/{p}" for p in parts.values()])
               .select("key", "is_new", "was_live", "tombstone").where("is_new"))
    live = ~F.col("tombstone")
    changed = written.groupBy(bucket.alias("bucket")).agg(
        F.count_if(live & ~F.col("was_live")).alias("inserted"), F.count_if(live & F.col("was_live")).alias("updated"),
        F.count_if(~live & F.col("was_live")).alias("deleted")).collect()
    counts = {name: sum(r[name] for r in changed) for name in ("inserted", "updated", "deleted")}
    counts["live"] = state.get("live", 0) + counts["inserted"] - counts["deleted"]
    table.commit(after, {**state["parts"], **{str(r.bucket): parts[str(r.bucket)] for r in changed}}, **counts, **facts)
    return counts


def load_weeks(spark: SparkSession, tables_dir: str, work_dir: str, buckets: int = BUCKETS, max_weeks: int | None = None) -> StoredTable:
    """Load the topic's weeks that the table in ``work_dir`` doesn't have yet, the earliest first."""
    table = StoredTable(spark, f"{work_dir}/table")
    done = table.state()[1].get("week_start", "")
    records = valid_profiles(spark, tables_dir, work_dir, monday(F.col("ts")).alias("week"))
    weeks = sorted(str(r.week) for r in records.select("week").distinct().collect())
    for week in [w for w in weeks if w > done][:max_weeks]:
        load_changes(table, records.where(F.col("week") == F.lit(week).cast("date")), buckets, week_start=week)
    return table


def incremental_user_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """What each weekly load changed in the stored table of current profiles."""
    table = load_weeks(spark, tables_dir, work_dir or new_folder(spark, "user-table"))
    loads = [table.log.read(n) for n in table.log.numbers()]
    rows = [(dt.date.fromisoformat(x["week_start"]), *(x[c] for c in ("inserted", "updated", "deleted", "live"))) for x in loads]
    return spark.createDataFrame(rows, "week_start date, inserted bigint, updated bigint, deleted bigint, live bigint")


def current_profiles(table: StoredTable) -> DataFrame:
    """The live rows of the stored table."""
    return table.read().where("not tombstone").select("key", *PROFILE, "partition", "offset", "ts")


# --- frames whose schema is not known yet ---------------------------------------------

def publish_known(topic: StoredTable, records: DataFrame, known: Registry, attempt: int) -> None:
    """Decode records and add the valid ones to ``topic``; the others replace its part ``quarantined``.

    Both happen in one step, so a record is never in both parts or in none.
    Quarantined records keep their bytes and the status of both frames.
    """
    after, state = topic.state()
    rows = decode_frames(records, known, TOPIC).df
    good = lambda c: F.when(good_frames(), F.col(c))
    parts = topic.write(rows.select(
        "partition", "offset", "ts", F.when(~good_frames(), F.col("key")).alias("key_frame"),
        F.when(~good_frames(), F.col("value")).alias("value_frame"), "key_status", "value_status", good("key_text").alias("key"),
        *[F.when(good_frames(), c).alias(name) for name, c in zip(PROFILE, profile_fields(rows))],
        F.when(good_frames(), F.lit(f"pass-{attempt}")).otherwise("quarantined").alias("part")), by="part")
    kept = {name: path for name, path in state["parts"].items() if name != "quarantined"}
    topic.commit(after, {**kept, **parts})


def replay_quarantined(topic: StoredTable, known: Registry, attempt: int) -> None:
    """Try the quarantined records again with the schemas known now."""
    held = topic.read(["quarantined"])
    if held is not None:
        records = held.select("partition", "offset", "ts", F.col("key_frame").alias("key"), F.col("value_frame").alias("value"))
        publish_known(topic, records, known, attempt)


def replay_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The framed topic decoded before and after its newest value schema is registered.

    ``pass`` is 1 for records published at once, 2 for those that were
    quarantined until then, and null for those that still are.
    """
    topic = StoredTable(spark, work_dir or new_folder(spark, "replay"))
    every = registry(spark, tables_dir)
    newest = every.latest(f"{TOPIC}-value")
    if topic.state()[0] == 0:
        publish_known(topic, distinct_records(user_frames(spark, tables_dir)), Registry([s for s in every.schemas if s != newest]), 1)
    replay_quarantined(topic, every, 2)
    out = []
    for part in topic.state()[1]["parts"]:
        attempt = None if part == "quarantined" else int(part.removeprefix("pass-"))
        out.append(topic.read([part]).select("partition", "offset", "ts", F.lit(attempt).cast("int").alias("pass"),
                                             "key_status", "value_status", "key", *PROFILE))
    rows = out[0]
    for more in out[1:]:
        rows = rows.unionByName(more)
    return rows


# --- comparisons ------------------------------------------------------------------------

def schema_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of valid values written under each schema version."""
    counts = valid_values(spark, tables_dir).groupBy(utc_day(F.col("ts")).alias("day"), "schema_id", "version").agg(
        F.count("*").alias("records"))
    days = counts.groupBy("day").agg(F.sum("records").alias("all"))
    return counts.join(days, "day").select("day", "schema_id", "version", "records", (F.col("records") / F.col("all")).alias("share"))


def reconcile_user_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on whose profile the tables of the two user topics disagree."""
    log = latest_by_key(user_log(spark, tables_dir), keep_tombstones=True).select(
        "key", F.when(F.col("value").isNull(), "deleted").otherwise("live").alias("log_state"), F.col("value.name").alias("log_name"))
    frames = decoded(spark, tables_dir).df.where(good_frames() & F.col("key_text").isNotNull())
    latest = frames.groupBy(F.col("key_text").alias("key")).agg(
        F.max_by(F.struct(F.col("value").isNull().alias("tombstone"), "name"), F.struct("offset", "partition")).alias("w"))
    table = latest.select("key", F.when(F.col("w.tombstone"), "deleted").otherwise("live").alias("frames_state"),
                          F.when(~F.col("w.tombstone"), F.col("w.name")).alias("frames_name"))
    both = log.join(table, "key", "full").fillna("absent", ["log_state", "frames_state"])
    live = [F.col(f"{side}_state") == "live" for side in ("log", "frames")]
    return both.where((live[0] | live[1]) & ~(live[0] & live[1] & F.col("log_name").eqNullSafe(F.col("frames_name")))).select(
        "key", "log_state", "log_name", "frames_state", "frames_name")
