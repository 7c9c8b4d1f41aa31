"""Rewriting both user topics: without deleted users, or to a common number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.partitioner import partition_of
from keyflow.operators.frames import decode_frames
from keyflow.operators.ordered import offset_slice, running_count
from keyflow.operators.tables import latest_by_key
from keyflow.plans.frames import TOPIC, registry
from keyflow.session import new_folder
from keyflow.sinks.stored import StoredTable
from keyflow.sources.registry import Registry
from keyflow.sources.topics import distinct_records, user_frames, user_log

ENVELOPE = ["partition", "offset", "ts", "key", "value"]


def with_key_text(frames: DataFrame, known: Registry) -> DataFrame:
    """Raw frames with their decoded ``key_text`` and ``key_status``; values are not looked at."""
    return decode_frames(frames, known, TOPIC, value=None).df.select(*ENVELOPE, "key_text", "key_status")


def erase_from(topic: StoredTable, records: DataFrame, deleted: DataFrame) -> dict[str, int]:
    """Store ``records`` (with ``key_text``, ``key_status``) in place of the topic, without the values of deleted users.

    Returns, and keeps with the commit, the number of records erased and of
    those whose key frame is bad, which belong to no user.
    """
    seen, kept = Observation(), Observation()
    bad = F.count_if(~F.col("key_status").isin("ok", "null"))
    counted = records.observe(seen, F.count("*").alias("records"), bad.alias("bad_keys"))
    gone = deleted.select(F.col("key").alias("key_text"), F.lit(True).alias("gone"))
    rest = counted.join(gone, "key_text", "left").where("gone is null or value is null")
    after = topic.state()[0]
    parts = topic.write(rest.observe(kept, F.count("*").alias("records")).select(*ENVELOPE))
    facts = {"erased": seen.get["records"] - kept.get["records"], "bad_keys": seen.get["bad_keys"]}
    topic.commit(after, parts, **facts)
    return facts


def erase_deleted_users(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Both user topics rewritten without the values of deleted users: the records that stay.

    A user is deleted when the newest record of its key in the user topic is a
    delete. Deletes stay, so tables built from the topics still apply them.
    ``work_dir`` holds the rewritten topics; a run in the same folder goes on
    from them. A stop leaves each topic as it was or rewritten as a whole. The
    folders that :meth:`StoredTable.superseded` names still hold erased values
    until they are deleted.
    """
    work_dir = work_dir or new_folder(spark, "erased")
    log, frames = (StoredTable(spark, f"{work_dir}/{name}") for name in ("user_log", "user_frames"))
    records = distinct_records(log.read() or user_log(spark, tables_dir))
    raw = distinct_records(frames.read() or user_frames(spark, tables_dir))
    newest = latest_by_key(records.select("partition", "offset", "key", F.col("value").isNull().alias("gone")), keep_tombstones=True)
    deleted = newest.where("gone").select("key")
    known = registry(spark, tables_dir)
    # frames first: a stop between the two leaves the user topic, which says who is deleted, untouched
    erase_from(frames, with_key_text(raw, known), deleted)
    erase_from(log, records.withColumns({"key_text": F.col("key"), "key_status": F.lit("ok")}), deleted)
    stays = [t.read().select(F.lit(name).alias("topic"), "partition", "offset") for name, t in (("user_log", log), ("user_frames", frames))]
    return stays[0].unionByName(stays[1])


def repartitioned(records: DataFrame, partitions: int, slice_offsets: int = 1 << 18) -> DataFrame:
    """Records (with ``key_text``) with their new partition and offset; the old ones stay as ``old_partition``, ``old_offset``.

    Records without a usable key keep their partition, modulo the new number.
    Each partition is numbered in slices of old offsets, so none is sorted in one task.
    """
    old = records.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
    placed = old.withColumn("partition", F.coalesce(partition_of(F.col("key_text"), partitions), F.col("old_partition") % partitions))
    numbered = running_count(placed, ["partition"], ["old_offset", "old_partition"], offset_slice("old_offset", slice_offsets), "offset")
    return numbered.withColumn("offset", F.col("offset") - 1)


def copartition_topics(spark: SparkSession, tables_dir: str, partitions: int = 12, work_dir: str | None = None,
                       slice_offsets: int = 1 << 18) -> DataFrame:
    """Both user topics rewritten so that equal keys share a partition: where each record was and is."""
    work_dir = work_dir or new_folder(spark, "copartitioned")
    log = distinct_records(user_log(spark, tables_dir)).withColumn("key_text", F.col("key"))
    frames = with_key_text(distinct_records(user_frames(spark, tables_dir)), registry(spark, tables_dir))
    moved = []
    for name, records in (("user_log", log), ("user_frames", frames)):
        topic = StoredTable(spark, f"{work_dir}/{name}")
        topic.replace(repartitioned(records, partitions, slice_offsets).select(*ENVELOPE, "old_partition", "old_offset"))
        moved.append(topic.read().select(F.lit(name).alias("topic"), "old_partition", "old_offset", "partition", "offset"))
    return moved[0].unionByName(moved[1])
