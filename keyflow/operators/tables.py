"""Tables derived from keyed logs: latest value per key, counts and changelogs.

In a topic read as a table each record replaces its key's value and a null
value (tombstone) deletes it; the winner of a key is its record with the
highest offset (a key's records share a topic partition), not the latest
event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import Prefix, offset_slice, prefix_before, running_count

LOG_ORDER = ["offset", "partition"]


def latest_by_key(df: DataFrame, keep_tombstones: bool = False, key: str = "key") -> DataFrame:
    """One row per key: its highest-offset record, all columns kept.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs
    one row per task.  Redelivered copies need no removal: they are equal in
    every column.  Null keys are skipped; tombstone winners delete the key
    unless ``keep_tombstones`` (log compaction keeps them).
    """
    cols = df.columns
    win = (df.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]),
                         F.struct(F.col("offset"), F.col("partition"))).alias("w"))
           .select("w.*"))
    return win if keep_tombstones else win.where(F.col("value").isNotNull())


def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """All-time record count per key; null keys and null values are skipped.

    Expects distinct records."""
    return (df.where(F.col(key).isNotNull() & F.col("value").isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("count")))


def count_by_selector(df: DataFrame, selector: Column, name: str) -> DataFrame:
    """Re-key each record by ``selector`` and count per derived key; records
    whose derived key is null are dropped."""
    derived = df.select(selector.alias(name))
    return derived.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def count_changelog(df: DataFrame, slice_offsets: int = 1 << 18, record_id: Sequence[str] = ()) -> DataFrame:
    """Every change of the per-key count table: one row per record with
    non-null key and value, count = the key's records up to this one in
    offset order.  Offset slices keep a hot key spread over many tasks.

    Expects distinct records, or with ``record_id`` removes the copies of a
    record, which agree in these columns, where it counts."""
    kept = df.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return running_count(kept, ["key"], LOG_ORDER, offset_slice("offset", slice_offsets), "count", record_id)


def with_previous(df: DataFrame, payload: list[str], name: str = "prev",
                  slice_offsets: int = 1 << 18) -> DataFrame:
    """Add ``name``: a struct of ``payload`` columns of the key's immediately
    preceding record in offset order (null for a key's first record).

    Null keys are dropped.  Tombstones are records too: the preceding record
    may carry a null value.
    """
    carry = F.struct(*[F.col(c).alias(c) for c in payload])
    return prefix_before(df, ["key"], LOG_ORDER, offset_slice("offset", slice_offsets),
                         [Prefix(name, "last", carry)])


def partition_stats(raw: DataFrame) -> DataFrame:
    """Per topic partition: records (distinct offsets), redelivered copies,
    offset and time range, keyless records and tombstones."""
    per_record = raw.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.first("ts").alias("ts"),
        F.first(F.col("key").isNull()).alias("keyless"),
        F.first(F.col("value").isNull()).alias("tombstone"))
    return per_record.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.count_if("keyless").alias("null_keys"), F.count_if("tombstone").alias("tombstones"))
