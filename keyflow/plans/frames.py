"""Queries over the raw framed Avro user topic and Avro encoding jobs.

The topic ``user-frames`` carries framed Avro keys (subject
``user-frames-key``) and values (``user-frames-value``, several writer
versions of ``User``).  Writer schemas come from the schema table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import avro as A
from keyflow.functions.labels import pair_label
from keyflow.operators.frames import (Decoded, bad_records, decode_frames, fail_on_bad_frames,
                                      good_records, resolve_to_reader)
from keyflow.operators.joins import asof_join, interval_join
from keyflow.operators.tables import with_previous
from keyflow.session import new_folder
from keyflow.sources.registry import Registry
from keyflow.sources.schema_store import SchemaStore
from keyflow.sources.topics import (RECORD_ID, REGISTRY_SCHEMA, distinct_records, read_table, topic_path, user_frames,
                                    user_log)

TOPIC = "user-frames"
JOIN_WINDOW_MS = 5 * 60 * 1000


def registry(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> Registry:
    """The topic's schemas as they are registered now."""
    return Registry.load(spark, topic_path(tables_dir, "schemas"), topic)


def decoded(spark: SparkSession, tables_dir: str, copies: bool = False) -> Decoded:
    """Distinct records of the framed topic, decoded (copies removed first,
    so each record is decoded once).  With ``copies`` they stay, for a join
    that removes them where its records meet."""
    frames = user_frames(spark, tables_dir)
    return decode_frames(frames if copies else distinct_records(frames), registry(spark, tables_dir), TOPIC)


def valid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with a valid value frame; keys are neither read nor decoded."""
    records = distinct_records(user_frames(spark, tables_dir).select("partition", "offset", "ts", "value"))
    return decode_frames(records, registry(spark, tables_dir), TOPIC, key=None).df.where("value_status = 'ok'")


def _good_keyed(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    """Valid records with a non-null key, as ``key`` text plus decoded fields."""
    d = good_records(decoded(spark, tables_dir, copies))
    return d.where(F.col("key_text").isNotNull()).withColumn("tombstone", F.col("value").isNull())


# --- validation and decoding ----------------------------------------------------

def frame_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every key and value frame: ok, null or its defect."""
    return decoded(spark, tables_dir).df.select("partition", "offset", "key_status", "value_status")


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a bad key or value frame, raw bytes and reasons kept."""
    return bad_records(decoded(spark, tables_dir)).select(
        "partition", "offset", "ts", "key", "value", "key_status", "value_status")


def avro_decode_records(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed rows, each value under the writer schema its frame names; bad
    frames are left out (or fail the job in strict mode)."""
    d = decoded(spark, tables_dir)
    rows = fail_on_bad_frames(d) if strict else good_records(d)
    return rows.select("partition", "offset", "ts", F.col("key_text").alias("key"), "schema_id", "version",
                       "name", "age", "email", F.col("value").isNull().alias("tombstone"))


def avro_decode_reader_schema(spark: SparkSession, tables_dir: str, reader_id: int | None = None) -> DataFrame:
    """Values of every writer version read into one reader schema (the
    subject's latest by default): missing fields take reader defaults,
    extra writer fields are dropped.  Tombstones and bad frames are left out."""
    reg = registry(spark, tables_dir)
    reader = reg.get(reader_id) if reader_id else reg.latest(f"{TOPIC}-value")
    d = decoded(spark, tables_dir)
    rows = good_records(d).where(F.col("value").isNotNull())
    return rows.select("partition", "offset", "ts", F.col("key_text").alias("key"),
                       *resolve_to_reader(d, reader.schema))


def avro_primitive_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed Avro string keys as plain text; a key frame that does not
    decode fails the job."""
    records = distinct_records(user_frames(spark, tables_dir).select("partition", "offset", "key"))
    d = decode_frames(records, registry(spark, tables_dir), TOPIC, value=None).df
    bad = ~F.col("key_status").isin("null", "ok")
    msg = F.concat(F.lit("undecodable key frame at partition "), F.col("partition").cast("string"),
                   F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("key_status"))
    return d.select("partition", "offset",
                    F.when(bad, F.raise_error(msg)).otherwise(F.col("key_text")).cast("string").alias("key_text"))


def frames_per_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid values per writer schema, with first and last record time."""
    reg = registry(spark, tables_dir)
    counts = valid_values(spark, tables_dir).groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    subject, version = F.lit(None).cast("string"), F.lit(None).cast("int")
    for s in reg.schemas:
        subject = F.when(F.col("schema_id") == s.id, F.lit(s.subject)).otherwise(subject)
        version = F.when(F.col("schema_id") == s.id, F.lit(s.version)).otherwise(version)
    return counts.select("schema_id", subject.alias("subject"), version.alias("version"),
                         "records", "first_ts", "last_ts")


def decoded_latest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live key's latest decoded profile (highest offset; a tombstone
    winner deletes the key)."""
    rows = _good_keyed(spark, tables_dir)
    cols = ["name", "age", "email", "schema_id", "partition", "offset", "ts", "tombstone"]
    latest = rows.groupBy(F.col("key_text").alias("key")).agg(
        F.max_by(F.struct(*cols), F.struct("offset", "partition")).alias("w"))
    return latest.where(~F.col("w.tombstone")).select(
        "key", "w.name", "w.age", "w.email", "w.schema_id", "w.partition", "w.offset", "w.ts")


# --- joins over decoded frames ------------------------------------------------------

def _live_frames(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    return (_good_keyed(spark, tables_dir, copies).where(~F.col("tombstone"))
            .select(F.col("key_text").alias("key"), "partition", "offset", "ts", "name"))


def framed_self_join(spark: SparkSession, tables_dir: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """The windowed self-join over decoded frames: same-key names within
    five minutes, labelled ``left=..., right=...``."""
    side = _live_frames(spark, tables_dir)
    j = interval_join(side, side, within_ms)
    return j.select("key", "left_partition", "left_offset", "right_partition", "right_offset", "ts",
                    pair_label(F.col("left_name"), F.col("right_name")).alias("value"))


def framed_stream_table_enrich(spark: SparkSession, tables_dir: str, slice_offsets: int = 1 << 18) -> DataFrame:
    """Each decoded name beside its key's preceding name (the stream joined
    to the table built from the same decoded topic)."""
    rows = (_good_keyed(spark, tables_dir)
            .select(F.col("key_text").alias("key"), "partition", "offset", "ts", "name", "tombstone"))
    prev = with_previous(rows, ["name", "tombstone"], "prev", slice_offsets)
    e = prev.where(~F.col("tombstone") & F.col("prev").isNotNull() & ~F.col("prev.tombstone"))
    left, right = F.col("name"), F.col("prev.name")
    return e.select("partition", "offset", "key", "ts", left.alias("left_name"), right.alias("right_name"),
                    pair_label(left, right).alias("value"))


def _live_log(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    log = user_log(spark, tables_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    log = log.select("partition", "offset", "ts", "key", "value")
    return (log if copies else distinct_records(log)).select(
        "key", "partition", "offset", "ts", F.col("value.name").alias("name"))


def join_stream_window(spark: SparkSession, tables_dir: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Interval join of the user topic (left) with the decoded framed topic
    (right): same-key pairs at most ``within_ms`` apart."""
    j = interval_join(_live_log(spark, tables_dir, copies=True), _live_frames(spark, tables_dir, copies=True),
                      within_ms, record_id=RECORD_ID)
    return j.select("key", "left_partition", "left_offset", "right_partition", "right_offset", "ts",
                    "left_name", "right_name")


def join_stream_table(spark: SparkSession, tables_dir: str, inclusive: bool = True,
                      slice_seconds: int = 3600) -> DataFrame:
    """Each user-topic record enriched with its key's decoded profile as of
    the record's time (never a later version); deleted or unknown keys give
    no row."""
    stream = _live_log(spark, tables_dir, copies=True)
    table = (_good_keyed(spark, tables_dir, copies=True)
             .select(F.col("key_text").alias("key"), "ts", "partition", "offset", "name", "age", "email",
                     "tombstone"))
    payload = ["partition", "offset", "name", "age", "email", "tombstone"]
    j = asof_join(stream, table, payload, inclusive=inclusive, slice_seconds=slice_seconds, record_id=RECORD_ID)
    v = F.col("table_version")
    return j.where(v.isNotNull() & ~v.tombstone).select(
        "partition", "offset", "key", "ts", "name",
        v.partition.alias("table_partition"), v.offset.alias("table_offset"), v.getField("name").alias("table_name"),
        v.age.alias("table_age"), v.email.alias("table_email"))


# --- encoding jobs ------------------------------------------------------------------

# the schema of the user records themselves
USER = {"type": "record", "name": "User", "fields": [{"name": "name", "type": "string"}]}


def schema_store(spark: SparkSession, tables_dir: str, folder: str | None = None) -> SchemaStore:
    """The schema table, and the ``folder`` that keeps what is registered beyond it (by default a new one)."""
    given = read_table(spark, topic_path(tables_dir, "schemas"), REGISTRY_SCHEMA)
    return SchemaStore(spark, folder or new_folder(spark, "schemas"), given)


def avro_encode_records(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """User records as registry-framed Avro values; tombstones stay null.
    Their schema is looked up, and stored in ``store_dir`` if nobody has registered it."""
    s = schema_store(spark, tables_dir, store_dir).register_record(f"{TOPIC}-value", USER)
    recs = distinct_records(user_log(spark, tables_dir))
    body = A.encode_record(A.record_fields(s.schema), {"name": F.col("value.name")})
    tomb = F.col("value").isNull()
    return recs.select("partition", "offset",
                       F.when(~tomb, F.lit(s.id)).alias("schema_id"),
                       F.when(~tomb, A.frame(s.id, body)).alias("value_frame"))


def publish_records(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """User records as a keyed topic with framed Avro keys and values."""
    store = schema_store(spark, tables_dir, store_dir)
    vs, ks = store.register_record(f"{TOPIC}-value", USER), store.register(f"{TOPIC}-key", "string")
    recs = distinct_records(user_log(spark, tables_dir))
    body = A.encode_record(A.record_fields(vs.schema), {"name": F.col("value.name")})
    return recs.select("partition", "offset", "ts",
                       F.when(F.col("key").isNotNull(), A.frame(ks.id, A.encode_string(F.col("key")))).alias("key_frame"),
                       F.when(F.col("value").isNotNull(), A.frame(vs.id, body)).alias("value_frame"))


def conform(value_fields: dict, declared_fields: list[dict]) -> dict:
    """Values of a declared record schema: fields the data has are kept,
    others take the declared default; a field with neither fails."""
    return {f["name"]: value_fields[f["name"]] if f["name"] in value_fields else A.default_literal(f)
            for f in declared_fields}


def avro_encode_fixed_schema(spark: SparkSession, tables_dir: str, declared_id: int | None = None) -> DataFrame:
    """User records conformed to a declared newer schema (the subject's
    latest by default), defaults filled, encoded as framed Avro."""
    reg = registry(spark, tables_dir)
    s = reg.get(declared_id) if declared_id else reg.latest(f"{TOPIC}-value")
    fields = A.record_fields(s.schema)
    values = conform({"name": F.col("value.name")}, fields)
    recs = distinct_records(user_log(spark, tables_dir))
    return recs.select("partition", "offset",
                       F.when(F.col("value").isNotNull(), A.frame(s.id, A.encode_record(fields, values)))
                       .alias("value_frame"))
