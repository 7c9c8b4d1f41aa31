"""Incremental ingestion of a database table into a keyed Avro topic.

The table ``source_rows (c1 BIGINT NOT NULL, c2 STRING, create_ts TIMESTAMP
NOT NULL, update_ts TIMESTAMP)`` is polled on its modification time
``update_ts``: poll k covers ``[start + 6h*(k-1), start + 6h*k)``, poll 1
unbounded below.  Each polled row gets key ``c1`` (the value field made a
key struct, then that struct's field), is routed to topic ``mysql-<table>``
and framed as Avro under the registry's key and value schemas.

``tables_dir`` holds a Parquet snapshot of the table (as a JDBC scan would
see it) and the schema table; :class:`keyflow.sources.jdbc.TableSource`
reads the same table over JDBC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import avro as A
from keyflow.operators.records import extract_key_field, route_by_table, transform_chain, value_to_key
from keyflow.plans.frames import schema_store
from keyflow.sinks.ingest import TimestampPoller, merge_upsert
from keyflow.sources.jdbc import (TableSource, assign_polls, cursor_null_check as null_check,
                                  incrementing_poll, timestamp_poll)
from keyflow.sources.registry import Schema
from keyflow.sources.topics import topic_path

TABLE = "source_rows"
# The table as the database declares it (nullability included).
TABLE_SCHEMA = T.StructType([
    T.StructField("c1", T.LongType(), nullable=False),
    T.StructField("c2", T.StringType()),
    T.StructField("create_ts", T.TimestampType(), nullable=False),
    T.StructField("update_ts", T.TimestampType()),
])
COLUMNS = [f.name for f in TABLE_SCHEMA.fields]
CURSOR = "update_ts"
TOPIC_PREFIX = "mysql-"
POLL_START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
POLL_SECONDS = 6 * 3600


def source(tables_dir: str) -> TableSource:
    return TableSource(TABLE, TABLE_SCHEMA, snapshot_path=topic_path(tables_dir, TABLE))


def table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source(tables_dir).read(spark)


# --- reads and polls ----------------------------------------------------------------

def jdbc_bulk_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table, every row and null kept (bulk mode)."""
    return table(spark, tables_dir)


def jdbc_timestamp_poll(spark: SparkSession, tables_dir: str, low: dt.datetime | None = None,
                        high: dt.datetime = POLL_START + dt.timedelta(seconds=POLL_SECONDS)) -> DataFrame:
    """One timestamp poll: rows with ``low <= update_ts < high`` (by default
    the schedule's first poll, unbounded below)."""
    return timestamp_poll(table(spark, tables_dir), CURSOR, low, high)


def jdbc_incrementing_poll(spark: SparkSession, tables_dir: str, last: int | None = None) -> DataFrame:
    """One incrementing poll: rows with ``c1 > last`` (all rows for the first poll)."""
    return incrementing_poll(table(spark, tables_dir), "c1", last)


def cursor_null_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Rows and rows with a null cursor; strict mode fails on any."""
    return null_check(table(spark, tables_dir), TABLE, CURSOR, strict)


def jdbc_poll_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row emitted by the poll schedule, with its poll number."""
    polled = assign_polls(table(spark, tables_dir), CURSOR, POLL_START, POLL_SECONDS)
    return polled.select("poll", *COLUMNS)


def poll_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll of the schedule, empty ones too, the rows it emits and the longest that one of them waited."""
    polled = assign_polls(table(spark, tables_dir), CURSOR, POLL_START, POLL_SECONDS)
    high = F.lit(POLL_START) + F.make_dt_interval(secs=F.lit(POLL_SECONDS)) * F.col("poll")
    emitted = polled.groupBy("poll").agg(F.count("*").alias("emitted"), F.min(CURSOR).alias("oldest"))
    polls = emitted.agg(F.coalesce(F.max("poll"), F.lit(1)).alias("last")).select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), "last")).alias("poll"))
    return polls.join(emitted, "poll", "left").select(
        "poll", high.alias("high"), F.coalesce("emitted", F.lit(0)).alias("rows"),
        (F.unix_millis(high) - F.unix_millis("oldest")).alias("max_lag_ms"))


# --- record transforms ------------------------------------------------------------------

def as_records(df: DataFrame) -> DataFrame:
    """Rows as records: a null key and the row as value."""
    return df.withColumn("key", F.lit(None).cast("string"))


def create_key(df: DataFrame) -> DataFrame:
    return value_to_key(df, ["c1"])


def extract_int(df: DataFrame) -> DataFrame:
    return extract_key_field(df, "c1")


def value_to_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key = struct of the value field c1."""
    return create_key(as_records(table(spark, tables_dir))).select("key", *COLUMNS)


def extract_key_field_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key = the c1 field of the struct key."""
    return extract_int(create_key(as_records(table(spark, tables_dir)))).select("key", *COLUMNS)


def transform_chain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transforms createKey then extractInt, applied in order."""
    return transform_chain(as_records(table(spark, tables_dir)), [create_key, extract_int]).select("key", *COLUMNS)


def route_by_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with its destination topic, prefix + table name."""
    return route_by_table(table(spark, tables_dir), TOPIC_PREFIX, TABLE).select("topic", *COLUMNS)


# --- Avro ------------------------------------------------------------------------------

def _schemas(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> tuple[Schema, Schema]:
    """The table's key and value schemas, registered in ``store_dir`` if they are not known yet."""
    store = schema_store(spark, tables_dir, store_dir)
    return (store.register(f"db-{TABLE}-key", "long"),
            store.register_record(f"db-{TABLE}-value", A.record_schema_of(TABLE_SCHEMA, TABLE)))


def _value_frame(value_schema) -> F.Column:
    fields = A.record_fields(value_schema.schema)
    return A.frame(value_schema.id, A.encode_record(fields, {c: F.col(c) for c in COLUMNS}))


def avro_from_table_rows(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each row as a framed Avro value under the table's registered schema."""
    _, value = _schemas(spark, tables_dir, store_dir)
    return table(spark, tables_dir).select("c1", _value_frame(value).alias("value_frame"))


def published(rows: DataFrame, key_schema: Schema, value_schema: Schema) -> DataFrame:
    """Table rows as the topic's records: keyed by ``c1``, routed and framed."""
    keyed = route_by_table(transform_chain(as_records(rows), [create_key, extract_int]), TOPIC_PREFIX, TABLE)
    return keyed.withColumns({"key_frame": A.frame(key_schema.id, A.encode_long(F.col("key"))),
                              "value_frame": _value_frame(value_schema)})


def keyed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the ingestion publishes: polled rows, keyed, routed, framed."""
    polled = assign_polls(table(spark, tables_dir), CURSOR, POLL_START, POLL_SECONDS)
    return published(polled, *_schemas(spark, tables_dir)).select(
        "topic", "poll", "key", *COLUMNS, "key_frame", "value_frame")


def topic_poller(spark: SparkSession, tables_dir: str, topics_dir: str, state_dir: str,
                 step_seconds: int = POLL_SECONDS) -> TimestampPoller:
    """The ingestion as a job that goes on where it stopped.

    Each poll appends the rows changed in its time to the table's topic below
    ``topics_dir``, with offsets in order of poll, ``update_ts`` and ``c1``.
    ``poll_once`` runs the next poll, ``run_until`` all up to a time, and
    ``output`` reads the topic. ``state_dir`` holds the stored mark. Rows
    without ``update_ts`` are never polled; ``cursor_null_check`` counts them.
    """
    schemas = _schemas(spark, tables_dir, f"{state_dir}/schemas")
    return TimestampPoller(spark, source(tables_dir), CURSOR, state_dir, f"{topics_dir}/{TOPIC_PREFIX}{TABLE}",
                           POLL_START, step_seconds, lambda rows: published(rows, *schemas), order=[CURSOR, "c1"])


def jdbc_to_keyed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed rows polled by update time and published as a keyed Avro topic."""
    return keyed_log(spark, tables_dir)


def avro_json(df: DataFrame) -> F.Column:
    """The value as Avro JSON: fields in schema order, unions tagged with
    their branch type, timestamps as epoch milliseconds."""
    value = F.struct(
        F.col("c1").alias("c1"),
        F.when(F.col("c2").isNotNull(), F.struct(F.col("c2").alias("string"))).alias("c2"),
        F.unix_millis("create_ts").alias("create_ts"),
        F.when(F.col("update_ts").isNotNull(), F.struct(F.unix_millis("update_ts").alias("long"))).alias("update_ts"))
    return F.to_json(value, {"ignoreNullFields": "false"})


def export_topic_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested topic as text lines: key, a tab, the value as Avro JSON."""
    log = keyed_log(spark, tables_dir)
    return log.select("c1", F.concat(F.col("key").cast("string"), F.lit("\t"), avro_json(log)).alias("line"))


def ingest_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table after merging every poll by primary key."""
    changes = keyed_log(spark, tables_dir).select(*COLUMNS, "poll")
    return merge_upsert(None, changes, "c1", "update_ts")


# --- SQL statements of the same results (DuckDB dialect) ---------------------------

JDBC_BULK_READ_SQL = "SELECT c1, c2, create_ts, update_ts FROM source_rows"

JDBC_TIMESTAMP_POLL_SQL = """
SELECT c1, c2, create_ts, update_ts FROM source_rows WHERE update_ts < TIMESTAMPTZ '2026-01-05 06:00:00+00'
"""

CURSOR_NULL_CHECK_SQL = """
SELECT 'source_rows' AS table_name, 'update_ts' AS cursor_column, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE update_ts IS NULL)::BIGINT AS null_cursor FROM source_rows
"""

POLL_SEQUENCE_SQL = """
SELECT greatest(1, floor((epoch_us(update_ts) - epoch_us(TIMESTAMPTZ '2026-01-05 00:00:00+00'))
                         / 21600000000.0) + 1)::BIGINT AS poll, c1, c2, create_ts, update_ts
FROM source_rows WHERE update_ts IS NOT NULL
"""

ROUTE_BY_TABLE_SQL = "SELECT 'mysql-source_rows' AS topic, c1, c2, create_ts, update_ts FROM source_rows"

TRANSFORM_CHAIN_SQL = "SELECT c1 AS key, c1, c2, create_ts, update_ts FROM source_rows"

VALUE_TO_KEY_SQL = "SELECT {'c1': c1} AS key, c1, c2, create_ts, update_ts FROM source_rows"

INGEST_UPSERT_TABLE_SQL = f"SELECT c1, c2, create_ts, update_ts, poll FROM ({POLL_SEQUENCE_SQL})"

POLL_LAG_SQL = f"""
WITH p AS ({POLL_SEQUENCE_SQL}), n AS (SELECT unnest(range(1, (SELECT coalesce(max(poll), 1) FROM p) + 1)) AS poll)
SELECT n.poll::BIGINT AS poll, TIMESTAMPTZ '2026-01-05 00:00:00+00' + n.poll * INTERVAL 6 HOUR AS high, count(p.c1)::BIGINT AS rows,
       max(epoch_ms(TIMESTAMPTZ '2026-01-05 00:00:00+00' + n.poll * INTERVAL 6 HOUR) - epoch_ms(update_ts))::BIGINT AS max_lag_ms
FROM n LEFT JOIN p USING (poll) GROUP BY n.poll
"""
