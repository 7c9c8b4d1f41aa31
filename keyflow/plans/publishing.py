"""Bulk publishing of database tables as framed Avro topics.

Each table goes to the topic ``mysql-<table>`` with its first column as key.
Its value schema is derived from the table and registered in a schema store
before any frame carries its id, so whoever reads the topic finds it there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import avro as A
from keyflow.plans.frames import schema_store
from keyflow.plans.ingest import TOPIC_PREFIX
from keyflow.session import new_folder
from keyflow.sinks.stored import StoredTable
from keyflow.sources.schema_store import SchemaStore
from keyflow.sources.topics import topic_path

TABLES = ["customer", "supplier", "part", "orders"]


def with_instants(table: DataFrame) -> DataFrame:
    """Times without a zone, as databases return them, read as UTC."""
    return table.withColumns({
        f.name: F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(f.name)).cast("timestamp")
        for f in table.schema.fields if isinstance(f.dataType, T.TimestampNTZType)})


def publish_table(table: DataFrame, name: str, store: SchemaStore, topics_dir: str) -> StoredTable:
    """Write a whole table as the records of its topic below ``topics_dir``, in place of an earlier load.

    The first column is the key and never null. Records are numbered within
    the partition that writes them: a bulk load has no order of its own, so
    nothing is sorted or shuffled. The commit keeps the ids of both schemas.
    """
    table, topic = with_instants(table), TOPIC_PREFIX + name
    key = table.columns[0]
    columns = T.StructType([T.StructField(f.name, f.dataType, f.name != key) for f in table.schema.fields])
    value_schema = store.register(f"{topic}-value", A.record_schema_of(columns, name))
    key_schema = store.register(f"{topic}-key", A.avro_type_of(columns[key].dataType))
    body = A.encode_record(A.record_fields(value_schema.schema), {c: F.col(c) for c in table.columns})
    records = table.select(
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("ts"),
        A.frame(key_schema.id, A.encode_value(F.col(key), key_schema.schema)).alias("key"),
        A.frame(value_schema.id, body).alias("value"))
    stored = StoredTable(table.sparkSession, f"{topics_dir}/{topic}")
    stored.replace(records, key_schema=key_schema.id, value_schema=value_schema.id)
    return stored


def published_rows(stored: StoredTable, topic: str, store: SchemaStore) -> DataFrame:
    """``topic``, decoded ``key``, ``schema_id`` and Avro ``body`` of every record of a topic."""
    key_schema = store.registry().get(stored.state()[1]["key_schema"])
    records = stored.read().select(A.frame_body(F.col("key")).alias("key_body"), "value")
    decoded, key, _ = A.decode_primitive(records, "key_body", key_schema.schema, "key")
    return decoded.select(F.lit(topic).alias("topic"), key.alias("key"),
                          A.frame_schema_id(F.col("value")).cast("int").alias("schema_id"),
                          A.frame_body(F.col("value")).alias("body"))


def bulk_publish_tables(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load customer, supplier, part and orders into topics, each under a newly registered schema.

    ``work_dir`` holds the topics and the schema store; a run in the same
    folder uses the ids stored there again. By default it is a new folder.
    """
    work_dir = work_dir or new_folder(spark, "published")
    store = schema_store(spark, tables_dir, f"{work_dir}/schemas")
    loaded = []
    for name in TABLES:
        topic = publish_table(spark.read.parquet(topic_path(tables_dir, name)), name, store, f"{work_dir}/topics")
        loaded.append(published_rows(topic, TOPIC_PREFIX + name, store))
    return reduce(DataFrame.unionByName, loaded)
