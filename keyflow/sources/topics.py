"""Topics read in the common record envelope.

A topic dump holds one row per consumed record:
``partition INT, offset BIGINT, ts TIMESTAMP, key, value``.  Rows that agree on
``(partition, offset)`` are redelivered copies of one record and are equal in
every column, so a record is a distinct ``(partition, offset)``.

Topics are always read with a declared schema.  The file schema is checked
first so that a missing or mistyped column fails the job instead of silently
reading as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["partition", "offset"]

USER_VALUE = T.StructType([T.StructField("name", T.StringType())])

USER_LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", USER_VALUE),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

FRAMES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

SOURCE_ROWS_SCHEMA = T.StructType([
    T.StructField("c1", T.LongType()),
    T.StructField("c2", T.StringType()),
    T.StructField("create_ts", T.TimestampType()),
    T.StructField("update_ts", T.TimestampType()),
])


class SchemaMismatch(ValueError):
    """A stored topic lacks a declared column or stores it with another type."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def check_schema(stored: T.StructType, declared: T.StructType, where: str = "") -> None:
    """Fail unless every declared column is stored with the declared type."""
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{where}: required column {f.name!r} is missing")
        if _strip_nullability(have[f.name]) != _strip_nullability(f.dataType):
            raise SchemaMismatch(
                f"{where}: column {f.name!r} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch read of a Parquet topic or table with a declared, verified schema.

    Only the file footer is inspected for the check; the scan itself uses the
    declared schema, so column pruning and filter pushdown reach Parquet.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Streaming read of a Parquet topic directory with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Kafka topic in the envelope, with raw binary key and value.

    Needs the Kafka connector on the classpath; decode values with
    :mod:`keyflow.functions.avro` or a cast to string.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return df.select("partition", "offset", F.col("timestamp").alias("ts"), "key", "value")


def distinct_records(df: DataFrame, record_id: Sequence[str] = RECORD_ID, together: Sequence[str] = (),
                     order: Sequence[str] = ()) -> DataFrame:
    """Drop redelivered copies: one row per ``(partition, offset)``.

    Copies are equal in every column, so keeping any one is exact.  The
    records are hashed on ``(partition, offset)`` first, which spreads them
    evenly however skewed the keys are.  Copies are rare, so a map-side
    partial aggregate would remove little; it would also have to sort every
    scan split (string and binary columns rule out hash aggregation).  After
    the exchange one sort per task serves the whole deduplication.

    A next step that needs its rows ``together`` by some columns and in an
    ``order`` brings copies side by side anyway, as they are equal in these
    columns too.  Then they are removed there, in the exchange and the sort
    of that step.
    """
    if not together:
        return df.repartition(*record_id).dropDuplicates([*record_id])
    side_by_side = Window.partitionBy(*together).orderBy(*order, *[c for c in record_id if c not in order])
    copy = F.lag(F.lit(True), 1, False).over(side_by_side)
    for c in record_id:
        copy = copy & F.col(c).eqNullSafe(F.lag(c).over(side_by_side))
    return df.withColumn("__copy", copy).where(~F.col("__copy")).drop("__copy")


def topic_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def user_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, topic_path(sf_dir, "user_log"), USER_LOG_SCHEMA)


def text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, topic_path(sf_dir, "text_lines"), TEXT_LINES_SCHEMA)


def user_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, topic_path(sf_dir, "user_frames"), FRAMES_SCHEMA)


def source_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, topic_path(sf_dir, "source_rows"), SOURCE_ROWS_SCHEMA)
