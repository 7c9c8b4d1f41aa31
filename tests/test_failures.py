"""Jobs that must fail rather than produce wrong or partial results."""

import pytest
from pyspark.sql import functions as F

from keyflow.functions import avro as A
from keyflow.plans import frames
from keyflow.sources.topics import USER_LOG_SCHEMA, SchemaMismatch, read_table


def test_mistyped_or_missing_column_fails(spark, scratch_dir):
    # made-up rows: offset stored as a string, then a dump without a value column
    spark.createDataFrame([(0, "7", None, "k", None)],
                          "partition int, offset string, ts timestamp, key string, value struct<name:string>") \
        .write.parquet(f"{scratch_dir}/mistyped")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch_dir}/mistyped", USER_LOG_SCHEMA)
    spark.createDataFrame([(0, 7, None, "k")], "partition int, offset bigint, ts timestamp, key string") \
        .write.parquet(f"{scratch_dir}/missing")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch_dir}/missing", USER_LOG_SCHEMA)


def test_strict_decoding_fails_on_bad_frames(spark, odd):
    assert frames.frame_validation(spark, odd).where("value_status NOT IN ('ok', 'null')").count() > 0
    with pytest.raises(Exception, match="bad frame"):
        frames.avro_decode_records(spark, odd, strict=True).collect()


def test_undecodable_key_frame_fails(spark, scratch_dir):
    from keyflow.operators.frames import decode_frames
    from keyflow.sources.registry import Registry, Schema
    reg = Registry([Schema(1, "t-key", 1, "string"),
                    Schema(2, "t-value", 1, {"type": "record", "name": "U",
                                             "fields": [{"name": "name", "type": "string"}]})])
    # made-up frames: a valid key, a truncated key body and a key with a wrong magic byte
    rows = [(0, 1, bytes.fromhex("0000000001046869"), None),
            (0, 2, bytes.fromhex("00000000010468"), None),
            (0, 3, bytes.fromhex("0100000001046869"), None)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary") \
        .withColumn("ts", F.current_timestamp())
    d = decode_frames(df, reg, "t").df
    got = {r.offset: (r.key_status, r.key_text) for r in d.collect()}
    assert got == {1: ("ok", "hi"), 2: ("bad_body", None), 3: ("bad_magic", None)}


def test_field_without_value_or_default_fails():
    fields = [{"name": "name", "type": "string"}, {"name": "age", "type": "int"}]
    with pytest.raises(ValueError, match="no value and no default"):
        frames.conform({"name": F.col("n")}, fields)


def test_null_in_required_field_fails(spark):
    fields = A.record_fields({"type": "record", "name": "U", "fields": [{"name": "name", "type": "string"}]})
    df = spark.createDataFrame([("a",), (None,)], "n string")
    with pytest.raises(Exception, match="cannot encode a null"):
        df.select(A.encode_record(fields, {"name": F.col("n")}).alias("b")).collect()
