import json
import struct
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.functions import avro as A
from keyflow.operators.frames import decode_frames
from keyflow.plans import frames, ingest, publishing
from keyflow.sinks.stored import ConcurrentChange, StoredTable
from keyflow.sources.schema_store import SchemaStore
from tests import avro_plain as R
from tests.conftest import duck


def test_every_body_decodes_to_its_row(spark, odd, scratch_dir):
    got = publishing.bulk_publish_tables(spark, odd, scratch_dir).toPandas()
    store = SchemaStore(spark, f"{scratch_dir}/schemas")
    given = set(duck(odd, "SELECT id FROM schemas").id)
    assert got.groupby("topic").schema_id.nunique().tolist() == [1] * 4
    assert got.schema_id.nunique() == 4 and not given & set(got.schema_id)
    for name in publishing.TABLES:
        rows = duck(odd, f"SELECT * FROM '{odd}/{name}.parquet'")
        mine = got[got.topic == f"mysql-{name}"]
        schema = store.registry().get(int(mine.schema_id.iloc[0]))
        assert (schema.subject, schema.version) == (f"mysql-{name}-value", 1)
        assert schema.schema["name"] == name and [f["name"] for f in schema.schema["fields"]] == list(rows.columns)
        want = {r[0]: r for r in rows.itertuples(index=False)}
        assert sorted(mine.key) == sorted(want)
        for key, body in zip(mine.key, mine.body):
            value, end = R.read_value(schema.schema, bytes(body), 0)
            assert end == len(body)
            for have, expected in zip(value.values(), want[key]):
                if isinstance(expected, pd.Timestamp):
                    expected = expected.value // 1_000_000
                assert have == expected or have is None and pd.isna(expected)


def test_a_repeated_load_uses_its_ids_again_and_replaces_the_topic(spark, odd, scratch_dir):
    ids = [sorted(map(tuple, publishing.bulk_publish_tables(spark, odd, scratch_dir).select("topic", "schema_id").distinct().collect()))
           for _ in range(2)]
    assert ids[0] == ids[1]
    topic = StoredTable(spark, f"{scratch_dir}/topics/mysql-supplier")
    assert topic.state()[0] == 2 and topic.read().count() == spark.read.parquet(f"{odd}/supplier.parquet").count()
    assert len(topic.superseded()) == 1


def test_a_new_session_decodes_the_topics_from_the_stored_schemas(spark, odd, scratch_dir):
    publishing.bulk_publish_tables(spark, odd, scratch_dir)
    other = spark.newSession()
    store = SchemaStore(other, f"{scratch_dir}/schemas")
    topic = StoredTable(other, f"{scratch_dir}/topics/mysql-part").read()
    decoded = decode_frames(topic, store.registry(), "mysql-part").df
    assert {(r.key_status, r.value_status) for r in decoded.select("key_status", "value_status").distinct().collect()} == {("ok", "ok")}
    names = ["p_partkey", "p_name", "p_brand", "p_type", "p_size", "p_retailprice"]
    table = other.read.parquet(f"{odd}/part.parquet").select(names)
    assert decoded.select(names).exceptAll(table).count() == 0 == table.exceptAll(decoded.select(names)).count()


def test_jobs_that_register_at_once_never_share_an_id(spark, scratch_dir):
    given = spark.createDataFrame([(7, "a-value", 1, '"int"')], "id int, subject string, version int, schema_json string")
    stores = [SchemaStore(spark, scratch_dir, given) for _ in range(8)]
    wanted = [(f"topic{i % 5}", ["long", "string", "double"][i % 3]) for i in range(60)]
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(lambda job: stores[job[0] % 8].register(*job[1]), enumerate(wanted)))
    by_id = {}
    for (subject, schema), entry in zip(wanted, found):
        assert by_id.setdefault(entry.id, (subject, schema)) == (subject, schema) and entry.id > 7
    assert len(by_id) == len(set(wanted)) == 15
    for subject in {s for s, _ in wanted}:
        assert sorted(s.version for s in stores[0].registry().subject(subject)) == [1, 2, 3]
    assert stores[0].register("a-value", "int").id == 7


def test_a_change_on_top_of_another_fails_and_leaves_the_table(spark, scratch_dir):
    table = StoredTable(spark, scratch_dir)
    table.replace(spark.range(5))
    after = table.state()[0]
    table.replace(spark.range(3))
    with pytest.raises(ConcurrentChange):
        table.commit(after, table.write(spark.range(9)))
    assert table.read().count() == 3


def test_doubles_equal_ieee_bytes(spark):
    values = [0.0, -0.0, 1.5, -2.25e-308, 5e-324, 1.7976931348623157e308, float("inf"), float("-inf"), float("nan"), 0.1]
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    schema = {"type": "record", "name": "r", "fields": [{"name": "v", "type": ["null", "double"]}]}
    made = rows.select("v", A.encode_record(A.record_fields(json.dumps(schema)), {"v": F.col("v")}).alias("body"), F.lit(1).alias("id"))
    decoded, columns, oks = A.decode_versions(made, "body", "id", {1: schema}, "x")
    for r in decoded.select("v", "body", columns[1]["v"].alias("back"), oks[1].alias("ok")).collect():
        assert r.ok and repr(r.back) == repr(r.v)
        assert bytes(r.body) == (b"\0" if r.v is None else b"\2" + struct.pack("<d", r.v))
    short = made.select(F.substring("body", 1, 5).alias("body"), "id").where("octet_length(body) = 5")
    decoded, _, oks = A.decode_versions(short, "body", "id", {1: schema}, "x")
    assert decoded.where(oks[1]).count() == 0


def test_encoding_registers_a_schema_that_nobody_has(spark, odd, scratch_dir):
    """Without the user schema in the schema table, it is stored once and used again."""
    for name in ("user_log", "source_rows"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch_dir}/in/{name}.parquet")
    spark.read.parquet(f"{odd}/schemas.parquet").where("id = 1").write.parquet(f"{scratch_dir}/in/schemas.parquet")
    ids = {tuple(frames.avro_encode_records(spark, f"{scratch_dir}/in", f"{scratch_dir}/store").where("schema_id is not null").first()[2:3])
           for _ in range(2)}
    assert ids == {(2,)}
    ingest.avro_from_table_rows(spark, f"{scratch_dir}/in", f"{scratch_dir}/store")
    stored = SchemaStore(spark, f"{scratch_dir}/store").registry()
    assert [(s.id, s.subject) for s in stored.schemas] == [
        (2, "user-frames-value"), (3, "db-source_rows-key"), (4, "db-source_rows-value")]
