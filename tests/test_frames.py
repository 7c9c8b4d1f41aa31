import pandas as pd
import pytest

from keyflow.plans import frames as FR
from tests import avro_plain as R
from tests.conftest import duck

ID = ["partition", "offset"]


def _null(v):
    return v is None or v is pd.NA or (isinstance(v, float) and v != v)


def same_bytes(a, b):
    return (_null(a) and _null(b)) or (not _null(a) and not _null(b) and bytes(a) == bytes(b))


@pytest.fixture(scope="module")
def expected_frames(odd):
    raw = duck(odd, 'SELECT DISTINCT partition, "offset", ts, key, value FROM user_frames')
    schemas = R.load_schemas(duck(odd, "SELECT * FROM schemas").to_dict("records"))
    keys = {i: s for i, (subj, _, s) in schemas.items() if subj == "user-frames-key"}
    vals = {i: s for i, (subj, _, s) in schemas.items() if subj == "user-frames-value"}
    rows = []
    for r in raw.to_dict("records"):
        ks, _, kv = R.status(r["key"], keys)
        vs, vid, vv = R.status(r["value"], vals)
        rows.append(dict(partition=r["partition"], offset=r["offset"], ts=r["ts"], key_status=ks,
                         value_status=vs, key=kv, schema_id=vid, value=vv, raw_value=r["value"]))
    return pd.DataFrame(rows), schemas


def test_frame_validation(spark, odd, expected_frames):
    ref, _ = expected_frames
    got = FR.frame_validation(spark, odd).toPandas()
    m = got.merge(ref, on=ID, suffixes=("", "_ref"))
    assert len(m) == len(ref) == len(got)
    assert (m.key_status == m.key_status_ref).all()
    assert (m.value_status == m.value_status_ref).all()
    assert set(ref.value_status) >= {"ok", "null", "bad_magic"}


def test_decode_records(spark, odd, expected_frames):
    ref, schemas = expected_frames
    good = ref[ref.key_status.isin(["ok", "null"]) & ref.value_status.isin(["ok", "null"])]
    got = FR.avro_decode_records(spark, odd).toPandas()
    m = got.merge(good, on=ID, suffixes=("", "_ref"))
    assert len(m) == len(good) == len(got)
    for r in m.itertuples():
        assert r.key == r.key_ref or (r.key is None and r.key_ref is None)
        assert r.tombstone == (r.value is None)
        if r.value is not None:
            assert r.schema_id == r.schema_id_ref
            assert r.version == schemas[r.schema_id_ref][1]
            assert r.name == r.value["name"]
            assert (None if pd.isna(r.age) else int(r.age)) == r.value.get("age")
            assert r.email == r.value.get("email")


def test_reader_schema_defaults(spark, odd, expected_frames):
    ref, _ = expected_frames
    good = ref[ref.key_status.isin(["ok", "null"]) & (ref.value_status == "ok")]
    got = FR.avro_decode_reader_schema(spark, odd).toPandas()
    m = got.merge(good, on=ID, suffixes=("", "_ref"))
    assert len(m) == len(good) == len(got)
    for r in m.itertuples():
        assert r.name == r.value["name"]
        assert r.age == r.value.get("age", -1)
        assert r.email == r.value.get("email")


def test_frames_per_schema(spark, odd, expected_frames):
    ref, schemas = expected_frames
    ok = ref[ref.value_status == "ok"]
    exp = ok.groupby("schema_id").size().to_dict()
    got = FR.frames_per_schema(spark, odd).toPandas()
    assert dict(zip(got.schema_id, got.records)) == exp
    assert all(got.subject == "user-frames-value")


def test_primitive_keys_round_trip(spark, small):
    from pyspark.sql import functions as F
    from keyflow.functions import avro as A
    raw = duck(small, 'SELECT DISTINCT partition, "offset", key FROM user_frames')
    got = FR.avro_primitive_keys(spark, small)
    refr = got.select("partition", "offset", A.frame(1, A.encode_string(F.col("key_text"))).alias("k")).toPandas()
    m = refr.merge(raw, on=ID)
    assert len(m) == len(raw)
    for a, b in zip(m.k, m.key):
        assert same_bytes(a, b)


def test_encoders_match_plain_writer(spark, small):
    recs = duck(small, 'SELECT DISTINCT partition, "offset", key, value FROM user_log')
    enc = FR.avro_encode_records(spark, small).toPandas().merge(recs, on=ID)
    pub = FR.publish_records(spark, small).toPandas().merge(recs, on=ID)
    fixed = FR.avro_encode_fixed_schema(spark, small).toPandas().merge(recs, on=ID)
    assert len(enc) == len(pub) == len(fixed) == len(recs)
    for r in enc.itertuples():
        want = None if _null(r.value) else R.frame(31, R.write_string(r.value["name"]))
        assert same_bytes(r.value_frame, want)
    for r in pub.itertuples():
        wk = None if _null(r.key) else R.frame(1, R.write_string(r.key))
        assert same_bytes(r.key_frame, wk)
    for r in fixed.itertuples():
        want = None if _null(r.value) else R.frame(45, R.write_string(r.value["name"]) + b"\x01\x00")
        assert same_bytes(r.value_frame, want)


def _decoded_pdf(expected_frames):
    ref, _ = expected_frames
    good = ref[ref.key_status.isin(["ok", "null"]) & ref.value_status.isin(["ok", "null"])]
    return good[good.key.notna()].copy()


def test_decoded_latest_table(spark, odd, expected_frames):
    good = _decoded_pdf(expected_frames)
    win = good.sort_values(["offset", "partition"]).groupby("key").tail(1)
    win = win[win.value.notna()]
    got = FR.decoded_latest_table(spark, odd).toPandas()
    assert len(got) == len(win)
    m = got.merge(win, on="key", suffixes=("", "_ref"))
    assert (m.offset == m.offset_ref).all() and (m.name == m.value.map(lambda v: v["name"])).all()


def test_framed_stream_table_enrich(spark, odd, expected_frames):
    good = _decoded_pdf(expected_frames).sort_values(["key", "offset", "partition"])
    good["prev"] = good.groupby("key")["value"].shift(1)
    exp = good[good.value.notna() & good.prev.notna()]
    got = FR.framed_stream_table_enrich(spark, odd, slice_offsets=16).toPandas()
    m = got.merge(exp, on=ID)
    assert len(m) == len(exp) == len(got)
    assert all(v == f"left={a['name']}, right={b['name']}" for v, a, b in zip(m.value_x, m.value_y, m.prev))


def test_framed_self_join(spark, small):
    got = FR.framed_self_join(spark, small).toPandas()
    d = FR.avro_decode_records(spark, small).toPandas()
    d = d[d.key.notna() & ~d.tombstone]
    j = d.merge(d, on="key")
    j = j[(j.ts_x - j.ts_y).abs() <= pd.Timedelta(minutes=5)]
    assert len(got) == len(j)


def test_join_stream_window(spark, small):
    got = FR.join_stream_window(spark, small).toPandas()
    d = FR.avro_decode_records(spark, small).toPandas()
    d = d[d.key.notna() & ~d.tombstone]
    log = duck(small, 'SELECT DISTINCT partition, "offset", ts, key, value FROM user_log '
                      'WHERE key IS NOT NULL AND value IS NOT NULL')
    log["ts"] = log.ts.dt.tz_convert("UTC").dt.tz_localize(None)
    j = log.merge(d, on="key")
    j = j[(j.ts_x - j.ts_y).abs() <= pd.Timedelta(minutes=5)]
    assert len(got) == len(j)
    assert set(zip(got.left_offset, got.right_offset)) == set(zip(j.offset_x, j.offset_y))


@pytest.mark.parametrize("inclusive", [True, False])
def test_join_stream_table(spark, small, inclusive):
    got = FR.join_stream_table(spark, small, inclusive=inclusive, slice_seconds=600).toPandas()
    d = FR.avro_decode_records(spark, small).toPandas()
    d = d[d.key.notna()].sort_values(["ts", "offset"])
    log = duck(small, 'SELECT DISTINCT partition, "offset", ts, key, value FROM user_log '
                      'WHERE key IS NOT NULL AND value IS NOT NULL')
    log["ts"] = log.ts.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    d["ts"] = d.ts.astype("datetime64[us]")
    exp = []
    by_key = {k: g for k, g in d.groupby("key")}
    for r in log.itertuples():
        g = by_key.get(r.key)
        if g is None:
            continue
        c = g[g.ts <= r.ts] if inclusive else g[g.ts < r.ts]
        if len(c) == 0:
            continue
        v = c.sort_values(["ts", "offset"]).iloc[-1]
        if v.tombstone:
            continue
        exp.append((r.partition, r.offset, v.partition, v.offset))
    assert sorted(exp) == sorted(zip(got.partition, got.offset, got.table_partition, got.table_offset))
