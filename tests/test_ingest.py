import datetime as dt
import json
import time

import pandas as pd
import pytest

from keyflow.plans import ingest as I
from tests import avro_plain as R
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("query,sql,keys", [
    (I.jdbc_bulk_read, I.JDBC_BULK_READ_SQL, ["c1"]),
    (I.jdbc_incrementing_poll, I.JDBC_BULK_READ_SQL, ["c1"]),
    (I.jdbc_timestamp_poll, I.JDBC_TIMESTAMP_POLL_SQL, ["c1"]),
    (I.cursor_null_check, I.CURSOR_NULL_CHECK_SQL, ["table_name"]),
    (I.jdbc_poll_sequence, I.POLL_SEQUENCE_SQL, ["c1"]),
    (I.poll_lag, I.POLL_LAG_SQL, ["poll"]),
    (I.route_by_table_rows, I.ROUTE_BY_TABLE_SQL, ["c1"]),
    (I.transform_chain_rows, I.TRANSFORM_CHAIN_SQL, ["c1"]),
    (I.extract_key_field_rows, I.TRANSFORM_CHAIN_SQL, ["c1"]),
    (I.ingest_upsert_table, I.INGEST_UPSERT_TABLE_SQL, ["c1"]),
])
def test_matches_sql(spark, odd, query, sql, keys):
    assert_same_rows(query(spark, odd), duck(odd, sql), keys)


def test_value_to_key(spark, small):
    got = I.value_to_key_rows(spark, small).toPandas()
    assert all(k["c1"] == c for k, c in zip(got.key, got.c1))


def test_strict_cursor_check_fails(spark, small):
    with pytest.raises(Exception, match="rows have a null cursor"):
        I.cursor_null_check(spark, small, strict=True).collect()


def test_incrementing_poll_mark(spark, small):
    from keyflow.sources.jdbc import next_increment_mark
    first = I.jdbc_incrementing_poll(spark, small)
    top = next_increment_mark(first, "c1", None)
    assert I.jdbc_incrementing_poll(spark, small, last=top).count() == 0
    assert next_increment_mark(I.jdbc_incrementing_poll(spark, small, last=top), "c1", top) == top


def _ms(ts):
    return int(pd.Timestamp(ts).tz_convert("UTC").value // 1_000_000) if pd.Timestamp(ts).tzinfo else \
        int(pd.Timestamp(ts).value // 1_000_000)


def test_keyed_log_frames(spark, odd):
    got = I.jdbc_to_keyed_log(spark, odd).toPandas()
    rows = duck(odd, I.POLL_SEQUENCE_SQL)
    assert len(got) == len(rows)
    assert set(got.topic) == {"mysql-source_rows"}
    m = got.merge(rows, on="c1", suffixes=("", "_ref"))
    for r in m.itertuples():
        assert r.key == r.c1 and r.poll == r.poll_ref
        assert bytes(r.key_frame) == R.frame(52, R.zigzag_varint(r.c1))
        body = R.zigzag_varint(r.c1)
        body += b"\x00" if r.c2 is None else b"\x02" + R.write_string(r.c2)
        body += R.zigzag_varint(_ms(r.create_ts_ref)) + b"\x02" + R.zigzag_varint(_ms(r.update_ts_ref))
        assert bytes(r.value_frame) == R.frame(53, body)


def test_avro_from_table_rows_round_trip(spark, odd):
    got = I.avro_from_table_rows(spark, odd).toPandas()
    rows = duck(odd, I.JDBC_BULK_READ_SQL).set_index("c1")
    schema = json.loads(duck(odd, "SELECT schema_json FROM schemas WHERE id = 53").schema_json[0])
    assert len(got) == len(rows)
    for c1, f in zip(got.c1, got.value_frame):
        status, sid, v = R.status(f, {53: schema})
        assert status == "ok" and v["c1"] == c1
        assert v["c2"] == (None if pd.isna(rows.c2[c1]) else rows.c2[c1])
        assert (v["update_ts"] is None) == pd.isna(rows.update_ts[c1])


def test_export_json_lines(spark, odd):
    got = I.export_topic_json(spark, odd).toPandas()
    rows = duck(odd, I.POLL_SEQUENCE_SQL).set_index("c1")
    assert len(got) == len(rows)
    for c1, line in zip(got.c1, got.line):
        k, js = line.split("\t", 1)
        assert int(k) == c1
        v = json.loads(js)
        assert list(v) == ["c1", "c2", "create_ts", "update_ts"]
        c2 = rows.c2[c1]
        assert v["c2"] == (None if c2 is None or (isinstance(c2, float) and pd.isna(c2)) else {"string": c2})
        assert v["update_ts"] == {"long": _ms(rows.update_ts[c1])}
        assert js == json.dumps(v, ensure_ascii=False, separators=(",", ":")) or "\\u" in js


def test_upsert_is_idempotent_and_order_free(spark, small):
    from keyflow.sinks.ingest import merge_upsert
    log = I.keyed_log(spark, small).select(*I.COLUMNS, "poll")
    polls = sorted(r.poll for r in log.select("poll").distinct().collect())
    a, b = polls[: len(polls) // 2], polls[len(polls) // 2:]
    part = lambda ps: log.where(log.poll.isin(ps))
    t1 = merge_upsert(merge_upsert(None, part(a), "c1", "update_ts"), part(b), "c1", "update_ts")
    t2 = merge_upsert(merge_upsert(None, part(b), "c1", "update_ts"), part(a), "c1", "update_ts")
    t3 = merge_upsert(t1, part(b), "c1", "update_ts")
    key = lambda df: sorted(map(tuple, df.select(*I.COLUMNS).toPandas().astype(str).values.tolist()))
    assert key(t1) == key(t2) == key(t3) == key(I.ingest_upsert_table(spark, small))


def test_poller_resumes_from_stored_mark(spark, small, scratch_dir):
    from keyflow.sinks.ingest import TimestampPoller
    from keyflow.sources.jdbc import assign_polls
    step = 20 * 24 * 3600
    mk = lambda: TimestampPoller(spark, I.source(small), "update_ts", f"{scratch_dir}/state",
                                 f"{scratch_dir}/out", I.POLL_START, step)
    top = I.table(spark, small).agg({"update_ts": "max"}).first()[0]
    first = mk()
    first.run_until(top, max_polls=2)
    assert first.high_water_mark()[0] == 2
    second = mk()
    last = second.run_until(top)
    assert second.high_water_mark()[1] > top.astimezone(dt.timezone.utc)
    out = second.output().select("poll", *I.COLUMNS)
    exp = assign_polls(I.table(spark, small), "update_ts", I.POLL_START, step).select("poll", *I.COLUMNS)
    assert out.count() == exp.count() == out.exceptAll(exp).count() + exp.count()
    assert out.exceptAll(exp).count() == 0 and exp.exceptAll(out).count() == 0
    assert last == second.high_water_mark()[0]


def test_upsert_table_versions(spark, small, scratch_dir):
    from keyflow.sinks.ingest import latest_version, upsert_table
    log = I.keyed_log(spark, small).select(*I.COLUMNS, "poll")
    target = f"{scratch_dir}/target"
    upsert_table(spark, log.where("poll <= 40"), target, "c1", "update_ts")
    upsert_table(spark, log.where("poll > 40"), target, "c1", "update_ts")
    p = upsert_table(spark, log.where("poll > 40"), target, "c1", "update_ts")
    assert latest_version(spark, target) == 2 and p.endswith("version=2")
    final = spark.read.parquet(p)
    assert final.count() == log.count()
    assert final.subtract(I.ingest_upsert_table(spark, small)).count() == 0


def test_interrupted_poll_leaves_no_rows_even_if_its_next_run_finds_none(spark, small, scratch_dir):
    from keyflow.sinks.ingest import TimestampPoller
    step = dt.timedelta(days=30)
    mk = lambda: TimestampPoller(spark, I.source(small), "update_ts", f"{scratch_dir}/state",
                                 f"{scratch_dir}/out", I.POLL_START, int(step.total_seconds()))
    first = mk()
    first.poll_once()
    # made up for the test: an attempt of poll 2 that wrote rows and was never committed
    I.table(spark, small).write.parquet(f"{scratch_dir}/out/poll=2/attempt=lost")
    second = mk()
    assert second.high_water_mark()[0] == 1
    second.transform = lambda rows: rows.limit(0)
    assert second.poll_once() == 2
    assert second.output().where("poll = 2").count() == 0
    assert second.output().groupBy("c1").count().where("count > 1").count() == 0


def test_marks_do_not_depend_on_the_process_time_zone(spark, small, scratch_dir, monkeypatch):
    from keyflow.sinks.ingest import TimestampPoller
    start = dt.datetime(2026, 10, 24, 23, 30, tzinfo=dt.timezone.utc)  # before clocks go back in Berlin
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        poller = TimestampPoller(spark, I.source(small), "update_ts", f"{scratch_dir}/state", f"{scratch_dir}/out", start, 3600)
        assert poller.run_until(start + dt.timedelta(hours=2)) == 3
        assert poller.high_water_mark() == (3, start + dt.timedelta(hours=3))
    finally:
        monkeypatch.undo()
        time.tzset()


def test_topic_poller_continues_after_a_stop_with_offsets_in_order(spark, small, scratch_dir):
    mk = lambda: I.topic_poller(spark, small, f"{scratch_dir}/topics", f"{scratch_dir}/state", step_seconds=30 * 24 * 3600)
    assert mk().output().count() == 0
    top = I.table(spark, small).agg({"update_ts": "max"}).first()[0]
    mk().run_until(top, max_polls=1)
    mk().run_until(top)
    got = mk().output()
    columns = ["topic", "key", *I.COLUMNS, "key_frame", "value_frame"]
    whole = I.jdbc_to_keyed_log(spark, small).select(columns)
    assert got.count() == whole.count() and got.select(columns).subtract(whole).count() == 0
    rows = got.orderBy("offset").select("offset", "poll", "update_ts", "c1").collect()
    assert [r.offset for r in rows] == list(range(len(rows)))
    assert [r[1:] for r in rows] == sorted(r[1:] for r in rows) and rows[0].poll < rows[-1].poll


def test_a_poll_records_its_range_before_its_output(spark, small, scratch_dir):
    from keyflow.sinks.ingest import TimestampPoller
    poller = TimestampPoller(spark, I.source(small), "update_ts", f"{scratch_dir}/state", f"{scratch_dir}/out", I.POLL_START, 30 * 86400)

    def stop(rows):
        raise KeyboardInterrupt  # made up for the test: the job ends between range and output

    poller._record, record = (lambda *entry: (record(*entry), stop(None))), poller._record
    with pytest.raises(KeyboardInterrupt):
        poller.poll_once()
    poller._record = record
    nulls = I.cursor_null_check(spark, small).first().null_cursor
    assert [(r.poll, r.state, r.null_cursors) for r in poller.log().collect()] == [(1, "started", nulls)]
    assert poller.high_water_mark() == (0, None) and poller.output().count() == 0
    assert poller.poll_once() == 1 and poller.output().count() == poller.committed().first().rows > 0


def test_incrementing_polls_store_their_mark(spark, small, scratch_dir):
    from keyflow.sinks.ingest import IncrementingPoller
    source = I.source(small)
    table = I.table(spark, small)
    middle = table.approxQuantile("c1", [0.5], 0.1)[0]
    read, source.read = source.read, lambda s: table.where(table.c1 < middle)
    first = IncrementingPoller(spark, source, "c1", scratch_dir).poll_once()
    source.read = read
    again = IncrementingPoller(spark, source, "c1", scratch_dir)
    assert first < again.poll_once() == again.poll_once()
    assert again.output().count() == table.count() and again.output().select("c1").distinct().count() == table.count()


def test_upserts_replace_only_the_buckets_they_touch(spark, small, scratch_dir):
    from keyflow.sinks.ingest import upsert_buckets
    from keyflow.sinks.stored import StoredTable
    target = StoredTable(spark, scratch_dir)
    log = I.keyed_log(spark, small).select(*I.COLUMNS, "poll")
    upsert_buckets(target, log.where("poll <= 40"), "c1", "update_ts", buckets=16)
    before = target.state()[1]["parts"]
    touched = upsert_buckets(target, log.where("poll > 40").limit(3), "c1", "update_ts", buckets=16)
    after = target.state()[1]["parts"]
    assert 0 < len(touched) <= 3 and {b for b in after if after[b] != before.get(b)} == touched
    upsert_buckets(target, log.where("poll > 40"), "c1", "update_ts", buckets=16)
    want = I.ingest_upsert_table(spark, small)
    assert target.read().count() == want.count() and target.read().select(want.columns).subtract(want).count() == 0
