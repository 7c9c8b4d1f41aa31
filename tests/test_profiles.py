import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.plans import frames, profiles
from keyflow.plans.frames import TOPIC
from keyflow.sinks.stored import StoredTable
from keyflow.sources.topics import distinct_records, user_log
from tests import avro_plain as R
from tests.conftest import duck


def plain(v):
    return v if isinstance(v, (bytes, bytearray)) else None


@pytest.fixture(scope="module")
def records(odd):
    """Every record of the framed topic, decoded in plain Python: status of key and value, key, value."""
    raw = duck(odd, 'SELECT DISTINCT partition, "offset", ts, key, value FROM user_frames')
    schemas = R.load_schemas(duck(odd, "SELECT * FROM schemas").to_dict("records"))
    keys, values = ({i: s for i, (subject, _, s) in schemas.items() if subject == f"{TOPIC}-{side}"} for side in ("key", "value"))
    out = []
    for r in raw.itertuples(index=False):
        ks, _, key = R.status(plain(r.key), keys)
        vs, sid, value = R.status(plain(r.value), values)
        out.append((r.partition, r.offset, r.ts.tz_convert("UTC").to_pydatetime(), ks, vs, key, value, sid))
    return out


def valid(records):
    return [r for r in records if r[3] == "ok" and r[4] in ("ok", "null")]


def profile(value):
    return None if value is None else (value["name"], value.get("age"), value.get("email"))


def utc(ts):
    return ts and ts.astimezone(dt.timezone.utc)


def history_by_hand(records):
    versions = defaultdict(dict)
    for p, o, ts, _, _, key, value, _ in sorted(valid(records), key=lambda r: r[1::-1]):
        versions[key][ts] = profile(value)
    out = set()
    for key, by_time in versions.items():
        held = None
        for ts, now in sorted(by_time.items()):
            if held and now != held[1]:
                out.add((key, held[0], ts, *held[1]))
            if not held or now != held[1]:
                held = now and (ts, now)
        if held:
            out.add((key, held[0], None, *held[1]))
    return out


def test_history_equals_that_of_each_key_by_hand(spark, odd, records):
    for width in (3600, 10**7):
        got = [(r.key, utc(r.valid_from), utc(r.valid_to), *r[3:]) for r in profiles.profile_history(spark, odd, slice_seconds=width).collect()]
        assert len(got) == len(set(got)) and set(got) == history_by_hand(records)


def test_enriched_records_find_the_same_profile_in_the_history(spark, odd):
    joined = frames.join_stream_table(spark, odd)
    history = profiles.profile_history(spark, odd).withColumnRenamed("name", "n")
    found = joined.join(history, "key").where("valid_from <= ts and (valid_to is null or ts < valid_to)")
    same = found.where("n <=> table_name and age <=> table_age and email <=> table_email")
    assert joined.count() == found.count() == same.count() > 0


def loads_by_hand(records):
    weeks, winner, out = defaultdict(list), {}, []
    for r in valid(records):
        day = r[2].date()
        weeks[day - dt.timedelta(days=day.weekday())].append(r)
    for week, rows in sorted(weeks.items()):
        before = dict(winner)
        for p, o, _, _, _, key, value, _ in rows:
            winner[key] = max(winner.get(key, ((-1, -1), None)), ((o, p), profile(value)), key=lambda w: w[0])
        live = lambda table, k: k in table and table[k][1] is not None
        changed = Counter((live(before, k), live(winner, k)) for k in winner if before.get(k) != winner[k])
        out.append((week, changed[False, True], changed[True, True], changed[True, False], sum(w[1] is not None for w in winner.values())))
    return out


def test_weekly_loads_go_on_after_a_stop_and_end_with_the_latest_table(spark, odd, records, scratch_dir):
    profiles.load_weeks(spark, odd, scratch_dir, buckets=8, max_weeks=2)
    got = profiles.incremental_user_table(spark, odd, scratch_dir)
    assert sorted(map(tuple, got.collect())) == loads_by_hand(records)
    table = StoredTable(spark, f"{scratch_dir}/table")
    current, latest = profiles.current_profiles(table), frames.decoded_latest_table(spark, odd).drop("schema_id")
    assert current.count() == latest.count() and current.subtract(latest.select(current.columns)).count() == 0
    # loading a week again changes no row and leaves all parts as they are
    parts = table.state()[1]["parts"]
    again = profiles.valid_profiles(spark, odd, scratch_dir).where("ts < '2026-01-12'")
    assert profiles.load_changes(table, again)["inserted"] == 0 and table.state()[1]["parts"] == parts
    # one changed key replaces only the part it is in
    one = current.limit(1).select("key", "partition", (F.col("offset") + 10**6).alias("offset"), "ts", F.lit(True).alias("tombstone"), *profiles.PROFILE)
    assert profiles.load_changes(table, one, buckets=64)["deleted"] == 1
    assert sum(parts.get(k) != v for k, v in table.state()[1]["parts"].items()) == 1


def test_records_of_an_unknown_schema_are_published_once_it_is_known(spark, odd, records, scratch_dir):
    newest = max(r[7] or 0 for r in records)
    want = set()
    for p, o, ts, ks, vs, key, value, sid in records:
        good = ks in ("ok", "null") and vs in ("ok", "null")
        fields = (key, *(profile(value) or (None,) * 3)) if good else (None,) * 4
        want.add((p, o, ts, (2 if sid == newest else 1) if good else None, ks, vs, *fields))
    for _ in range(2):  # replaying again publishes nothing
        got = [(r[0], r[1], utc(r.ts), *r[3:]) for r in profiles.replay_quarantine(spark, odd, scratch_dir).collect()]
        assert len(got) == len(want) and set(got) == want
    held = StoredTable(spark, scratch_dir).read(["quarantined"]).select("partition", "offset", "ts", "key_frame", "value_frame")
    raw = frames.quarantine(spark, odd).select("partition", "offset", "ts", "key", "value")
    assert held.count() == raw.count() and held.subtract(raw).count() == 0


def test_shares_of_schema_versions_equal_counts_by_hand(spark, odd, records):
    counts = Counter((r[2].date(), r[7]) for r in records if r[4] == "ok")
    days = Counter()
    for (day, _), n in counts.items():
        days[day] += n
    got = {(r.day, r.schema_id): (r.records, r.share) for r in profiles.schema_version_drift(spark, odd).collect()}
    assert got == {(day, sid): (n, n / days[day]) for (day, sid), n in counts.items()}


def test_disagreeing_keys_equal_a_comparison_by_hand(spark, odd, records):
    def state(latest, key):
        if key not in latest:
            return "absent", None
        return ("deleted", None) if latest[key][1] is None else ("live", latest[key][1][0])

    log, table = {}, {}
    for r in distinct_records(user_log(spark, odd)).where("key is not null").collect():
        log[r.key] = max(log.get(r.key, ((-1, -1), None)), ((r.offset, r.partition), r.value and (r.value.name,)), key=lambda w: w[0])
    for p, o, _, _, _, key, value, _ in valid(records):
        table[key] = max(table.get(key, ((-1, -1), None)), ((o, p), profile(value)), key=lambda w: w[0])
    want = {(k, *state(log, k), *state(table, k)) for k in log.keys() | table.keys()
            if "live" in (state(log, k)[0], state(table, k)[0]) and state(log, k) != state(table, k)}
    got = list(map(tuple, profiles.reconcile_user_topics(spark, odd).collect()))
    assert len(got) == len(set(got)) and set(got) == want and want
