import datetime as dt
import random

import pytest

from keyflow.plans import activity, users
from keyflow.sources.topics import USER_LOG_SCHEMA
from tests.conftest import assert_same_rows, duck

MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("slice_seconds", [600, 86400])
def test_sessions_equal_sql(spark, odd, slice_seconds):
    got = activity.key_activity_sessions(spark, odd, slice_seconds=slice_seconds)
    assert_same_rows(got, duck(odd, activity.KEY_ACTIVITY_SESSIONS_SQL), ["key", "session_start"])


def test_lateness_equals_a_full_sort(spark, odd):
    want = duck(odd, activity.TOPIC_LATENESS_SQL)
    for widths in ({}, {"slice_offsets": 50, "slice_ms": 7}):
        assert_same_rows(activity.topic_lateness(spark, odd, **widths), want, ["partition"])


def topic(spark, folder, rows):
    """A user topic of made-up (key, minutes, name) records; a name None stands for a delete."""
    records = [(0, i, START + minutes * MINUTE, key, None if name is None else (name,)) for i, (key, minutes, name) in enumerate(rows)]
    spark.createDataFrame(records + records[:3], USER_LOG_SCHEMA).write.parquet(f"{folder}/user_log.parquet")
    return folder


def minutes(ts):
    return (ts.astimezone(dt.timezone.utc) - START) / MINUTE


def test_a_late_record_joins_two_sessions_and_the_bound_belongs_to_the_gap(spark, scratch_dir):
    folder = topic(spark, scratch_dir, [("a", 0, "x"), ("a", 10, "x"), ("a", 16, "x"), ("a", 5, "x"), ("A", 5, "x"), ("a", 30, None), (None, 2, "x")])
    got = sorted((r.key, minutes(r.session_start), minutes(r.session_end), r.records)
                 for r in activity.key_activity_sessions(spark, folder).collect())
    assert got == [("A", 5, 5, 1), ("a", 0, 10, 3), ("a", 16, 16, 1)]


def incidents_by_hand(rows, within=5):
    """Connected sets of records with equal key, different names and close times."""
    rows = [r for r in rows if None not in r]
    root = list(range(len(rows)))
    in_conflict = set()
    for i, (k, t, n) in enumerate(rows):
        for j in range(i):
            if rows[j][0] == k and rows[j][2] != n and abs(rows[j][1] - t) <= within:
                in_conflict |= {i, j}
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    groups = {}
    for i in in_conflict:
        groups.setdefault(root[i], []).append(rows[i])
    return sorted((g[0][0], min(t for _, t, _ in g), max(t for _, t, _ in g), len(g), tuple(sorted({n for *_, n in g}))) for g in groups.values())


@pytest.mark.parametrize("slice_seconds", [60, 3600])
def test_incidents_equal_connected_conflicts(spark, scratch_dir, slice_seconds):
    pick = random.Random(4)
    rows = [(pick.choice("abcd "), pick.randrange(600 if i % 3 else 60), pick.choice(["x", "x", "x", "X", "é", "é", "", None])) for i in range(700)]
    folder = topic(spark, scratch_dir, rows)
    got = sorted((r.key, minutes(r.first_ts), minutes(r.last_ts), r.records, tuple(r.names))
                 for r in activity.name_conflict_incidents(spark, folder, slice_seconds=slice_seconds).collect())
    want = incidents_by_hand(rows)
    assert len(want) > 20 and got == want


def test_records_in_incidents_are_those_the_self_join_pairs_with_another_name(spark, odd):
    paired = users.windowed_self_join(spark, odd).collect()
    log = {(r.partition, r.offset): r.value.name for r in users.records(spark, odd).where("value is not null").collect()}
    differ = {(r.left_partition, r.left_offset) for r in paired
              if log[r.left_partition, r.left_offset] != log[r.right_partition, r.right_offset]
              and None not in (log[r.left_partition, r.left_offset], log[r.right_partition, r.right_offset])}
    assert sum(r.records for r in activity.name_conflict_incidents(spark, odd).collect()) == len(differ)
