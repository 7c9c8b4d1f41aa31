import pandas as pd
import pytest

from keyflow.plans import users as U
from tests.conftest import assert_same_rows, duck

ID = ["partition", "offset"]
PAIR_ID = ["left_partition", "left_offset", "right_partition", "right_offset"]

CASES = [
    (U.read_record_topic, U.READ_RECORD_TOPIC_SQL, ID),
    (U.dedupe_redelivered, U.READ_RECORD_TOPIC_SQL, ID),
    (U.copy_stream_to_topic, U.READ_RECORD_TOPIC_SQL, ID),
    (U.filter_records, U.READ_RECORD_TOPIC_SQL, ID),
    (U.topic_partition_stats, U.TOPIC_PARTITION_STATS_SQL, ["partition"]),
    (U.map_records, U.MAP_RECORDS_SQL, ID),
    (U.map_values, U.MAP_RECORDS_SQL, ID),
    (U.fn_concat_labels, U.FN_CONCAT_LABELS_SQL, ID),
    (U.count_by_key, U.COUNT_BY_KEY_SQL, ["key"]),
    (U.group_by_selector, U.GROUP_BY_SELECTOR_SQL, ["name"]),
    (U.table_to_changelog, U.TABLE_TO_CHANGELOG_SQL, ID),
    (U.table_latest_by_key, U.TABLE_LATEST_BY_KEY_SQL, ["key"]),
    (U.compact_topic, U.COMPACT_TOPIC_SQL, ["key"]),
    (U.name_change_log, U.NAME_CHANGE_LOG_SQL, ID),
    (U.stream_table_enrich, U.STREAM_TABLE_ENRICH_SQL, ID),
    (U.join_table_lookup, U.JOIN_TABLE_LOOKUP_SQL, ID),
    (U.window_pair_counts, U.WINDOW_PAIR_COUNTS_SQL, ["key"]),
    (U.windowed_key_anomalies, U.WINDOWED_KEY_ANOMALIES_SQL, ["key", "window_start"]),
    (U.late_record_count, U.LATE_RECORD_COUNT_SQL, ["dropped"]),
    (U.fn_field_as_string, U.FN_FIELD_AS_STRING_SQL, ID),
    (U.hot_keys, U.HOT_KEYS_SQL, ["key"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql, keys):
    assert_same_rows(query(spark, odd), duck(odd, sql), keys)


@pytest.mark.parametrize("query,sql", [
    (U.table_to_changelog, U.TABLE_TO_CHANGELOG_SQL),
    (U.name_change_log, U.NAME_CHANGE_LOG_SQL),
    (U.stream_table_enrich, U.STREAM_TABLE_ENRICH_SQL),
])
def test_tiny_slices_give_same_rows(spark, small, query, sql):
    # Slices of 8 offsets split every key, hot or not, into many slices.
    assert_same_rows(query(spark, small, slice_offsets=8), duck(small, sql), ID)


def test_self_join_matches_sql(spark, small):
    assert_same_rows(U.windowed_self_join(spark, small), duck(small, U.WINDOWED_SELF_JOIN_SQL), PAIR_ID)


def test_late_records_match_sql(spark, small):
    assert_same_rows(U.stream_late_records(spark, small), duck(small, U.STREAM_LATE_RECORDS_SQL), PAIR_ID)


def test_pair_counts_agree_with_self_join(spark, small):
    counts = U.window_pair_counts(spark, small).toPandas()
    pairs = U.windowed_self_join(spark, small).toPandas()
    assert counts.pairs.sum() == len(pairs)
    assert (counts.pairs >= counts.records).all()
    assert ((counts.pairs - counts.records) % 2 == 0).all()


def test_print_and_action_lines(spark, small):
    lines = U.print_stream(spark, small).toPandas()
    recs = U.read_record_topic(spark, small).toPandas()
    m = lines.merge(recs, on=ID)
    assert len(m) == len(recs)
    import json
    for line, k, v in zip(m.line, m.key, m.value):
        text = "null" if v is None else '{"name": ' + json.dumps(v["name"], ensure_ascii=False) + "}"
        assert line == f"[KSTREAM-SOURCE-0000000000]: {'null' if k is None else k}, {text}"
    fan = U.stream_fan_out(spark, small).toPandas()
    assert sorted(fan.branch.unique()) == ["foreach", "print"]
    assert len(fan) == 2 * len(recs)


def test_approx_distinct_keys(spark, medium):
    exact = duck(medium, "SELECT CAST(ts AS DATE) AS day, count(DISTINCT key) AS n FROM user_log "
                         "WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1")
    got = U.approx_distinct_keys(spark, medium).toPandas()
    got["day"] = got["day"].astype(str)
    exact["day"] = pd.to_datetime(exact["day"]).dt.strftime("%Y-%m-%d")
    m = got.merge(exact, on="day")
    assert len(m) == len(exact) == len(got)
    assert ((m.distinct_keys - m.n).abs() <= 0.05 * m.n).all()


def test_dedupe_report_counts_copies(spark, odd):
    from keyflow.sources.topics import user_log
    out, copies_removed = U.dedupe_report(user_log(spark, odd))
    kept = out.count()
    rows = duck(odd, "SELECT count(*) AS n FROM user_log").n[0]
    assert copies_removed() == rows - kept > 0


def test_fine_slices_give_same_pair_counts_and_lateness(spark, odd):
    # one-second time slices and 8-offset slices: every key and partition spans many slices
    assert_same_rows(U.window_pair_counts(spark, odd, slice_ms=1000), duck(odd, U.WINDOW_PAIR_COUNTS_SQL), ["key"])
    assert_same_rows(U.late_record_count(spark, odd, slice_offsets=8), duck(odd, U.LATE_RECORD_COUNT_SQL),
                     ["dropped"])
