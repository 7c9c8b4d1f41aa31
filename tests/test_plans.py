"""Physical-plan properties that matter at scale."""

import re

import pytest
from keyflow.plans import frames, ingest, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    p = plan(users.count_by_key(spark, small))
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in p
    assert "ReadSchema: struct<partition:int,offset:bigint,key:string,value:struct<name:string>>" in p


def test_poll_range_is_pushed_down(spark, small):
    p = plan(ingest.jdbc_timestamp_poll(spark, small))
    assert "PushedFilters: [IsNotNull(update_ts), LessThan(update_ts" in p


def test_joins_are_equi_joins_on_key_and_bucket(spark, small):
    for df in (users.windowed_self_join(spark, small), frames.join_stream_window(spark, small)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "Join [__lk" in p and "__lb" in p


def test_ordered_work_is_sliced(spark, small):
    p = plan(users.table_to_changelog(spark, small))
    assert "__slice" in p
    assert "Window" in p


def test_a_changelog_needs_no_shuffle_to_remove_copies(spark, small):
    assert not re.search(r"hashpartitioning\(partition#\d+, offset#", plan(users.table_to_changelog(spark, small)))


@pytest.mark.parametrize("query", [users.table_to_changelog, users.stream_table_enrich, users.join_table_lookup, users.name_change_log])
def test_a_topic_read_for_two_uses_is_scanned_and_shuffled_once(spark, medium, query):
    df = query(spark, medium)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_counting_keys_does_not_move_values(spark, medium):
    plan = users.count_by_key(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    moved = plan.split("RepartitionByExpression")[1].split("Project [")[1].split("]")[0]
    assert "key#" in moved and "value" not in moved


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_both_sides_of_a_self_join_share_one_shuffle(spark, medium, no_broadcast):
    df = users.windowed_self_join(spark, medium)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?<!\], )Exchange hashpartitioning", final)) == 1


@pytest.mark.parametrize("query", [users.stream_late_records, frames.join_stream_window])
def test_interval_joins_need_no_shuffle_to_remove_copies(spark, medium, query):
    assert not re.search(r"hashpartitioning\(partition#\d+, offset#", plan(query(spark, medium)))


def test_an_as_of_join_moves_each_record_once(spark, medium, no_broadcast):
    df = frames.join_stream_table(spark, medium)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    moved = re.findall(r"(?<!\], )Exchange hashpartitioning\((.*?), \d+\), (\w+)", final)
    assert [by for by, origin in moved if origin == "REPARTITION_BY_NUM"] and "ReusedExchange" in final
    # the others carry one row for each slice of a key
    assert len(moved) == 3 and final.count("FileScan") == 2
