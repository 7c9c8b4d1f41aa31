import glob
import os

from pyspark.sql import functions as F

from keyflow.plans import users
from keyflow.sources.topics import  user_log
from keyflow.streaming import jobs


def stage_topic(df, folder, chunks=4):
    """Write a table as a topic folder that grows: one sub-folder per block
    of offsets, written in offset order."""
    top = df.agg(F.max("offset")).first()[0] + 1
    size = top // chunks + 1
    paths = []
    for k in range(chunks):
        part = df.where((F.col("offset") >= k * size) & (F.col("offset") < (k + 1) * size))
        path = f"{folder}/chunk={k}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_copy_and_table_streams(spark, small, scratch_dir):
    staged = f"{scratch_dir}/users"
    stage_topic(user_log(spark, small), staged, chunks=3)
    copy_out, ck = f"{scratch_dir}/copy", f"{scratch_dir}/ck_copy"
    jobs.copy_to_topic(spark, staged, copy_out, ck, max_files_per_trigger=1).awaitTermination()
    copied = spark.read.parquet(copy_out)
    exp = users.read_record_topic(spark, small)
    cols = ["partition", "offset"]
    assert copied.count() == exp.count()
    assert _rows(copied, cols) == _rows(exp, cols)
    # restart with the same checkpoint: nothing is copied twice
    jobs.copy_to_topic(spark, staged, copy_out, ck, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(copy_out).count() == exp.count()

    cnt_out, ck3 = f"{scratch_dir}/counts", f"{scratch_dir}/ck_counts"
    jobs.count_by_key_stream(spark, staged, cnt_out, ck3, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(cnt_out).select("batch_id").distinct().count() == 3
    assert _rows(jobs.current_counts(spark, cnt_out), ["key", "count"]) == \
        _rows(users.count_by_key(spark, small), ["key", "count"])

    tab_out, ck2 = f"{scratch_dir}/table", f"{scratch_dir}/ck_table"
    jobs.latest_table_stream(spark, staged, tab_out, ck2, max_files_per_trigger=1).awaitTermination()
    got = jobs.current_table(spark, tab_out).select("key", F.col("value.name").alias("name"), "partition", "offset")
    want = users.table_latest_by_key(spark, small).select("key", "name", "partition", "offset")
    assert _rows(got, ["key", "offset"]) == _rows(want, ["key", "offset"])


def test_fan_out_feeds_every_sink(spark, small, scratch_dir):
    staged = f"{scratch_dir}/users"
    stage_topic(user_log(spark, small), staged, chunks=2)
    sink_dir = f"{scratch_dir}/sinks"
    os.makedirs(sink_dir)

    def collector(branch):
        def act(rows):
            import uuid
            with open(f"{sink_dir}/{branch}-{uuid.uuid4().hex}.txt", "w") as fh:
                for r in rows:
                    fh.write(f"{r['partition']}\t{r['offset']}\t{r['line']}\n")
        return act

    jobs.fan_out(spark, staged, f"{scratch_dir}/ck", print_action=collector("print"),
                 record_action=collector("foreach"), max_files_per_trigger=1).awaitTermination()
    got = {}
    for path in glob.glob(f"{sink_dir}/*.txt"):
        branch = os.path.basename(path).split("-")[0]
        with open(path) as fh:
            for line in fh:
                p, o, text = line.rstrip("\n").split("\t", 2)
                got[(branch, int(p), int(o))] = text
    exp = users.stream_fan_out(spark, small).collect()
    assert len(got) == len(exp)
    assert all(got[(r.branch, r.partition, r.offset)] == r.line for r in exp if "\n" not in r.line)


def test_self_join_stream_equals_batch(spark, small, scratch_dir):
    staged = f"{scratch_dir}/users"
    stage_topic(user_log(spark, small), staged, chunks=1)
    out, ck = f"{scratch_dir}/pairs", f"{scratch_dir}/ck"
    jobs.windowed_self_join_stream(spark, staged, out, ck).awaitTermination()
    cols = ["left_partition", "left_offset", "right_partition", "right_offset", "value"]
    want = _rows(users.windowed_self_join(spark, small), cols)
    assert _rows(spark.read.parquet(out), cols) == want
    out2, ck2 = f"{scratch_dir}/pairs2", f"{scratch_dir}/ck2"
    jobs.windowed_self_join_stream(spark, staged, out2, ck2, print_label="pairs").awaitTermination()
    assert _rows(spark.read.parquet(out2), cols) == want


def _run_to(df, path, ck):
    df.writeStream.format("parquet").option("path", path).option("checkpointLocation", ck) \
        .outputMode("append").trigger(availableNow=True).start().awaitTermination()


def test_count_changelog_stream_equals_batch(spark, small, scratch_dir):
    from keyflow.streaming.stateful import count_changelog_stream
    staged = f"{scratch_dir}/users"
    stage_topic(user_log(spark, small), staged, chunks=3)
    recs = jobs.user_stream(spark, staged, max_files_per_trigger=1)
    _run_to(count_changelog_stream(recs), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    cols = ["key", "partition", "offset", "count"]
    assert _rows(spark.read.parquet(f"{scratch_dir}/out"), cols) == _rows(users.table_to_changelog(spark, small), cols)


def test_asof_join_stream_keeps_versions_for_late_records(spark, scratch_dir):
    from keyflow.streaming.stateful import asof_join_stream
    schema = "side string, key string, second long, offset long, age int, tombstone boolean"
    batches = [
        [("table", "a", 100, 1, 30, False), ("stream", "a", 150, 1, None, None)],
        [("table", "a", 300, 2, None, False), ("stream", "a", 120, 2, None, None), ("stream", "a", 90, 3, None, None)],
        # late on both sides: a version older than the newest, a record older than both
        [("table", "a", 200, 3, 2**31 - 1, False), ("stream", "a", 250, 4, None, None), ("stream", "a", 310, 5, None, None)],
        [("stream", "a", 199, 6, None, None), ("table", "a", 400, 4, None, True), ("stream", "a", 401, 7, None, None)],
        # two days on, with a record of the first hour
        [("table", "a", 172800, 5, 5, False), ("stream", "a", 172801, 8, None, None), ("stream", "a", 201, 9, None, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/batch={i}")
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(f"{scratch_dir}/in").withColumn("ts", F.timestamp_seconds("second")))
    joined = asof_join_stream(rows.where("side = 'stream'"), rows.where("side = 'table'"),
                              ["key", "ts", "offset"], ["age", "tombstone"])
    _run_to(joined, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {r.offset: (r.table_offset, r.table_age) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == {1: (1, 30), 2: (1, 30), 4: (3, 2**31 - 1), 5: (2, None), 6: (1, 30), 8: (5, 5), 9: (3, 2**31 - 1)}


def test_asof_join_stream_keeps_microseconds(spark, scratch_dir):
    from keyflow.streaming.stateful import asof_join_stream
    rows = spark.sql("""select * from values ('table', 'a', 1767225600000001, 1L, 1767225600000007, false),
        ('stream', 'a', 1767225600123456, 2L, null, null) as t(side, key, micros, offset, seen, tombstone)""")
    rows.select("side", "key", F.timestamp_micros("micros").alias("ts"), "offset", F.timestamp_micros("seen").alias("seen"),
                "tombstone").write.parquet(f"{scratch_dir}/rows")
    read = spark.readStream.schema("side string, key string, ts timestamp, offset long, seen timestamp, tombstone boolean").parquet(
        f"{scratch_dir}/rows")
    _run_to(asof_join_stream(read.where("side = 'stream'"), read.where("side = 'table'"), ["key", "ts", "offset"],
                             ["seen", "offset", "tombstone"]), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    found = spark.read.parquet(f"{scratch_dir}/out").select(F.unix_micros("ts"), F.unix_micros("table_seen")).collect()
    assert [tuple(r) for r in found] == [(1767225600123456, 1767225600000007)]


def test_stream_table_enrich_pipeline(spark, small, scratch_dir):
    staged = f"{scratch_dir}/users"
    stage_topic(user_log(spark, small), staged, chunks=3)
    queries = jobs.stream_table_enrich_stream(spark, staged, f"{scratch_dir}/table_topic", f"{scratch_dir}/out",
                                              f"{scratch_dir}/ck", print_action=None, max_files_per_trigger=1)
    for q in queries:
        q.awaitTermination()
    cols = ["partition", "offset", "key", "left_name", "right_name", "value"]
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert _rows(got, cols) == _rows(users.stream_table_enrich(spark, small), cols)


def test_late_records_are_joined_unless_the_state_is_bounded(spark, small, scratch_dir):
    staged = f"{scratch_dir}/users"
    stage_topic(user_log(spark, small), staged, chunks=4)
    pairs = users.windowed_self_join(spark, small).count()
    jobs.windowed_self_join_stream(spark, staged, f"{scratch_dir}/all", f"{scratch_dir}/ck", max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/all").count() == pairs
    # a short state delay makes records of later files fall behind the watermark
    jobs.windowed_self_join_stream(spark, staged, f"{scratch_dir}/some", f"{scratch_dir}/ck2", state_delay="1 minute",
                                   max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/some").count() < pairs


def test_a_frequent_key_is_joined_in_chunks(spark, scratch_dir):
    """Records come in chunks of 50 rows, before and after the versions they join."""
    from keyflow.streaming.stateful import asof_join_stream
    rows = [("table" if i % 3 else "stream", "hot", i * 37 % 1000, i, i % 7 == 0) for i in range(1000)]
    spark.createDataFrame(rows, "side string, key string, minute long, offset long, tombstone boolean").coalesce(1).write.parquet(f"{scratch_dir}/in")
    read = (spark.readStream.schema("side string, key string, minute long, offset long, tombstone boolean").parquet(f"{scratch_dir}/in")
            .withColumn("ts", F.timestamp_seconds(60 * F.col("minute"))))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        _run_to(asof_join_stream(read.where("side = 'stream'"), read.where("side = 'table'"), ["key", "ts", "offset"], ["tombstone"]),
                f"{scratch_dir}/out", f"{scratch_dir}/ck")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = set()
    for side, _, minute, offset, _ in rows:
        found = max(((m, o, dead) for s, _, m, o, dead in rows if s == "table" and m <= minute), default=None)
        if side == "stream" and found and not found[2]:
            want.add((offset, found[1]))
    got = [(r.offset, r.table_offset) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert len(got) == len(want) and set(got) == want


def test_framed_topics_are_decoded_with_schemas_registered_meanwhile(spark, small, scratch_dir):
    from keyflow.plans import frames
    from keyflow.sources.topics import user_frames
    newest = spark.read.parquet(f"{small}/schemas.parquet").agg(F.max(F.when(F.col("subject") == "user-frames-value", F.col("id")))).first()[0]
    schemas = spark.read.parquet(f"{small}/schemas.parquet")
    schemas.where(F.col("id") != newest).write.parquet(f"{scratch_dir}/schemas")
    chunks = stage_topic(user_frames(spark, small), f"{scratch_dir}/staged", chunks=2)
    os.makedirs(f"{scratch_dir}/frames")
    run = lambda: jobs.decode_to_topic(spark, f"{scratch_dir}/frames", f"{scratch_dir}/schemas", "user-frames", f"{scratch_dir}/users",
                                       f"{scratch_dir}/bad", f"{scratch_dir}/ck").awaitTermination()
    os.symlink(chunks[0], f"{scratch_dir}/frames/chunk=0")
    run()
    schemas.where(F.col("id") == newest).write.mode("append").parquet(f"{scratch_dir}/schemas")
    os.symlink(chunks[1], f"{scratch_dir}/frames/chunk=1")
    run()
    every = frames.frame_validation(spark, small).where("value_status = 'unknown_schema'").count()
    unknown = {r.batch_id: r.n for r in spark.read.parquet(f"{scratch_dir}/bad").where("value_status = 'unknown_schema'")
               .dropDuplicates(["partition", "offset"]).groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert unknown[0] > every >= unknown.get(1, 0)


def test_joins_of_decoded_streams_equal_the_batch_results(spark, small, scratch_dir):
    from keyflow.plans import frames
    from keyflow.sources.topics import user_frames
    stage_topic(user_frames(spark, small), f"{scratch_dir}/frames", chunks=2)
    topic = f"{scratch_dir}/users"
    jobs.decode_to_topic(spark, f"{scratch_dir}/frames", f"{small}/schemas.parquet", "user-frames", topic, f"{scratch_dir}/bad",
                         f"{scratch_dir}/ck", max_files_per_trigger=1).awaitTermination()
    jobs.windowed_self_join_stream(spark, topic, f"{scratch_dir}/pairs", f"{scratch_dir}/ck2").awaitTermination()
    cols = ["left_partition", "left_offset", "right_partition", "right_offset", "value"]
    assert _rows(spark.read.parquet(f"{scratch_dir}/pairs"), cols) == _rows(frames.framed_self_join(spark, small), cols)
    for query in jobs.stream_table_enrich_stream(spark, topic, f"{scratch_dir}/table", f"{scratch_dir}/enriched", f"{scratch_dir}/ck3", print_action=None):
        query.awaitTermination()
    cols = ["partition", "offset", "key", "value"]
    assert _rows(spark.read.parquet(f"{scratch_dir}/enriched"), cols) == _rows(frames.framed_stream_table_enrich(spark, small), cols)
