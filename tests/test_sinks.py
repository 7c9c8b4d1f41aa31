from pyspark.sql import functions as F

from keyflow.plans import frames, ingest, users
from keyflow.sinks.topics import number_records, run_action, write_lines, write_quarantine, write_topic


def test_published_topic_reads_back_equal(spark, small, scratch_dir):
    pub = frames.publish_records(spark, small)
    write_topic(pub, f"{scratch_dir}/topic")
    back = spark.read.parquet(f"{scratch_dir}/topic")
    assert back.count() == pub.count()
    assert back.subtract(pub).count() == 0 and pub.subtract(back).count() == 0


def test_keyed_log_routed_and_numbered(spark, small, scratch_dir):
    log = ingest.jdbc_to_keyed_log(spark, small)
    numbered = number_records(log, ["poll", "update_ts", "c1"],
                              F.struct(F.col("poll"), F.col("update_ts"), F.floor(F.col("c1") / 16)), topic="topic")
    write_topic(numbered, f"{scratch_dir}/topics", by_topic="topic")
    back = spark.read.parquet(f"{scratch_dir}/topics/topic=mysql-source_rows").toPandas()
    assert len(back) == log.count()
    ordered = back.sort_values("offset")
    assert list(ordered.offset) == list(range(len(back)))
    keys = list(zip(ordered.poll, ordered.update_ts, ordered.c1))
    assert keys == sorted(keys)


def test_export_lines_in_topic_order(spark, small, scratch_dir):
    ex = ingest.export_topic_json(spark, small)
    log = ingest.keyed_log(spark, small).select("c1", "poll", "update_ts")
    write_lines(ex.join(log, "c1"), f"{scratch_dir}/export", order=["poll", "update_ts", "c1"])
    lines = spark.read.text(f"{scratch_dir}/export").collect()
    assert len(lines) == ex.count()


def test_action_sees_every_record(spark, small, scratch_dir):
    import glob
    out = f"{scratch_dir}/actions"
    import os
    os.makedirs(out)

    def act(rows):
        import uuid
        with open(f"{out}/{uuid.uuid4().hex}.txt", "w") as fh:
            for r in rows:
                fh.write(f"{r['partition']}\t{r['offset']}\n")

    lines = users.foreach_record(spark, small)
    run_action(lines, act)
    seen = [line for p in glob.glob(f"{out}/*.txt") for line in open(p)]
    assert len(seen) == lines.count() == len(set(seen))


def test_quarantine_split(spark, odd, scratch_dir):
    d = frames.decoded(spark, odd).df
    write_quarantine(d, f"{scratch_dir}/frames")
    bad = spark.read.parquet(f"{scratch_dir}/frames/quarantined=true")
    good = spark.read.parquet(f"{scratch_dir}/frames/quarantined=false")
    assert good.count() + bad.count() == d.count()
    assert bad.count() == frames.quarantine(spark, odd).count() > 0
    assert bad.where(F.col("key_status").isin("null", "ok") & F.col("value_status").isin("null", "ok")).count() == 0
