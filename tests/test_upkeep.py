from collections import defaultdict

import numpy as np

from keyflow.functions.partitioner import murmur2
from keyflow.plans import frames, upkeep, users
from keyflow.plans.frames import registry
from keyflow.sinks.stored import StoredTable
from keyflow.sources.topics import distinct_records, user_frames, user_log

ID = ["topic", "partition", "offset"]


def keyed(spark, tables_dir):
    """(topic, partition, offset) of every record, with its key if that is usable and whether it has a value."""
    log = distinct_records(user_log(spark, tables_dir)).collect()
    raw = upkeep.with_key_text(distinct_records(user_frames(spark, tables_dir)), registry(spark, tables_dir)).collect()
    return [("user_log", r.partition, r.offset, r.key, r.value is not None) for r in log] + [
        ("user_frames", r.partition, r.offset, r.key_text, r.value is not None) for r in raw]


def test_only_values_of_deleted_users_are_erased(spark, odd, scratch_dir):
    records = keyed(spark, odd)
    newest = {}
    for topic, p, o, key, live in records:
        if topic == "user_log" and key is not None:
            newest[key] = max(newest.get(key, ((-1, -1), True)), ((o, p), live), key=lambda w: w[0])
    deleted = {key for key, (_, live) in newest.items() if not live}
    want = sorted(r[:3] for r in records if not (r[3] in deleted and r[4]))
    first = sorted(map(tuple, upkeep.erase_deleted_users(spark, odd, scratch_dir).select(ID).collect()))
    assert first == want and len(want) < len(records)
    log, raw = (StoredTable(spark, f"{scratch_dir}/{name}") for name in ("user_log", "user_frames"))
    erased = sum(t.state()[1]["erased"] for t in (log, raw))
    assert erased == len(records) - len(want)
    bad = frames.frame_validation(spark, odd).where("key_status not in ('ok', 'null')").count()
    assert raw.state()[1]["bad_keys"] == bad
    # what stays is unchanged, and tables built from the topic still delete
    assert log.read().subtract(users.read_record_topic(spark, odd)).count() == 0
    # a second run erases nothing
    again = sorted(map(tuple, upkeep.erase_deleted_users(spark, odd, scratch_dir).select(ID).collect()))
    assert again == want and log.state()[1]["erased"] == raw.state()[1]["erased"] == 0 and log.state()[0] == 2


def test_a_stop_before_the_commit_leaves_the_old_topic(spark, scratch_dir):
    topic = StoredTable(spark, scratch_dir)
    topic.replace(spark.range(10))
    topic.write(spark.range(3))  # written, never committed
    assert topic.read().count() == 10


def murmur2_by_hand(data, seed=0x9747B28C, m=0x5BD1E995):
    h, word = seed ^ len(data), 0xFFFFFFFF
    while len(data) >= 4:
        k = int.from_bytes(data[:4], "little") * m & word
        h, data = h * m & word ^ (k ^ k >> 24) * m & word, data[4:]
    if data:
        h = (h ^ int.from_bytes(data, "little")) * m & word
    h = (h ^ h >> 13) * m & word
    return h ^ h >> 15


def test_hashes_of_keys_of_any_length():
    keys = [b"foobar", b"", b"a", b"ab", b"abc", b"abcd", b"abcde", bytes(range(256)), b"x" * 4001]
    found = murmur2(keys)
    assert found.tolist() == [murmur2_by_hand(k) for k in keys]
    assert (int(found[0]) & 0x7FFFFFFF) % 12 == 6
    assert len(murmur2([])) == 0 and found.dtype == np.uint64


def test_equal_keys_share_a_partition_and_keep_their_order(spark, odd, scratch_dir):
    place = defaultdict(list)
    for topic, p, o, key, _ in keyed(spark, odd):
        new = p % 12 if key is None else (murmur2_by_hand(key.encode()) & 0x7FFFFFFF) % 12
        place[topic, new].append((o, p))
    want = sorted((topic, p, o, new, n) for (topic, new), old in place.items() for n, (o, p) in enumerate(sorted(old)))
    for width in (40, 1 << 18):
        assert sorted(map(tuple, upkeep.copartition_topics(spark, odd, slice_offsets=width).collect())) == want
