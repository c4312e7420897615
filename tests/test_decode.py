"""Decoding of stored login messages against Python's JSON reader."""

import datetime as dt

import pyarrow.parquet as pq

from brute import decode_value
from loginwatch.operators.decode import decode_archive, decode_logins, distinct_messages, unwrap_envelopes
from loginwatch.sources.tables import LOGIN_MESSAGES

FIELDS = ["request_id", "user_id", "ts_s", "ip", "device", "is_last", "malformed"]


def _messages(spark, values):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, at, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition int, topic_offset long, appended_at timestamp, value binary")


def test_odd_messages_match_python_json(spark, odd_dir):
    path = f"{odd_dir}/{LOGIN_MESSAGES}.parquet"
    raw = pq.read_table(path).to_pylist()
    want = {(r["topic_partition"], r["topic_offset"]): decode_value(r["value"]) for r in raw}
    got = {
        (r.topic_partition, r.topic_offset): tuple(r[c] for c in FIELDS)
        for r in decode_logins(spark.read.parquet(path)).collect()
    }
    assert got == want


def test_hand_built_messages(spark):
    # Made-up login messages covering the readable and unreadable shapes.
    values = [
        b'{"RequestID":"r1","UserID":"7","Timestamp":"1772323200","currentIP":"1.2.3.4","DeviceType":"IOS","isLast":"True"}',
        b'{"UserID":" 7","Timestamp":" +12 ","currentIP":"1.2.3.4","DeviceType":"","isLast":"true"}',
        b'{"UserID":"7","Timestamp":1772323200,"currentIP":"1.2.3.4","DeviceType":"Mac OS"}',
        b'{"UserID":"7","Timestamp":"1.5","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"UserID":"7","Timestamp":"1e9","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"UserID":"7","Timestamp":1.5,"currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"userid":"7","Timestamp":"1","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"UserID":null,"Timestamp":"1","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"UserID":7,"Timestamp":"1","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"request_id":"r9","data":{"UserID":"7","Timestamp":"1","currentIP":"1.2.3.4","DeviceType":"IOS"}}',
        b'{"UserID":"7","Timestamp":"99999999999999999999","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"UserID":"7","Timestamp":"1","currentIP":"1.2.3.4"',
        b'\xff\xfe not json',
        b'[1,2,3]',
        b'{"RequestID":5,"UserID":"7","Timestamp":"-3","currentIP":"1.2.3.4","DeviceType":"IOS","extra":{"a":1}}',
    ]
    got = [tuple(r[c] for c in FIELDS) for r in decode_logins(_messages(spark, values)).orderBy("topic_offset").collect()]
    assert got == [decode_value(v) for v in values]
    assert [g[-1] for g in got] == [False, False, False, True, True, True, True, True, True, True, True,
                                    True, True, True, False]


def test_stored_copies_count_once(spark):
    v = b'{"UserID":"7","Timestamp":"1","currentIP":"1.2.3.4","DeviceType":"IOS"}'
    df = _messages(spark, [v])
    assert decode_logins(df.unionByName(df)).count() == 1


def test_envelopes_take_request_id_from_envelope(spark):
    # Made-up envelope messages; only ones whose data is an object give rows.
    values = [
        b'{"request_id":"r9","data":{"RequestID":"inner","UserID":"7","Timestamp":"5","currentIP":"1.2.3.4","DeviceType":"IOS"}}',
        b'{"request_id":"r10","data":"not an object"}',
        b'{"RequestID":"r11","UserID":"7","Timestamp":"5","currentIP":"1.2.3.4","DeviceType":"IOS"}',
        b'{"request_id":"r12","data":{"UserID":"7","Timestamp":"x","currentIP":"1.2.3.4","DeviceType":"IOS"}}',
    ]
    rows = unwrap_envelopes(_messages(spark, values)).orderBy("topic_offset").collect()
    assert [(r.topic_offset, r.request_id, r.ts_s, r.malformed) for r in rows] == [
        (0, "r9", 5, False), (3, "r12", None, True)]


def test_archive_rows_are_distinct_and_flagged(spark):
    rows = [
        ("r1", "7", "1772323200", "1.2.3.4", "IOS", "False"),
        ("r1", "7", "1772323200", "1.2.3.4", "IOS", "False"),
        ("r2", "7", "1.77e9", "1.2.3.4", "IOS", "False"),
        ("r3", None, "5", "1.2.3.4", "IOS", None),
    ]
    df = spark.createDataFrame(rows, "RequestID string, UserID string, Timestamp string, currentIP string, "
                                     "DeviceType string, isLast string")
    got = sorted((r.RequestID, r.ts_s, r.malformed) for r in decode_archive(df).collect())
    assert got == [("r1", 1772323200, False), ("r2", None, True), ("r3", 5, True)]


def test_copies_are_removed_from_the_fields_in_use(spark):
    """A type needs no look of its own, and no whole message is shuffled to find its copies."""
    messages = _messages(spark, [b"{}"])
    assert decode_logins(messages)._jdf.queryExecution().optimizedPlan().toString().count("variant_get(") <= 8
    plan = decode_logins(messages).select("user_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "first(user_id" in plan and "first(value" not in plan and "first(request_id" not in plan


def test_stored_copies_are_sorted_by_offset_first(spark):
    copies = distinct_messages(_messages(spark, [b"{}", b"{}"]).union(_messages(spark, [b"{}"])))
    assert copies.count() == 2
    assert "Sort [topic_offset" in copies._jdf.queryExecution().executedPlan().toString()
