"""Reports and monitoring aggregates against plain-Python statements over the verdicts."""

import datetime as dt
import math

import pytest

from brute import null_first_key
from loginwatch.operators.reports import render_notifications
from loginwatch.plans import detection, reporting


@pytest.fixture(scope="module")
def verdicts(spark, odd_dir):
    facts = {(r.topic_partition, r.topic_offset): r for r in detection.login_facts(spark, odd_dir).collect()}
    arrival = {(r.topic_partition, r.topic_offset): r.appended_at
               for r in detection.decoded_messages(spark, odd_dir).collect()}
    rows = []
    for r in detection.classify_logins(spark, odd_dir).collect():
        d = r.asDict()
        f = facts[(r.topic_partition, r.topic_offset)]
        d.update(city=f.city, state=f.state, country=f.country, appended_at=arrival[(r.topic_partition, r.topic_offset)])
        rows.append(d)
    return rows


def _day(ts_s):
    return dt.datetime.fromtimestamp(ts_s, dt.timezone.utc).date()


def _received(ts):
    return math.ceil(ts.timestamp())


def _truncated_mean(total, n):
    q = abs(total) // n
    return q if total >= 0 else -q


def test_run_metrics(spark, odd_dir, verdicts):
    ordered = sorted(verdicts, key=lambda v: (v["appended_at"], v["topic_partition"], v["topic_offset"]))
    n = len(ordered)
    start = ordered[0]["ts_s"]
    latency = sum(_received(v["appended_at"]) - v["ts_s"] for v in ordered)
    duration = max(_received(v["appended_at"]) for v in ordered) - start
    mean = _truncated_mean(latency, n)
    row = reporting.run_metrics(spark, odd_dir).collect()[0]
    assert (row.event_count, row.run_start_s, row.mean_latency_s, row.duration_s) == (n, start, mean, duration)
    assert row.seconds_per_event == pytest.approx(duration / n)


def test_end_of_run_reports(spark, odd_dir, verdicts):
    ordered = sorted(verdicts, key=lambda v: (v["appended_at"], v["topic_partition"], v["topic_offset"]))
    start = ordered[0]["ts_s"]
    want, total = {}, 0
    for i, v in enumerate(ordered, 1):
        total += _received(v["appended_at"]) - v["ts_s"]
        if v["is_last"]:
            mean = _truncated_mean(total, i)
            want[(v["topic_partition"], v["topic_offset"])] = (i, start, mean, _received(v["appended_at"]) - start)
    got = {(r.topic_partition, r.topic_offset): (r.event_count, r.run_start_s, r.mean_latency_s, r.duration_s)
           for r in reporting.end_of_run_reports(spark, odd_dir).collect()}
    assert got == want


def _judging_order(verdicts):
    return sorted(verdicts, key=lambda v: (v["user_id"], v["ts_s"]) + null_first_key(
        [v["request_id"], v["topic_partition"], v["topic_offset"]]))


def test_signin_sessions(spark, odd_dir, verdicts):
    sessions, current = {}, {}
    for v in _judging_order(verdicts):
        u = v["user_id"]
        if not v["active"] and v["alert"] == "No":
            current[u] = (u, v["ts_s"])
            sessions[current[u]] = []
        elif not v["active"]:
            continue
        sessions[current[u]].append(v)
    want = {}
    for key, vs in sessions.items():
        last = max(v["ts_s"] for v in vs if v["alert"] == "No")
        want[key] = (last, last + 600, len(vs), sum(v["alert"] != "No" for v in vs))
    got = {(r.user_id, r.started_s): (r.last_accepted_s, r.expires_s, r.logins, r.alerts)
           for r in detection.signin_sessions(spark, odd_dir).collect()}
    assert got == want


def test_final_session_state(spark, odd_dir, verdicts):
    end = max(v["ts_s"] for v in verdicts)
    last = {}
    for v in _judging_order(verdicts):
        if v["alert"] == "No":
            last[v["user_id"]] = v["ts_s"]
    want = {u: (t, end, t > end - 600) for u, t in last.items()}
    got = {r.user_id: (r.last_accepted_s, r.end_s, r.live) for r in detection.final_session_state(spark, odd_dir).collect()}
    assert got == want


def test_verdict_records_round_trip(spark, odd_dir, verdicts):
    cols = ["topic_partition", "topic_offset", "request_id", "user_id", "ts_s", "ip", "device", "is_last",
            "alert", "current_location"]
    def key(row):
        return tuple(tuple(row[c]) if isinstance(row[c], list) else row[c] for c in cols)

    got = {key(r) for r in reporting.read_verdict_records(spark, odd_dir).collect()}
    assert got == {key(v) for v in verdicts}


def test_verdict_record_layout(spark, odd_dir):
    rows = reporting.encode_verdicts(spark, odd_dir).collect()
    for r in rows:
        assert r.message.startswith("{") and ": " not in r.message.split('"UserID"')[0]
    alerts = [r.message for r in rows if '"Alert":"No"' not in r.message]
    assert all('"currentLocation":[' in m for m in alerts)


def test_notification_text(spark):
    # A made-up verdict row.
    row = [(1, 2, "u1", 1772323427, "Android", "1.2.3.4", "SignInAlert", ["Austin", None, "US"])]
    df = spark.createDataFrame(row, "topic_partition int, topic_offset long, user_id string, ts_s long, device string, "
                                    "ip string, alert string, current_location array<string>")
    text = render_notifications(df).collect()[0].notification
    assert text == (
        "Hi u1, \nWe detected a sign-in to your account.\nWhen: Sunday, March 1, 2026 00:03:47\n"
        "Device: Android\nLocation: Austin US\nIP: 1.2.3.4\nAlert Type: SignInAlert\n"
        "If this was you, you can disregard this message. Otherwise, please let us know."
    )
