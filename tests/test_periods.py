"""End-of-period jobs and account signals against plain-Python replays on small tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from brute import decode_value, integer_text, null_first_key
from loginwatch.operators import habits
from loginwatch.operators.decode import decode_logins, distinct_messages, unwrap_envelopes
from loginwatch.plans import detection, lookups, periods
from loginwatch.sources.tables import COLUMNS, IP_LOCATIONS, LOGIN_ARCHIVE, LOGIN_MESSAGES, read_table
from loginwatch.sources.versions import current_folders, publish, publish_tables

EXTREMES = [-(2**63), -(2**63) + 59, -61, -60, -59, -1, 0, 59, 60, 2**63 - 60, 2**63 - 1]


def _groups(events, window_s):
    """Accounts by group, from all pairs of logins."""
    own = {u: {u} for _, u, _ in events}
    for ip, u, t in events:
        for ip2, u2, t2 in events:
            if ip == ip2 and u != u2 and abs(t - t2) < window_s and own[u] is not own[u2]:
                own[u] |= own[u2]
                for x in own[u]:
                    own[x] = own[u]
    return {(u, min(g), len(g)) for u, g in own.items() if len(g) > 1}


def _warnings(rows, min_alerts, window_s):
    seen, last, out = defaultdict(list), {}, set()
    for r in sorted(rows, key=lambda r: (r.ts_s, null_first_key([r.request_id, r.topic_partition, r.topic_offset]))):
        own = seen[r.user_id]
        own.append((r.ts_s, json.dumps(r.current_location)))
        recent = [place for t, place in own if t > r.ts_s - window_s]
        if len(recent) >= min_alerts and (r.user_id not in last or last[r.user_id] <= r.ts_s - window_s):
            last[r.user_id] = r.ts_s
            out.add((r.topic_partition, r.topic_offset, r.user_id, r.ts_s, len(recent), len(set(recent))))
    return out


# Profile versions -----------------------------------------------------------

def _derived(rows, cities):
    """Home and devices by user from distinct archive rows."""
    towns, devices = defaultdict(Counter), defaultdict(Counter)
    for _, user, ts, ip, device, _ in rows:
        if None not in (user, ip, device) and integer_text(ts) is not None and ip in cities:
            towns[user][cities[ip]] += 1
            devices[user][device] += 1

    def most(counter, n):
        return sorted(counter, key=lambda v: (-counter[v], v.encode()))[:n]
    return {u: (most(towns[u], 1)[0], ",".join(most(devices[u], 2))) for u in towns}


def _history(spark, data_dir):
    cities = {r.IP: r.city for r in read_table(spark, data_dir, IP_LOCATIONS).collect()}
    archive = {tuple(r) for r in read_table(spark, data_dir, LOGIN_ARCHIVE).collect()}
    landed = [(tuple(r)[:6], r.appended_at.date()) for r in periods.landed_logins(read_table(spark, data_dir, LOGIN_MESSAGES)).collect()]
    profiles = {r.UserID: (r.Location, r.DeviceType) for r in lookups.refresh_profiles(spark, data_dir).collect()}
    versions = {u: [[p, None, None]] for u, p in profiles.items()}
    day, end = min(d for _, d in landed), max(d for _, d in landed) + dt.timedelta(1)
    while day <= end:
        for user, now in _derived(archive | {row for row, d in landed if d < day}, cities).items():
            own = versions.setdefault(user, [])
            if not own or own[-1][0] != now:
                if own:
                    own[-1][2] = day
                own.append([now, day, None])
        day += dt.timedelta(1)
    return {(u, *p, a, b) for u, own in versions.items() for p, a, b in own}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profile_history_matches_nightly_refreshes(spark, data_root, name):
    found = [tuple(r) for r in periods.profile_history(spark, f"{data_root}/{name}").collect()]
    assert len(found) == len(set(found)) and set(found) == _history(spark, f"{data_root}/{name}")


def test_detector_takes_the_profile_of_the_day(spark, small_dir):
    history = defaultdict(list)
    for user, home, devices, start, end in _history(spark, small_dir):
        history[user].append((home, devices, start, end))
    places = {r.IP: (r.city, r.State, r.Country) for r in read_table(spark, small_dir, IP_LOCATIONS).collect()}
    last, want = {}, {}
    for r in sorted(detection.decoded_messages(spark, small_dir).where("not malformed").collect(), key=lambda r: (r.appended_at, r.topic_partition, r.topic_offset)):
        day = r.appended_at.date()
        version = [v for v in history[r.user_id] if (v[2] is None or v[2] <= day) and (v[3] is None or v[3] > day)]
        if version and r.ip in places:
            home, known = version[0][0] in places[r.ip] and version[0][0] is not None, r.device in (version[0][1] or "").split(",") and version[0][1] is not None
            active = r.user_id in last and last[r.user_id] > r.ts_s - 600
            accepted = (home and known) or (not active and (home or known))
            if accepted:
                last[r.user_id] = r.ts_s
            want[r.topic_partition, r.topic_offset] = (version[0][2], active, accepted)
    found = periods.detect_with_changing_profiles(spark, small_dir).collect()
    assert {(r.topic_partition, r.topic_offset): (r.profile_from, r.active, r.alert == "No") for r in found} == want and len(found) == len(want)


# Quarantine and tables ------------------------------------------------------

@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reprocessed_messages_match_a_repaired_table(spark, data_root, tmp_path, name):
    """Envelopes rewritten as plain messages, judged by the ordinary jobs with the longer lookup."""
    data_dir = f"{data_root}/{name}"

    def plain(value):
        if decode_value(value)[-1]:
            try:
                outer = json.loads(bytes(value or b"").decode("utf-8"))
                inner = json.dumps(outer["data"] | {"RequestID": outer.get("request_id")}).encode()
                return value if decode_value(inner)[-1] else inner
            except (ValueError, KeyError, TypeError):
                return value
        return value
    for table in COLUMNS:
        read_table(spark, data_dir, table).write.parquet(f"{tmp_path}/data/{table}.parquet") if table != LOGIN_MESSAGES else None
    messages = read_table(spark, data_dir, LOGIN_MESSAGES)
    spark.createDataFrame([(r.topic_partition, r.topic_offset, r.appended_at, plain(r.value)) for r in messages.collect()], messages.schema) \
        .write.parquet(f"{tmp_path}/data/{LOGIN_MESSAGES}.parquet")
    lookups.save_extended_ip_lookup(spark, f"{tmp_path}/data", f"{tmp_path}/data")
    after = {(r.topic_partition, r.topic_offset): (None, r.alert, r.ts_s) for r in detection.classify_logins(spark, f"{tmp_path}/data").collect()}
    after |= {(r.topic_partition, r.topic_offset): (r.reason, None, r.ts_s) for r in detection.rejected_messages(spark, f"{tmp_path}/data").collect()}
    found = periods.reprocess_quarantine(spark, data_dir, f"{tmp_path}/out").collect()
    old = {(r.topic_partition, r.topic_offset): r.reason for r in detection.rejected_messages(spark, data_dir).collect()}
    assert {(r.topic_partition, r.topic_offset): r.reason for r in found} == old and len(found) == len(old)
    assert {(r.topic_partition, r.topic_offset): (r.new_reason, r.alert, r.ts_s) for r in found} == {k: after[k] for k in old}
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == sum(r.alert is None for r in found)
    assert spark.read.text(f"{tmp_path}/out/verdicts").count() == sum(r.alert is not None for r in found) > 0


def test_only_unread_messages_are_looked_at_again(spark, small_dir, tmp_path, monkeypatch):
    decoded, opened = [], []
    monkeypatch.setattr(periods, "decode_logins", lambda messages: decoded.append(messages) or decode_logins(messages))
    monkeypatch.setattr(periods, "unwrap_envelopes", lambda messages: opened.append(messages) or unwrap_envelopes(messages))
    periods.reprocess_quarantine(spark, small_dir, f"{tmp_path}/out")
    assert len(decoded) == len(opened) == 1
    assert 0 < distinct_messages(opened[0]).count() == decode_logins(decoded[0]).where("malformed").count()


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_closing_a_period_judges_the_messages_it_decoded(spark, small_dir, monkeypatch):
    want = _rows(detection.upsert_sessions(spark, small_dir))
    given = decode_logins(read_table(spark, small_dir, LOGIN_MESSAGES))
    monkeypatch.setattr(detection, "decode_logins", None)
    assert _rows(detection.upsert_sessions(spark, small_dir, decoded=given)) == want
    assert periods.close_period(spark, small_dir).count() == 4


def test_a_stopped_job_leaves_the_old_version(spark, tmp_path):
    root, one, two = str(tmp_path), spark.range(3), spark.range(5)
    publish_tables(spark, root, {"a": one, "b": one})

    def stop(folder):
        raise OSError("made up for this test: stopped")
    with pytest.raises(OSError):
        publish(spark, root, {"a": two.write.parquet, "b": stop})
    assert [spark.read.parquet(f).count() for f in current_folders(spark, root).values()] == [3, 3]
    publish_tables(spark, root, {"a": two})
    assert {n: spark.read.parquet(f).count() for n, f in current_folders(spark, root).items()} == {"a": 5, "b": 3}


def test_scored_rows_lose_what_they_were_scored_by(spark):
    # A made-up model: one account with ten logins from Cor on IOS.
    model = spark.createDataFrame([
        ("7", "city", "Cor", 10.0, 0.5), ("7", "city", None, 10.0, None), (None, "city", "Cor", 0.0, 0.5),
        ("7", "device", "IOS", 10.0, 0.5), ("7", "device", None, 10.0, None), (None, "device", "IOS", 0.0, 0.5)], habits.HABITS_SCHEMA)
    logins = spark.createDataFrame([
        (1, "7", "Cor", None, "IOS"), (2, "7", "Kra", "Cor", "IOS"), (3, "7", "Kra", None, "Windows"), (4, "8", "Cor", None, "IOS"),
    ], "id int, account string, city string, state string, device string")
    scored = habits.foreign_score(habits.with_past_logins(logins, model), model)
    assert sorted(scored.columns) == ["account", "id", "score"]
    score = {r.id: r.score for r in scored.collect()}
    own = (10.5 / 11 / 0.5) ** 2
    assert score == pytest.approx({1: 1 / (1 + own), 2: 1 / (1 + own), 3: 1 / (1 + 1 / 11 / 11), 4: 0.5})


def test_foreign_logins_are_told_apart(spark, medium_dir):
    rows = periods.score_foreign_logins(spark, medium_dir).collect()
    users = sorted({r.user_id for r in rows}, key=str.encode)
    following = dict(zip(users, users[1:] + users[:1]))
    assert all(r.other_user == following[r.user_id] and 0 <= r.score <= 1 and 0 <= r.other_score <= 1 for r in rows)
    assert len(rows) == detection.classify_logins(spark, medium_dir).count()
    assert sum((r.score < r.other_score) + (r.score == r.other_score) / 2 for r in rows) >= 0.87 * len(rows)
