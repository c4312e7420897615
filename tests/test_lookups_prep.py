"""Profile building and refresh, lookup refresh, archive replay and approximate monitors."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from brute import integer_text, null_first_key
from loginwatch.operators import prepare
from loginwatch.plans import detection, lookups, reporting
from loginwatch.sources.files import read_profiles_csv


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _derived_profiles(data_dir):
    geo = {g["IP"]: g["city"] for g in _table(data_dir, "ip_locations")}
    cols = ["RequestID", "UserID", "Timestamp", "currentIP", "DeviceType", "isLast"]
    cities, devices, latest = defaultdict(Counter), defaultdict(Counter), {}
    for r in {tuple(a[c] for c in cols) for a in _table(data_dir, "login_archive")}:
        _, user, ts, ip, dev, _ = r
        t = integer_text(ts)
        if None in (user, ip, dev) or t is None or ip not in geo:
            continue
        cities[user][geo[ip]] += 1
        devices[user][dev] += 1
        latest[user] = max(t, latest.get(user, t))
    out = {}
    for u in cities:
        home = sorted(cities[u].items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        devs = [d for d, _ in sorted(devices[u].items(), key=lambda kv: (-kv[1], kv[0]))[:2]]
        out[u] = (home, ",".join(devs), latest[u])
    return out


def _chosen_profiles(data_dir):
    best = {}
    for p in _table(data_dir, "user_profiles"):
        key = null_first_key([p["Location"], p["DeviceType"], p["Time"]])
        if p["UserID"] not in best or key < best[p["UserID"]][0]:
            best[p["UserID"]] = (key, p)
    return {u: p for u, (_, p) in best.items()}


def test_build_profiles(spark, odd_dir):
    got = {r.UserID: (r.Location, r.DeviceType, r.Time) for r in lookups.build_profiles(spark, odd_dir).collect()}
    assert got == _derived_profiles(odd_dir)


def test_refresh_profiles(spark, odd_dir):
    derived = _derived_profiles(odd_dir)
    want = {u: (p["Location"], p["DeviceType"], p["Time"], "kept") for u, p in _chosen_profiles(odd_dir).items()}
    want.update({u: d + ("derived",) for u, d in derived.items()})
    got = {r.UserID: tuple(r)[1:] for r in lookups.refresh_profiles(spark, odd_dir).collect()}
    assert got == want


def test_profile_drift(spark, odd_dir):
    derived, stored = _derived_profiles(odd_dir), _chosen_profiles(odd_dir)
    want = {}
    for u in derived.keys() & stored.keys():
        s, d = stored[u], derived[u]
        sset = set(s["DeviceType"].split(",")) if s["DeviceType"] is not None else set()
        dset = set(d[1].split(","))
        home_differs, devices_differ = s["Location"] != d[0], sset != dset
        if home_differs or devices_differ:
            want[u] = (s["Location"], d[0], s["DeviceType"], d[1], home_differs, devices_differ)
    got = {r.user_id: tuple(r)[1:] for r in lookups.profile_drift(spark, odd_dir).collect()}
    assert got == want


def test_refresh_geo_lookup(spark, odd_dir):
    new = {r.IP: (r.Country, r.State, r.city) for r in lookups.prepare_geo_lookup(spark, odd_dir).collect()}
    old = {g["IP"]: (g["Country"], g["State"], g["city"]) for g in _table(odd_dir, "ip_locations")}
    want = {}
    for ip in new.keys() | old.keys():
        if ip not in old:
            want[ip] = new[ip] + ("new",)
        elif ip not in new:
            want[ip] = old[ip] + ("kept",)
        else:
            want[ip] = new[ip] + ("same" if new[ip] == old[ip] else "changed",)
    got = {r.IP: tuple(r)[1:] for r in lookups.refresh_geo_lookup(spark, odd_dir).collect()}
    assert got == want


def test_replay_login_archive(spark, odd_dir):
    cols = ["RequestID", "UserID", "Timestamp", "currentIP", "DeviceType", "isLast"]
    rows = _table(odd_dir, "login_archive")
    messages = [r.message for r in lookups.replay_login_archive(spark, odd_dir).collect()]
    want = Counter(json.dumps({c: r[c] for c in cols if r[c] is not None}, separators=(",", ":"), ensure_ascii=False)
                   for r in rows)
    assert Counter(messages) == want


def test_profile_csv_round_trip(spark, odd_dir, tmp_path):
    path = str(tmp_path / "profiles_csv")
    lookups.export_profiles(spark, odd_dir, path)
    back = {tuple(r) for r in read_profiles_csv(spark, path).collect()}
    assert back == {tuple(r)[:4] for r in lookups.refresh_profiles(spark, odd_dir).collect()}


def test_latency_percentiles_within_rank_error(spark, odd_dir):
    arrival = {(r.topic_partition, r.topic_offset): r.appended_at
               for r in detection.decoded_messages(spark, odd_dir).collect()}
    by_day = defaultdict(list)
    for v in detection.classify_logins(spark, odd_dir).collect():
        at = arrival[(v.topic_partition, v.topic_offset)]
        by_day[at.date()].append(math.ceil(at.replace(tzinfo=dt.timezone.utc).timestamp()) - v.ts_s)
    got = {r.day: r for r in reporting.latency_percentiles(spark, odd_dir).collect()}
    assert got.keys() == by_day.keys()
    for day, lats in by_day.items():
        lats.sort()
        n = len(lats)
        assert got[day].verdicts == n
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            ranks = [i for i, x in enumerate(lats, 1) if x == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_trusted_endpoints_are_final_after_the_join(spark):
    """The pairs of a city's users and addresses far outnumber both tables, so they must not be sorted for repeats."""
    profiles = spark.createDataFrame([("u", "Here", "b,a,,b", 1), ("u", "Here", "b,a,,b", 2), ("v", "There", "a", 1)], "UserID string, Location string, DeviceType string, Time long")
    geo = spark.createDataFrame([("1.0.0.1", "US", "S", "Here"), ("1.0.0.2", "US", "S", "Here")], "IP string, Country string, State string, city string")
    found = prepare.trusted_endpoints(profiles, geo)
    assert sorted(map(tuple, found.collect())) == [("u", ip, device) for ip in ("1.0.0.1", "1.0.0.2") for device in "ab"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]
