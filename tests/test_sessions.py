"""The session engine against a sequential replay of every user's logins."""

import random

import pytest
from pyspark.sql import functions as F

from brute import judge_in_order, null_first_key
from loginwatch.operators.decode import decode_logins
from loginwatch.operators.enrich import signin_facts
from loginwatch.operators.sessions import judge_sessions
from loginwatch.operators.verdicts import classify_logins
from loginwatch.sources.tables import IP_LOCATIONS, LOGIN_MESSAGES, USER_PROFILES, read_table


def _inputs(spark, data_dir):
    return (
        decode_logins(read_table(spark, data_dir, LOGIN_MESSAGES)),
        read_table(spark, data_dir, USER_PROFILES),
        read_table(spark, data_dir, IP_LOCATIONS),
    )


def _expected(spark, data_dir, ttl_s=600):
    decoded, profiles, geo = _inputs(spark, data_dir)
    facts = signin_facts(decoded, profiles, geo).where(F.col("user_found") & F.col("ip_found"))
    req = decoded.select("topic_partition", "topic_offset", "request_id")
    rows = [r.asDict() for r in facts.join(req, ["topic_partition", "topic_offset"]).collect()]
    rows.sort(key=lambda r: (r["user_id"], r["ts_s"]) + null_first_key(
        [r["request_id"], r["topic_partition"], r["topic_offset"]]))
    verdicts, _ = judge_in_order(rows, ttl_s)
    return {(r["topic_partition"], r["topic_offset"]): v for r, v in zip(rows, verdicts)}


def _actual(df):
    return {(r.topic_partition, r.topic_offset): (r.active, r.alert) for r in df.collect()}


@pytest.mark.parametrize("engine", [
    {},
    {"slice_s": 3600},
    {"slice_s": 3600, "hot_rows": 5},
    {"slice_s": 86_400, "hot_rows": 50},
    {"hot_rows": 4},
])
def test_classify_matches_sequential_replay_odd(spark, odd_dir, engine):
    decoded, profiles, geo = _inputs(spark, odd_dir)
    got = _actual(classify_logins(decoded, profiles, geo, **engine))
    assert got == _expected(spark, odd_dir)


def test_classify_matches_sequential_replay_medium(spark, medium_dir):
    decoded, profiles, geo = _inputs(spark, medium_dir)
    got = _actual(classify_logins(decoded, profiles, geo, hot_rows=200))
    assert got == _expected(spark, medium_dir)


def test_partitioning_changes_nothing(spark, odd_dir):
    decoded, profiles, geo = _inputs(spark, odd_dir)
    base = _actual(classify_logins(decoded, profiles, geo))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _actual(classify_logins(decoded.repartition(7), profiles, geo))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def _engine_rows(spark, rows, **kw):
    df = spark.createDataFrame(rows, "u string, t long, k long, o long")
    out = judge_sessions(df, user="u", ts="t", kind="k", order=["o"], **kw)
    return {r.o: (r.active, r.accepted, r.session_start_s) for r in out.collect()}


def test_small_hand_built_sessions(spark):
    # Made-up logins of one user: kinds 2 = home and known, 1 = one of the two, 0 = neither.
    rows = [
        ("a", 0, 1, 1),      # opens a session at 0
        ("a", 300, 1, 2),    # live session, only one fact: alert, no refresh
        ("a", 599, 2, 3),    # live, both: accepted, refreshes to 599
        ("a", 1198, 1, 4),   # 1198 - 599 = 599 < 600: still live, alert
        ("a", 1199, 1, 5),   # exactly 600 s old: expired, accepted, new session at 1199
        ("a", 1200, 0, 6),   # neither: never accepted
        ("a", 5000, 0, 7),   # outside any session
    ]
    got = _engine_rows(spark, rows)
    assert got == {
        1: (False, True, 0),
        2: (True, False, 0),
        3: (True, True, 0),
        4: (True, False, 0),
        5: (False, True, 1199),
        6: (True, False, 1199),
        7: (False, False, None),
    }
    # The same answer when every ten minutes is its own slice and each is "hot".
    assert _engine_rows(spark, rows, slice_s=600, hot_rows=1) == got


def test_only_large_accounts_are_cut_into_slices(spark):
    # Made-up logins: 30 of user a, 3 of user b.
    rows = [(u, 100 * i, 1, i) for u, n in (("a", 30), ("b", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "u string, t long, k long, o long")

    def summarises(hot_rows):
        out = judge_sessions(df, user="u", ts="t", kind="k", order=["o"], hot_rows=hot_rows)
        return "MapInPandas" in out._jdf.queryExecution().toString()
    assert summarises(10)
    assert not summarises(30)


def test_saved_session_carries_in(spark):
    rows = [("a", 1000, 1, 1), ("b", 1000, 1, 2)]
    df = spark.createDataFrame(rows, "u string, t long, k long, o long")
    saved = spark.createDataFrame([("a", 500)], "user_id string, saved_s long")
    out = judge_sessions(df, user="u", ts="t", kind="k", order=["o"], initial=saved)
    got = {r.o: (r.active, r.accepted) for r in out.collect()}
    assert got == {1: (True, False), 2: (False, True)}


@pytest.mark.parametrize("engine", [{}, {"slice_s": 600, "hot_rows": 3}])
def test_session_openers_match_replay(spark, odd_dir, engine):
    from brute import replay_sessions
    from loginwatch.functions.rules import login_kind

    decoded, profiles, geo = _inputs(spark, odd_dir)
    facts = signin_facts(decoded, profiles, geo).where(F.col("user_found") & F.col("ip_found"))
    facts = facts.select("user_id", "ts_s", "topic_partition", "topic_offset",
                         login_kind(F.col("home"), F.col("known")).alias("k"))
    rows = sorted((r.user_id, r.ts_s, r.topic_partition, r.topic_offset, r.k) for r in facts.collect())
    expected = replay_sessions([(u, t, k) for u, t, _, _, k in rows])
    want = {(p, o): e for (u, t, p, o, k), e in zip(rows, expected)}
    out = judge_sessions(facts, user="user_id", ts="ts_s", kind="k",
                         order=["topic_partition", "topic_offset"], **engine)
    got = {(r.topic_partition, r.topic_offset): (r.active, r.accepted, r.session_start_s) for r in out.collect()}
    assert got == want


def test_burst_of_one_account(spark):
    """Thousands of logins within five minutes of one day, far more than a slice should hold."""
    from brute import replay_sessions

    rng = random.Random(5)
    rows = sorted(("a", 1000 + rng.randrange(300) + 700 * (i % 7 == 0), rng.choice([0, 1, 1, 2]), i) for i in range(3000))
    rows = [(u, t, k, i) for i, (u, t, k, _) in enumerate(rows)]
    want = dict(enumerate(replay_sessions([(u, t, k) for u, t, k, _ in rows])))
    assert _engine_rows(spark, rows, hot_rows=100) == want


@pytest.mark.parametrize("ties", [False, True])
def test_thousands_of_logins_in_one_second(spark, ties):
    """Made-up seconds that hold far more logins than a slice should, some without a login that can be accepted."""
    from brute import replay_sessions

    rng = random.Random(8)
    rows = []
    for user in "abcdef":
        for second in sorted(rng.sample(range(0, 3000, 100), 12)):
            kinds = rng.choice([[0], [0, 0, 0, 1], [1], [0, 1, 2], [0] * 60 + [2], [2]])
            rows += [(user, second, rng.choice(kinds)) for _ in range(rng.choice([1, 3, 150]))]
    want = replay_sessions(rows)
    if not ties:
        assert _engine_rows(spark, [(*r, i) for i, r in enumerate(rows)], hot_rows=20) == dict(enumerate(want))
        return
    # Logins that share a place may be judged in any order; each second still accepts as many as one order does.
    rows = [(u, t, 1, 7) for u, t, _ in rows]
    want = replay_sessions([r[:3] for r in rows])
    df = spark.createDataFrame(rows, "u string, t long, k long, o long")
    out = judge_sessions(df, user="u", ts="t", kind="k", order=["o"], hot_rows=20).collect()
    assert sorted(((r.u, r.t, r.active, r.accepted, r.session_start_s) for r in out), key=repr) == \
        sorted(((u, t, *w) for (u, t, _, _), w in zip(rows, want)), key=repr)


def test_saved_session_enters_a_busy_second(spark):
    # Made-up logins: the saved session is live for user a and has expired for user b.
    rows = [(u, 1000, k, i) for u in "ab" for i, k in enumerate([0, 1, 0, 1, 2, 1])]
    df = spark.createDataFrame(rows, "u string, t long, k long, o long")
    saved = spark.createDataFrame([("a", 500), ("b", 400)], "user_id string, saved_s long")

    def judged(hot_rows):
        out = judge_sessions(df, user="u", ts="t", kind="k", order=["o"], initial=saved, hot_rows=hot_rows)
        return sorted(tuple(r) for r in out.fillna(-1).collect())
    assert judged(3) == judged(100)
