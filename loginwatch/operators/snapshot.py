"""The session table: saved sessions, expiry, upsert and sessions rebuilt from verdicts.

A session table holds one row per user, ``(user_id, last_accepted_s)``: the
time of the user's last accepted login.  It is what a detector saves when it
stops and loads when it starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch import ALERT_NONE, DEFAULT_TTL_S
from loginwatch.functions.text import integer_text

# 2026-03-01 00:00:00 UTC: the moment the stored snapshot was taken.
SNAPSHOT_TAKEN_S = 1_772_323_200

# Judging order of verdict rows after the event time (nulls first).
_VERDICT_ORDER = ["ts_s", "request_id", "topic_partition", "topic_offset"]


def saved_sessions(snapshot: DataFrame) -> DataFrame:
    """Each user's saved time: the greatest integer LastLoginTime, as (user_id, saved_s).

    Rows whose time is null, empty, 'NaN' or date text are ignored; a user
    left with no usable row has no saved session.
    """
    t = integer_text(F.col("LastLoginTime"))
    return (
        snapshot.select(F.col("UserID").alias("user_id"), t.alias("_t"))
        .where(F.col("_t").isNotNull())
        .groupBy("user_id")
        .agg(F.max("_t").alias("saved_s"))
    )


def expire_sessions(sessions: DataFrame, now_s: int, ttl_s: int = DEFAULT_TTL_S,
                    time_col: str = "last_accepted_s") -> DataFrame:
    """Keep sessions still live at ``now_s``: time > now_s - ttl_s (future times are kept)."""
    return sessions.where(F.col(time_col) > F.lit(now_s - ttl_s))


def last_accepted(verdicts: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Per user, the ts_s of the last accepted ('No') login in judging order.

    ``max_by`` over the order struct is a partial aggregate, so each map task
    reduces its share of a heavy user before the shuffle.
    """
    order = order or _VERDICT_ORDER
    key = F.struct(*[F.col(c) for c in order])
    return (
        verdicts.where(F.col("alert") == ALERT_NONE)
        .groupBy("user_id")
        .agg(F.max_by("ts_s", key).alias("last_accepted_s"))
    )


def upsert_sessions(saved: DataFrame, verdicts: DataFrame) -> DataFrame:
    """New session table: a user's last accepted login wins over the saved time, even an older one."""
    fresh = last_accepted(verdicts)
    merged = saved.join(fresh, "user_id", "full_outer")
    return merged.select("user_id", F.coalesce(F.col("last_accepted_s"), F.col("saved_s")).alias("last_accepted_s"))


def final_session_state(verdicts: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Each accepting user's final session time, the last event time, and whether the session is live."""
    end = verdicts.select(F.max("ts_s")).scalar()
    return (
        last_accepted(verdicts)
        .withColumn("end_s", end)
        .withColumn("live", F.col("last_accepted_s") > F.col("end_s") - F.lit(ttl_s))
    )


def signin_sessions(judged: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """One row per session from judged logins carrying ``session_start_s``.

    The session engine labels each login with the time of the login that
    opened its session, so a session is a plain group of (user, opener time)
    and needs no per-user ordered window.
    """
    in_session = judged.where(F.col("session_start_s").isNotNull())
    return (
        in_session.groupBy("user_id", F.col("session_start_s").alias("started_s"))
        .agg(
            F.max(F.when(F.col("alert") == ALERT_NONE, F.col("ts_s"))).alias("last_accepted_s"),
            F.count(F.lit(1)).alias("logins"),
            F.count_if(F.col("alert") != ALERT_NONE).alias("alerts"),
        )
        .withColumn("expires_s", F.try_add("last_accepted_s", F.lit(ttl_s)))
        .select("user_id", "started_s", "last_accepted_s", "expires_s", "logins", "alerts")
    )


def shared_session_suspects(judged: DataFrame) -> DataFrame:
    """Sessions whose alerts came from two or more places (distinct location arrays)."""
    in_session = judged.where(F.col("session_start_s").isNotNull())
    place = F.when(F.col("alert") != ALERT_NONE, F.to_json(F.col("current_location")))
    return (
        in_session.groupBy("user_id", F.col("session_start_s").alias("started_s"))
        .agg(
            F.count_if(F.col("alert") != ALERT_NONE).alias("alerts"),
            F.count_distinct(place).alias("places"),
            F.count_distinct(F.col("device")).alias("devices"),
        )
        .where(F.col("places") >= 2)
    )
