"""Detection jobs: decoding, lookups, verdicts, rejects and the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch import DEFAULT_TTL_S
from loginwatch.functions.text import epoch_seconds_ceil
from loginwatch.operators import analytics, enrich, snapshot
from loginwatch.operators.decode import ARCHIVE_TEXTS, decode_archive, decode_logins, unwrap_envelopes
from loginwatch.operators.verdicts import VERDICT_COLUMNS, judge_archive, judge_logins
from loginwatch.plans import lookups
from loginwatch.plans.streams import detected_verdicts
from loginwatch.sources.files import write_table
from loginwatch.sources.materialize import materialize
from loginwatch.sources.tables import (
    IP_LOCATIONS, LOGIN_ARCHIVE, LOGIN_MESSAGES, SESSION_SNAPSHOT, USER_PROFILES, read_table, read_tables,
)
from loginwatch.sources.versions import publish_tables


def _inputs(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir, LOGIN_MESSAGES, USER_PROFILES, IP_LOCATIONS)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored message, decoded, with a ``malformed`` flag."""
    return decode_logins(read_table(spark, data_dir, LOGIN_MESSAGES))


def envelope_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope-form messages as plain login rows, request id from the envelope."""
    out = unwrap_envelopes(read_table(spark, data_dir, LOGIN_MESSAGES))
    return out.drop("appended_at")


def login_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable message: profile and location found, home, known, location."""
    messages, profiles, geo = _inputs(spark, data_dir)
    return enrich.signin_facts(decode_logins(messages), profiles, geo)


def judged_logins(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S,
                  from_snapshot: bool = False, decoded: DataFrame | None = None, **engine) -> DataFrame:
    """Resolved messages with facts, session flags and verdicts (all columns); ``decoded`` are the messages where they are decoded already."""
    messages, profiles, geo = _inputs(spark, data_dir)
    saved = saved_sessions(spark, data_dir) if from_snapshot else None
    decoded = decode_logins(messages) if decoded is None else decoded
    return judge_logins(decoded, profiles, geo, ttl_s=ttl_s, saved=saved, **engine)


def classify_logins(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S, **engine) -> DataFrame:
    """One verdict per resolved message; sessions start absent."""
    return judged_logins(spark, data_dir, ttl_s=ttl_s, **engine).select(*VERDICT_COLUMNS)


def resume_from_snapshot(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Verdicts with each user's session starting at the saved snapshot time."""
    return judged_logins(spark, data_dir, ttl_s=ttl_s, from_snapshot=True).select(*VERDICT_COLUMNS)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that get no verdict, with the first reason: malformed, unknown user, unknown IP."""
    messages, profiles, geo = _inputs(spark, data_dir)
    return enrich.unresolved_logins(decode_logins(messages), profiles, geo)


def intake_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    messages, profiles, geo = _inputs(spark, data_dir)
    return analytics.intake_quality_daily(enrich.rejection_reason(decode_logins(messages), profiles, geo))


def redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.redelivered_requests(decoded_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, *, max_lateness_s: int = DEFAULT_TTL_S) -> DataFrame:
    return analytics.late_arrivals(decoded_messages(spark, data_dir), max_lateness_s)


def _archive_inputs(spark: SparkSession, data_dir: str):
    return (
        decode_archive(read_table(spark, data_dir, LOGIN_ARCHIVE)),
        read_table(spark, data_dir, USER_PROFILES),
        read_table(spark, data_dir, IP_LOCATIONS),
    )


def classify_archive(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Backfill verdicts over the distinct, judgeable archive rows."""
    archive, profiles, geo = _archive_inputs(spark, data_dir)
    judged = judge_archive(archive, profiles, geo, ttl_s=ttl_s)
    return judged.select(*ARCHIVE_TEXTS, "ts_s", "active", "alert", "current_location")


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archive rows that cannot be judged, with the first reason."""
    return enrich.archive_rejects(*_archive_inputs(spark, data_dir))


def saved_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved time per user, written once: Spark can then split a busy account in the joins with it."""
    return materialize(snapshot.saved_sessions(read_table(spark, data_dir, SESSION_SNAPSHOT)))


def active_session_probe(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Per resolved message: does the saved snapshot alone hold a live session?"""
    messages, profiles, geo = _inputs(spark, data_dir)
    resolved = enrich.resolved_logins(decode_logins(messages), profiles, geo)
    saved = saved_sessions(spark, data_dir)
    j = resolved.join(saved, "user_id", "left")
    active = F.coalesce(F.try_add("saved_s", F.lit(ttl_s)) > F.col("ts_s"), F.lit(False))
    return j.select("topic_partition", "topic_offset", "user_id", "ts_s", "saved_s", active.alias("active"))


def upsert_sessions(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S, decoded: DataFrame | None = None) -> DataFrame:
    """The session snapshot after a restarted run: last accepted login wins over the saved time."""
    verdicts = judged_logins(spark, data_dir, ttl_s=ttl_s, from_snapshot=True, decoded=decoded)
    saved = saved_sessions(spark, data_dir)
    return snapshot.upsert_sessions(saved, verdicts)


def expire_sessions(spark: SparkSession, data_dir: str, *, now_s: int = snapshot.SNAPSHOT_TAKEN_S,
                    ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    saved = saved_sessions(spark, data_dir).withColumnRenamed("saved_s", "last_accepted_s")
    return snapshot.expire_sessions(saved, now_s, ttl_s)


def final_session_state(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    # Read twice (last accepted per user, end of data): judge once.
    return snapshot.final_session_state(materialize(judged_logins(spark, data_dir, ttl_s=ttl_s)), ttl_s)


def signin_sessions(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    return snapshot.signin_sessions(judged_logins(spark, data_dir, ttl_s=ttl_s), ttl_s)


def shared_session_suspects(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    return snapshot.shared_session_suspects(judged_logins(spark, data_dir, ttl_s=ttl_s))


def order_sensitive_verdicts(spark: SparkSession, data_dir: str, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Messages judged differently in event-time order (batch) and arrival order (stream)."""
    batch = classify_logins(spark, data_dir, ttl_s=ttl_s).select(
        "topic_partition", "topic_offset", "user_id", "ts_s", F.col("alert").alias("batch_alert"))
    stream = detected_verdicts(spark, data_dir, ttl_s=ttl_s).select(
        "topic_partition", "topic_offset", F.col("alert").alias("stream_alert"), "appended_at")
    both = batch.join(stream, ["topic_partition", "topic_offset"])
    late = epoch_seconds_ceil(F.col("appended_at")) - F.lit(ttl_s) > F.col("ts_s")
    return both.where(F.col("batch_alert") != F.col("stream_alert")).select(
        "topic_partition", "topic_offset", "user_id", "ts_s", "batch_alert", "stream_alert", late.alias("late"))


def _outcomes(decoded: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """The verdict of every readable message or, where it gets none, the reason."""
    key = ["topic_partition", "topic_offset", "user_id", "ts_s"]
    judged = judge_logins(decoded, profiles, geo).select(*key, F.col("alert").alias("outcome"))
    return judged.union(enrich.unresolved_logins(decoded, profiles, geo).select(*key, "reason"))


def lookup_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins whose verdict or reason would change under refreshed profiles and IP locations."""
    messages, profiles, geo = _inputs(spark, data_dir)
    # A malformed message has no outcome that lookups could change.
    readable = materialize(decode_logins(messages).where(~F.col("malformed")))
    new_profiles = materialize(lookups.refresh_profiles(spark, data_dir).drop("source"))
    new_geo = materialize(lookups.refresh_geo_lookup(spark, data_dir).drop("change"))
    old = _outcomes(readable, profiles, geo).withColumnRenamed("outcome", "old_outcome")
    new = _outcomes(readable, new_profiles, new_geo).select("topic_partition", "topic_offset", F.col("outcome").alias("new_outcome"))
    return old.join(new, ["topic_partition", "topic_offset"]).where("old_outcome <> new_outcome")


# Reference SQL (DuckDB) for jobs that need no session state, over the tables
# registered as views under their names.  Tests compare the jobs with it.

_INTEGER_TEXT_SQL = "TRY_CAST(regexp_extract({col}, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)"

EXPIRE_SESSIONS_SQL = f"""
SELECT user_id, saved AS last_accepted_s
FROM (SELECT UserID AS user_id, max({_INTEGER_TEXT_SQL.format(col="LastLoginTime")}) AS saved
      FROM session_snapshot GROUP BY UserID)
WHERE saved > 1772323200 - 600
"""

ARCHIVE_REJECTS_SQL = f"""
WITH rows AS (SELECT DISTINCT RequestID, UserID, Timestamp, currentIP, DeviceType, isLast FROM login_archive),
judged AS (
  SELECT r.*, CASE
    WHEN r.UserID IS NULL OR r.Timestamp IS NULL OR r.currentIP IS NULL OR r.DeviceType IS NULL
         OR {_INTEGER_TEXT_SQL.format(col="r.Timestamp")} IS NULL THEN 'malformed'
    WHEN NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.UserID = r.UserID) THEN 'unknown_user'
    WHEN NOT EXISTS (SELECT 1 FROM ip_locations l WHERE l.IP = r.currentIP) THEN 'unknown_ip'
  END AS reason
  FROM rows r)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def quarantine_archive(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the archive rows that cannot be judged, with their reason, to a quarantine table."""
    write_table(archive_rejects(spark, data_dir), out_path)


def quarantine_messages(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the stored messages that get no verdict, with their reason, to a quarantine table."""
    write_table(rejected_messages(spark, data_dir), out_path)


def save_session_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Judge from the saved sessions and publish the new snapshot under ``out_dir``, which may be ``data_dir``."""
    sessions = upsert_sessions(spark, data_dir).select(
        F.col("user_id").alias("UserID"), F.col("last_accepted_s").cast("string").alias("LastLoginTime"))
    publish_tables(spark, out_dir, {SESSION_SNAPSHOT: sessions})
