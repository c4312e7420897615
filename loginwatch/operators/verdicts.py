"""Verdicts: the session engine plus the rule, over decoded logins or the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch import ALERT_NONE, DEFAULT_TTL_S
from loginwatch.functions.rules import location_array, login_kind, verdict
from loginwatch.operators.decode import ARCHIVE_TEXTS, MESSAGE_KEY
from loginwatch.operators.enrich import add_facts, resolved_logins, with_lookups
from loginwatch.operators.sessions import judge_sessions

# Judging order of stored login messages after the event time.
MESSAGE_ORDER = ["request_id", "topic_partition", "topic_offset"]
# Judging order of archive rows after the event time.
ARCHIVE_ORDER = ["RequestID", "currentIP", "DeviceType", "isLast", "Timestamp"]

VERDICT_COLUMNS = [
    "topic_partition", "topic_offset", "request_id", "user_id", "ts_s", "ip",
    "device", "is_last", "active", "alert", "current_location",
]


def apply_rule(judged: DataFrame) -> DataFrame:
    """Add ``alert`` from active, home_ok and known, and ``current_location`` on alerts."""
    alert = verdict(F.col("active"), F.col("home_ok"), F.col("known"))
    loc = F.when(alert != ALERT_NONE, location_array(F.col("city"), F.col("state"), F.col("country")))
    return judged.withColumn("alert", alert).withColumn("current_location", loc)


def judge_logins(
    decoded: DataFrame,
    profiles: DataFrame,
    geo: DataFrame,
    *,
    ttl_s: int = DEFAULT_TTL_S,
    saved: DataFrame | None = None,
    **engine,
) -> DataFrame:
    """All resolved logins with facts, ``active``, ``accepted``, ``alert`` and location.

    ``saved`` optionally gives each user's saved session time as
    (user_id, saved_s); users without one start with no session.  Other
    keyword options go to :func:`judge_sessions` (slice sizes).
    """
    facts = resolved_logins(decoded, profiles, geo).withColumn("_kind", login_kind(F.col("home_ok"), F.col("known")))
    facts = facts.select(
        *MESSAGE_KEY, "appended_at", "request_id", "user_id", "ts_s", "ip", "device", "is_last",
        "home_ok", "known", "home_match", "city", "state", "country", "_kind",
    )
    judged = judge_sessions(
        facts, user="user_id", ts="ts_s", kind="_kind", order=MESSAGE_ORDER, ttl_s=ttl_s, initial=saved, **engine,
    )
    return apply_rule(judged)


def classify_logins(decoded: DataFrame, profiles: DataFrame, geo: DataFrame, **kw) -> DataFrame:
    """One verdict per resolved message, in the verdict layout."""
    return judge_logins(decoded, profiles, geo, **kw).select(*VERDICT_COLUMNS)


def judge_archive(decoded_archive: DataFrame, profiles: DataFrame, geo: DataFrame, *, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Archive rows that can be judged, with facts, session flags and verdicts."""
    readable = decoded_archive.where(~F.col("malformed"))
    looked = with_lookups(readable, profiles, geo, user_col="UserID", ip_col="currentIP")
    facts = add_facts(looked.where(F.col("user_found") & F.col("ip_found")), device_col="DeviceType")
    facts = facts.withColumn("_kind", login_kind(F.col("home_ok"), F.col("known"))).select(
        *ARCHIVE_TEXTS, "ts_s", "home_ok", "known", "city", "state", "country", "_kind",
    )
    judged = judge_sessions(facts, user="UserID", ts="ts_s", kind="_kind", order=ARCHIVE_ORDER, ttl_s=ttl_s)
    return apply_rule(judged)
