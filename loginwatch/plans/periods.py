"""Jobs at the end of a day or period: profile versions, quarantine repair, and the switch to new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.operators import enrich, habits, history, locate, prepare, reports
from loginwatch.operators.decode import ARCHIVE_TEXTS, LOGIN_FIELDS, MESSAGE_KEY, decode_logins, unwrap_envelopes
from loginwatch.operators.verdicts import VERDICT_COLUMNS, judge_logins
from loginwatch.plans import detection, lookups
from loginwatch.plans.streams import new_run, run_detector
from loginwatch.sources.files import write_records, write_table
from loginwatch.sources.materialize import materialize, new_folder
from loginwatch.sources.tables import (
    CITY_POPULATION, GEO_RANGES, IP_LOCATIONS, LOGIN_ARCHIVE, LOGIN_MESSAGES, SESSION_SNAPSHOT, USER_PROFILES, read_tables,
)
from loginwatch.sources.versions import current_folders, publish_tables
from loginwatch.streaming.archive import archive_rows


def landed_logins(messages: DataFrame) -> DataFrame:
    """The logins of the stream as archive rows, each once, with the time at which it first arrived."""
    return archive_rows(messages, "appended_at").groupBy(*ARCHIVE_TEXTS).agg(F.min("appended_at").alias("appended_at"))


# Profile versions -----------------------------------------------------------

def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's profile, from nightly refreshes over the stream's time."""
    messages, archive, geo = read_tables(spark, data_dir, LOGIN_MESSAGES, LOGIN_ARCHIVE, IP_LOCATIONS)
    return history.profile_history(archive, landed_logins(messages), geo, lookups.refresh_profiles(spark, data_dir))


def detect_with_changing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the streaming detector, each message judged by the profile of the day it arrived on.

    The detector reads the history again for every micro-batch, so a version
    published while it runs counts from then on.
    """
    run = new_run(spark, "dated-profiles")
    publish_tables(spark, run.folder, {"profile_history": profile_history(spark, data_dir)})
    run_detector(spark, data_dir, run, profiles=lambda: spark.read.parquet(current_folders(spark, run.folder)["profile_history"]))
    return spark.read.parquet(run.verdicts).select(*MESSAGE_KEY, "user_id", "ts_s", "profile_from", "active", "alert", "current_location")


# Quarantine -----------------------------------------------------------------

def repair_messages(messages: DataFrame, plain: DataFrame) -> DataFrame:
    """Decoded messages, with the fields of the envelope where a message is readable only that way.

    ``plain`` are the messages as :func:`decode_logins` reads them, stored.
    Only those that it could not read are looked at again.
    """
    unread = messages.join(plain.where("malformed").select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
    repaired = materialize(unwrap_envelopes(unread).where(~F.col("malformed")))
    return plain.join(repaired.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").unionByName(repaired)


def reprocess_quarantine(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """What became of every quarantined message after envelopes are opened and missing addresses located.

    Leaves ``verdicts`` (one JSON record a line, of the repaired messages) and
    ``quarantine`` (the messages still rejected) under ``out_path``.
    """
    messages, profiles, geo, ranges = read_tables(spark, data_dir, LOGIN_MESSAGES, USER_PROFILES, IP_LOCATIONS, GEO_RANGES)
    plain = materialize(decode_logins(messages))
    rejected = materialize(enrich.unresolved_logins(plain, profiles, geo).select(*MESSAGE_KEY, "reason"))
    repaired = materialize(repair_messages(messages, plain))
    more = materialize(geo.unionByName(locate.extend_lookup(repaired.where(~F.col("malformed")), geo, ranges)))
    judged = judge_logins(repaired, profiles, more).select(*VERDICT_COLUMNS)
    still = enrich.unresolved_logins(repaired, profiles, more).select(*MESSAGE_KEY, F.col("reason").alias("new_reason"))
    fields = repaired.select(*MESSAGE_KEY, "appended_at", *LOGIN_FIELDS)
    found = materialize(rejected.join(fields, MESSAGE_KEY).join(still, MESSAGE_KEY, "left")
                        .join(judged.select(*MESSAGE_KEY, "alert", "current_location"), MESSAGE_KEY, "left"))
    out_path = out_path or new_folder(spark, "reprocessed")
    write_records(found.where("alert is not null").select(reports.verdict_record(found).alias("message")), f"{out_path}/verdicts")
    left = found.where("new_reason is not null").select(*MESSAGE_KEY, "appended_at", *[c for c in LOGIN_FIELDS if c != "is_last"], F.col("new_reason").alias("reason"))
    write_table(left, f"{out_path}/quarantine")
    return found.select(*MESSAGE_KEY, "user_id", "ts_s", "reason", "new_reason", "alert", "current_location")


# Foreign logins -------------------------------------------------------------

def save_habits(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Learn from the archive how users sign in, and store the model."""
    archive, profiles, geo = read_tables(spark, data_dir, LOGIN_ARCHIVE, USER_PROFILES, IP_LOCATIONS)
    write_table(habits.learn_habits(archive, profiles, geo), out_path)


def score_foreign_logins(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How likely each judged login was made by someone else, and the same for a stranger's account.

    ``model_path`` is a stored model (:func:`save_habits`); without it one is learned first.
    """
    if model_path is None:
        model_path = new_folder(spark, "habits") + "/model"
        save_habits(spark, data_dir, model_path)
    model = spark.read.schema(habits.HABITS_SCHEMA).parquet(model_path)
    messages, profiles, geo = read_tables(spark, data_dir, LOGIN_MESSAGES, USER_PROFILES, IP_LOCATIONS)
    logins = materialize(enrich.resolved_logins(decode_logins(messages), profiles, geo).select(*MESSAGE_KEY, "user_id", "city", "state", "device"))
    both = F.inline(F.array(*[F.struct(F.col(c).alias("account"), F.lit(c == "user_id").alias("own")) for c in ("user_id", "other_user")]))
    accounts = materialize(habits.with_past_logins(habits.next_users(logins).select("user_id", both), model))
    # The accounts tell which user is which, so the many rows do without these names.
    scored = habits.foreign_score(logins.join(accounts, "user_id").drop("user_id"), model)
    own, other = F.col("own"), ~F.col("own")
    return scored.groupBy(*MESSAGE_KEY).agg(
        F.max(F.when(own, F.col("account"))).alias("user_id"), F.max(F.when(own, F.col("score"))).alias("score"),
        F.max(F.when(other, F.col("account"))).alias("other_user"), F.max(F.when(other, F.col("score"))).alias("other_score"))


# Closing --------------------------------------------------------------------

def _difference(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows of the old and the new table, and how many only one of them has."""
    columns = new.columns
    both = old.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(new.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    rows = both.groupBy(*columns).agg(F.max("old").alias("old"), F.sum("new").alias("new"))
    return rows.agg(
        F.coalesce(F.sum("old"), F.lit(0)).alias("old_rows"), F.coalesce(F.sum("new"), F.lit(0)).alias("new_rows"),
        F.coalesce(F.sum(F.when(F.col("old") == 0, F.col("new"))), F.lit(0)).alias("added"), F.count_if((F.col("old") == 1) & (F.col("new") == 0)).alias("removed"),
    ).select(F.lit(name).alias("table_name"), "*")


def close_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the stream in the archive, refresh lookups, profiles and sessions from it, and publish all four at once.

    The new tables become current under ``out_dir``: pass ``data_dir`` to
    replace its tables; by default they go to a folder that lasts as long as
    the session.  A run that stops before the end changes no current table and can be
    repeated.  Returns how each table changed.
    """
    names = [LOGIN_ARCHIVE, IP_LOCATIONS, USER_PROFILES, SESSION_SNAPSHOT]
    messages, ranges, cities, *old = read_tables(spark, data_dir, LOGIN_MESSAGES, GEO_RANGES, CITY_POPULATION, *names)
    archive, geo, profiles, snapshot = old
    new_archive = materialize(archive.unionByName(landed_logins(messages).drop("appended_at")).distinct())
    refreshed = materialize(prepare.refresh_geo_lookup(prepare.prepare_geo_lookup(ranges, cities), geo).drop("change"))
    # Decoding costs more than reading the result twice; a malformed message has no address and no verdict.
    readable = materialize(decode_logins(messages).where(~F.col("malformed")))
    located = locate.extend_lookup(readable, geo, ranges)
    new_geo = materialize(refreshed.unionByName(located.join(refreshed.select("IP"), "IP", "left_anti")))
    new_profiles = prepare.refresh_profiles(prepare.build_profiles(new_archive, new_geo), profiles).drop("source")
    sessions = detection.upsert_sessions(spark, data_dir, decoded=readable).select(
        F.col("user_id").alias("UserID"), F.col("last_accepted_s").cast("string").alias("LastLoginTime"))
    out_dir = out_dir or new_folder(spark, "closed-period")
    publish_tables(spark, out_dir, dict(zip(names, [new_archive, new_geo, new_profiles, sessions])))
    changes = [_difference(name, before, after) for name, before, after in zip(names, old, read_tables(spark, out_dir, *names))]
    return materialize(changes[0].union(changes[1]).union(changes[2]).union(changes[3]))
