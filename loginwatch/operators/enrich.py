"""Lookups of profile and IP location, and the facts the rule needs.

Profiles and locations are equi-joined on exact text.  Both lookups grow
with the user base, so no side is forced into a broadcast: the planner (and
AQE at run time) broadcasts only when the measured size allows it, and
falls back to a sort-merge join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.rules import home_match, is_home, is_known
from loginwatch.functions.text import utc_date
from loginwatch.operators.decode import ARCHIVE_TEXTS, LOGIN_FIELDS, MESSAGE_KEY
from loginwatch.sources.materialize import materialize

REASON_MALFORMED = "malformed"
REASON_UNKNOWN_USER = "unknown_user"
REASON_UNKNOWN_IP = "unknown_ip"


def choose_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per UserID: the smallest (Location, DeviceType), nulls first.

    An aggregate with a partial (map-side) step, so repeated ids are reduced
    before the shuffle.  Columns: user_id, home, devices, written_s.
    """
    best = F.min(F.struct(F.col("Location"), F.col("DeviceType"), F.col("Time")))
    return (
        profiles.groupBy(F.col("UserID").alias("user_id"))
        .agg(best.alias("_p"))
        .select(
            "user_id",
            F.col("_p.Location").alias("home"),
            F.col("_p.DeviceType").alias("devices"),
            F.col("_p.Time").alias("written_s"),
        )
    )


def profile_versions(history: DataFrame) -> DataFrame:
    """All versions of a profile history, with the dates from and to which each is in force."""
    return history.select(F.col("UserID").alias("user_id"), F.col("Location").alias("home"), F.col("DeviceType").alias("devices"), "valid_from", "valid_to")


def locations(geo: DataFrame) -> DataFrame:
    """IP lookup as (ip, city, state, country); IP is unique in the table."""
    return geo.select(
        F.col("IP").alias("ip"),
        F.col("city"),
        F.col("State").alias("state"),
        F.col("Country").alias("country"),
    )


def with_lookups(logins: DataFrame, profiles: DataFrame, geo: DataFrame,
                 user_col: str = "user_id", ip_col: str = "ip") -> DataFrame:
    """Left-join the chosen profile and the IP location; add user_found, ip_found.

    The chosen profiles are written once.  Spark splits a skewed join only
    between two plain shuffles, and an account can hold a large share of all logins.
    """
    return join_lookups(logins, materialize(choose_profiles(profiles)), geo, user_col, ip_col)


def join_lookups(logins: DataFrame, chosen: DataFrame, geo: DataFrame, user_col: str = "user_id", ip_col: str = "ip") -> DataFrame:
    """As :func:`with_lookups`, with profiles that are chosen already.

    Where these have ``valid_from`` and ``valid_to``, a login finds the version
    in force on the UTC date on which its message arrived.
    """
    prof = chosen.withColumnRenamed("user_id", "_pu").withColumn("_pf", F.lit(True))
    same_user = logins[user_col] == prof["_pu"]
    if "valid_from" in chosen.columns:
        day = utc_date(logins["appended_at"])
        same_user &= F.coalesce(prof["valid_from"] <= day, F.lit(True)) & F.coalesce(prof["valid_to"] > day, F.lit(True))
    loc = locations(geo).withColumnRenamed("ip", "_li").withColumn("_lf", F.lit(True))
    joined = logins.join(prof, same_user, "left").join(loc, F.col(ip_col) == loc["_li"], "left")
    return (
        joined.withColumn("user_found", F.coalesce(F.col("_pf"), F.lit(False)))
        .withColumn("ip_found", F.coalesce(F.col("_lf"), F.lit(False)))
        .drop("_pu", "_pf", "_li", "_lf")
    )


def add_facts(df: DataFrame, device_col: str = "device") -> DataFrame:
    """Add home_match, home and known from the joined profile and location."""
    home, city, state, country = F.col("home"), F.col("city"), F.col("state"), F.col("country")
    return (
        df.withColumn("home_match", home_match(home, city, state, country))
        .withColumn("home_ok", is_home(home, city, state, country))
        .withColumn("known", is_known(F.col(device_col), F.col("devices")))
    )


def enrich_logins(decoded: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """Readable decoded logins with lookups and facts, all columns kept.

    The home flag is named ``home_ok`` here because ``home`` holds the
    profile's home place.
    """
    readable = decoded.where(~F.col("malformed"))
    return add_facts(with_lookups(readable, profiles, geo))


def lookup_reason() -> Column:
    """Why a login with its lookups joined gets no verdict: the first reason that applies, or null."""
    return (
        F.when(F.col("malformed"), F.lit(REASON_MALFORMED))
        .when(~F.col("user_found"), F.lit(REASON_UNKNOWN_USER))
        .when(~F.col("ip_found"), F.lit(REASON_UNKNOWN_IP))
    )


def signin_facts(decoded: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """Per readable login: lookups found, home_match, home, known and the location."""
    facts = enrich_logins(decoded, profiles, geo)
    return facts.select(
        *MESSAGE_KEY, "user_id", "ts_s", "ip", "device", "user_found", "ip_found",
        "home_match", F.col("home_ok").alias("home"), "known", "city", "state", "country",
    )


def resolved_logins(decoded: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """Readable logins with both a profile and a location: the ones that get a verdict."""
    facts = enrich_logins(decoded, profiles, geo)
    return facts.where(F.col("user_found") & F.col("ip_found"))


def rejection_reason(decoded: DataFrame, profiles: DataFrame, geo: DataFrame,
                     user_col: str = "user_id", ip_col: str = "ip") -> DataFrame:
    """Every decoded login with ``reason``: the first of malformed, unknown user, unknown IP.

    The known ids are written once, for the reason given in :func:`with_lookups`;
    malformed messages have no user id and are as skewed as a busy account.
    """
    prof_ids = materialize(profiles.select(F.col("UserID").alias("_pu")).distinct()).withColumn("_pf", F.lit(True))
    ips = geo.select(F.col("IP").alias("_li")).withColumn("_lf", F.lit(True))
    joined = (
        decoded.join(prof_ids, decoded[user_col] == prof_ids["_pu"], "left")
        .join(ips, F.col(ip_col) == ips["_li"], "left")
    )
    reason = (
        F.when(F.col("malformed"), F.lit(REASON_MALFORMED))
        .when(F.col("_pf").isNull(), F.lit(REASON_UNKNOWN_USER))
        .when(F.col("_lf").isNull(), F.lit(REASON_UNKNOWN_IP))
    )
    return joined.withColumn("reason", reason).drop("_pu", "_pf", "_li", "_lf")


def archive_rejects(archive: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """Decoded archive rows that cannot be judged, each with its reason."""
    rejected = rejection_reason(archive, profiles, geo, "UserID", "currentIP")
    return rejected.select(*ARCHIVE_TEXTS, "reason").where(F.col("reason").isNotNull())


def unresolved_logins(decoded: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """Messages that get no verdict, each with its reason."""
    rejected = rejection_reason(decoded, profiles, geo).where(F.col("reason").isNotNull())
    return rejected.select(*MESSAGE_KEY, "appended_at", *[c for c in LOGIN_FIELDS if c != "is_last"], "reason")
