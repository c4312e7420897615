"""Every version of each user's profile, as nightly refreshes from the growing login archive change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.functions.text import utc_date
from loginwatch.operators import prepare
from loginwatch.operators.decode import ARCHIVE_TEXTS
from loginwatch.sources.materialize import Workspace, materialize


def _running(counts: DataFrame, days: DataFrame, value: str) -> DataFrame:
    """Per user and day of change, how often each value was used up to that day."""
    grid = days.join(counts.select("UserID", value).distinct(), "UserID")
    upto = Window.partitionBy("UserID", value).orderBy("day")
    summed = grid.join(counts.groupBy("UserID", value, "day").agg(F.sum("n").alias("n")), ["UserID", value, "day"], "left") \
        .withColumn("n", F.sum("n").over(upto))
    return summed.where("n is not null")


def profile_history(archive: DataFrame, landed: DataFrame, geo: DataFrame, first: DataFrame) -> DataFrame:
    """One row per user and version: UserID, Location, DeviceType, valid_from, valid_to.

    ``first`` are the profiles before the first refresh, made from ``archive``.
    ``landed`` holds the archive texts of the logins that came later and when
    they arrived (``appended_at``).  At every UTC midnight the profiles of
    users with new logins are derived again from all logins that arrived
    before it.  Only days on which a user has new logins are computed, from
    running counts, so no refresh reads the archive again.
    """
    start = F.lit("0001-01-01").cast("date")
    with Workspace(archive.sparkSession, "profile-history") as work:
        rows = archive.select(*ARCHIVE_TEXTS, start.alias("day")).unionByName(
            landed.select(*ARCHIVE_TEXTS, F.date_add(utc_date(F.col("appended_at")), 1).alias("day")))
        logins = rows.groupBy(*ARCHIVE_TEXTS).agg(F.min("day").alias("day"))
        counts = work.write(prepare.archive_cities(logins, geo, "day").groupBy("UserID", "city", "DeviceType", "day").agg(F.count("*").alias("n")))
        days = work.write(counts.select("UserID", "day").distinct())
        home = _running(counts, days, "city").groupBy("UserID", "day").agg(
            F.min(F.struct((-F.col("n")).alias("n"), "city"))["city"].alias("Location"))
        ranked = F.row_number().over(Window.partitionBy("UserID", "day").orderBy(F.col("n").desc(), "DeviceType"))
        devices = _running(counts, days, "DeviceType").withColumn("rank", ranked).where("rank <= 2").groupBy("UserID", "day").agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("rank", "DeviceType")))["DeviceType"], ",").alias("DeviceType"))
        later = home.join(devices, ["UserID", "day"]).where(F.col("day") > start)
        versions = first.select("UserID", "Location", "DeviceType", start.alias("day")).unionByName(later.select("UserID", "Location", "DeviceType", "day"))
        order = Window.partitionBy("UserID").orderBy("day")  # at most one row a day
        now, before = F.struct("Location", "DeviceType"), F.lag(F.struct("Location", "DeviceType")).over(order)
        changed = versions.withColumn("changed", before.isNull() | ~now.eqNullSafe(before)).where("changed")
        return materialize(changed.select(
            "UserID", "Location", "DeviceType", F.when(F.col("day") > start, F.col("day")).alias("valid_from"), F.lead("day").over(order).alias("valid_to")))
