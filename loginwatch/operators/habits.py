"""How each user signs in, learned from past logins, and how likely a login was made by someone else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.operators.enrich import choose_profiles
from loginwatch.operators.prepare import archive_cities
from loginwatch.sources.materialize import materialize

# A profile counts as so many logins from home, and as so many with each known device.
PROFILE_LOGINS = 4.0
# Weight of what all users do against a user's own logins.
COMMON_LOGINS = 1.0
HABITS_SCHEMA = "user_id string, kind string, value string, logins double, share double"


def learn_habits(archive: DataFrame, profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """The model as one table: per user, how many logins came from each city and device.

    ``share`` is the value's share among all users.  Rows without a user hold
    these shares alone, and rows without a value a user's number of logins.
    """
    chosen = choose_profiles(profiles)
    used = archive_cities(archive, geo).groupBy("UserID", "city", "DeviceType").agg(F.count("*").cast("double").alias("n"))
    pair = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in (("city", "city"), ("device", "DeviceType"))]))
    past = used.select(F.col("UserID").alias("user_id"), "n", pair)
    homes = chosen.where("home is not null").select("user_id", F.lit(PROFILE_LOGINS).alias("n"), F.lit("city").alias("kind"), F.col("home").alias("value"))
    devices = chosen.select("user_id", F.lit(PROFILE_LOGINS).alias("n"), F.lit("device").alias("kind"), F.explode(F.split("devices", ",")).alias("value"))
    counted = materialize(past.unionByName(homes).unionByName(devices).groupBy("user_id", "kind", "value").agg(F.sum("n").alias("logins")))
    total = counted.groupBy("kind").agg(F.sum("logins").alias("total"), F.count("*").alias("different"))
    common = counted.groupBy("kind", "value").agg(F.sum("logins").alias("n")).join(total, "kind").select(
        "kind", "value", (F.col("n") / (F.col("total") + 1)).alias("share"))
    own = counted.join(common, ["kind", "value"]).select("user_id", "kind", "value", "logins", "share")
    users = counted.groupBy("user_id", "kind").agg(F.sum("logins").alias("logins")).select("user_id", "kind", F.lit(None).cast("string").alias("value"), "logins", F.lit(None).cast("double").alias("share"))
    return own.unionByName(users).unionByName(common.select(F.lit(None).cast("string").alias("user_id"), "kind", "value", F.lit(0.0).alias("logins"), "share"))


def with_past_logins(accounts: DataFrame, habits: DataFrame) -> DataFrame:
    """Add to a table of accounts (``account`` and more) how many logins each was learned from: ``past_city`` and ``past_device``."""
    past = habits.where("user_id is not null and value is null").groupBy(F.col("user_id").alias("account")).agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("logins"))).alias(f"past_{kind}") for kind in ("city", "device")])
    return accounts.join(past, "account", "left")


def _evidence(logins: DataFrame, habits: DataFrame, common: DataFrame, kind: str, column: str) -> DataFrame:
    """Replace ``column`` by how much more often the account than an average one shows this value, as a logarithm."""
    use = habits.where((F.col("kind") == kind) & F.col("user_id").isNotNull() & F.col("value").isNotNull()).select(
        F.col("user_id").alias("account"), F.col("value").alias(column), F.col("logins").alias("_n"))
    shares = common.where(F.col("kind") == kind).select(F.col("value").alias(column), F.col("share").alias("_share"))
    joined = logins.join(use, ["account", column], "left").join(shares, column, "left")
    share = F.coalesce("_share", F.lit(1e-6))
    expected = (F.coalesce("_n", F.lit(0.0)) + COMMON_LOGINS * share) / (F.coalesce(f"past_{kind}", F.lit(0.0)) + COMMON_LOGINS)
    return joined.withColumn(f"_{column}", F.ln(expected / share)).drop(column, "_n", "_share")


def foreign_score(logins: DataFrame, habits: DataFrame) -> DataFrame:
    """``logins`` with ``score``, 0 to 1 and higher where someone else is likelier, in place of what it is made of.

    That is the login's city, state and device and what :func:`with_past_logins`
    tells of its ``account``.  An account without past logins and profile scores 0.5.
    Each value is looked up in a shuffle of all logins, so the rows lose it right
    after; the shares of all users are stored apart, where Spark sees how small they are.
    """
    common = materialize(habits.where("user_id is null"))
    judged = _evidence(logins, habits, common, "device", "device").drop("past_device")
    # A home can be a state; then the profile's logins stand under its name.
    judged = _evidence(_evidence(judged, habits, common, "city", "city"), habits, common, "city", "state")
    evidence: Column = F.greatest("_city", "_state") + F.col("_device")
    return judged.withColumn("score", 1 / (1 + F.exp(evidence))).drop("_city", "_state", "_device", "past_city")


def next_users(users: DataFrame) -> DataFrame:
    """(user_id, other_user) in code-point order, the last followed by the first; no task sees all users."""
    parts = materialize(users.select("user_id").distinct().repartitionByRange("user_id").withColumn("part", F.spark_partition_id()))
    inside = parts.withColumn("following", F.lead("user_id").over(Window.partitionBy("part").orderBy("user_id")))
    firsts = parts.groupBy("part").agg(F.min("user_id").alias("first"))
    after = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("after"))  # one row for each partition
    lowest = parts.agg(F.min("user_id")).scalar()
    return inside.join(after, "part").select("user_id", F.coalesce("following", "after", lowest).alias("other_user"))
