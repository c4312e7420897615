"""Preparation of the detector's lookups: the IP table and the profile table.

The IP lookup is cut from raw geolocation ranges: one country, the cities
among the most populous names, at most ``n`` range starts per city name.
Profiles are derived from the login archive: most frequent city, two most
used devices and the latest login time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.functions.text import integer_text, ipv4_number
from loginwatch.operators.enrich import choose_profiles

GEO_COLUMNS = [
    "ip_start", "ip_end", "country", "state", "subdivision_2", "city",
    "postal_code", "latitude", "longitude", "time_zone",
]
LOOKUP_COLUMNS = ["IP", "Country", "State", "city"]
PROFILE_COLUMNS = ["UserID", "Location", "DeviceType", "Time"]

# Defaults of the lookup preparation: country kept, number of top cities,
# range starts kept per city name.
DEFAULT_COUNTRY = "US"
DEFAULT_TOP_K = 100
DEFAULT_PER_CITY = 10
# Parts into which the users of a city are dealt where all its addresses are paired with them.
CITY_SHARES = 16


def union_geo_ranges(*extracts: DataFrame) -> DataFrame:
    """Union-all of range extracts by column name (copies are removed later by ip_start)."""
    out = extracts[0]
    for more in extracts[1:]:
        out = out.unionByName(more)
    return out


def distinct_ranges(ranges: DataFrame) -> DataFrame:
    """Rows equal in ip_start are copies; keep one."""
    return ranges.dropDuplicates(["ip_start"])


def top_cities(cities: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k most populous distinct rows: Population desc (nulls last), then City, State."""
    rows = cities.select("City", "State", "Population", "Latitude", "Longitude").distinct()
    order = [F.col("Population").desc_nulls_last(), F.col("City"), F.col("State"),
             F.col("Latitude"), F.col("Longitude")]
    top = rows.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    # At most k rows reach the window.
    return top.select(rank.cast("int").alias("rank"), "City", "State", "Population")


def country_ranges(ranges: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct ranges of one country (pushed into the Parquet scan)."""
    return distinct_ranges(ranges.where(F.col("country") == F.lit(country)))


def to_lookup(ranges: DataFrame) -> DataFrame:
    """Project ranges to the lookup layout IP, Country, State, city."""
    return ranges.select(
        F.col("ip_start").alias("IP"), F.col("country").alias("Country"),
        F.col("state").alias("State"), F.col("city"),
    )


def country_geo_rows(ranges: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return to_lookup(country_ranges(ranges, country))


def restrict_to_cities(ranges: DataFrame, cities: DataFrame, country: str = DEFAULT_COUNTRY,
                       k: int = DEFAULT_TOP_K) -> DataFrame:
    """Ranges of one country whose city is a top-k name (by name alone).

    The name list has at most k rows, so broadcasting it is bounded by the
    parameter, not by the data.
    """
    names = top_cities(cities, k).select(F.col("City").alias("city")).distinct()
    return country_ranges(ranges, country).join(F.broadcast(names), "city", "left_semi").select(*GEO_COLUMNS)


def cap_per_city(ranges: DataFrame, n: int = DEFAULT_PER_CITY) -> DataFrame:
    """At most n rows per city name, lowest numeric ip_start first.

    A rank filter over a window is planned with a partial per-group limit
    before the shuffle, so a city with many ranges sends only n rows per task.
    """
    w = Window.partitionBy("city").orderBy(ipv4_number(F.col("ip_start")).asc_nulls_last(), F.col("ip_start"))
    named = ranges.where(F.col("city").isNotNull())
    return named.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def prepare_geo_lookup(ranges: DataFrame, cities: DataFrame, country: str = DEFAULT_COUNTRY,
                       k: int = DEFAULT_TOP_K, n: int = DEFAULT_PER_CITY) -> DataFrame:
    """The detector's IP lookup: country, then top-k city names, then n starts per name."""
    return to_lookup(cap_per_city(restrict_to_cities(ranges, cities, country, k), n))


def distinct_cities(geo: DataFrame) -> DataFrame:
    """Distinct city names of the lookup with address and state counts."""
    return geo.groupBy("city").agg(
        F.count(F.lit(1)).alias("ips"), F.count_distinct(F.col("State")).alias("states"))


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def refresh_geo_lookup(new: DataFrame, old: DataFrame) -> DataFrame:
    """Upsert new lookup rows into the old lookup and mark each IP's change."""
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in LOOKUP_COLUMNS])
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in LOOKUP_COLUMNS])
    j = n.join(o, F.col("n_IP") == F.col("o_IP"), "full_outer")
    in_new, in_old = F.col("n_IP").isNotNull(), F.col("o_IP").isNotNull()
    same = _same("n_Country", "o_Country") & _same("n_State", "o_State") & _same("n_city", "o_city")
    change = (
        F.when(in_new & ~in_old, F.lit("new"))
        .when(~in_new, F.lit("kept"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        *[F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in LOOKUP_COLUMNS],
        change.alias("change"),
    )


def trusted_endpoints(profiles: DataFrame, geo: DataFrame) -> DataFrame:
    """(user, IP, device) triples that are always accepted: home-city IP and a profile device.

    A city gives a row for each pair of its users and addresses, so the result
    is far larger than both tables.  Repeats are removed before the join, whose
    rows are final, and the users of a city are dealt over several tasks.
    """
    tasks = int(geo.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    devices = F.array_distinct(F.split(F.col("devices"), ","))
    devs = choose_profiles(profiles).select("user_id", "home", F.explode(devices).alias("device")).where(F.col("device") != "") \
        .withColumn("share", F.pmod(F.hash("user_id"), F.lit(CITY_SHARES)))
    ips = geo.select(F.col("IP").alias("ip"), F.col("city").alias("home")).distinct() \
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(CITY_SHARES - 1))))
    # A given number of partitions is kept, however small the tables are.
    city = ["home", "share"]
    return devs.repartition(tasks, *city).join(ips.repartition(tasks, *city), city).select("user_id", "ip", "device")


def read_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows as (user_id, home, devices array, written_s); every row kept."""
    return profiles.select(
        F.col("UserID").alias("user_id"),
        F.col("Location").alias("home"),
        F.split(F.col("DeviceType"), ",", -1).alias("devices"),
        F.col("Time").alias("written_s"),
    )


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """User ids with two or more profile rows, and the row lookups use."""
    chosen = F.min(F.struct(F.col("Location"), F.col("DeviceType")))
    return (
        profiles.groupBy(F.col("UserID").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("profile_rows"),
            F.count_distinct(F.struct("Location", "DeviceType", "Time")).alias("distinct_profiles"),
            chosen.alias("_c"),
        )
        .where(F.col("profile_rows") >= 2)
        .select("user_id", "profile_rows", "distinct_profiles",
                F.col("_c.Location").alias("chosen_home"), F.col("_c.DeviceType").alias("chosen_devices"))
    )


def archive_cities(archive: DataFrame, geo: DataFrame, *keep: str) -> DataFrame:
    """Distinct usable archive rows with the city of their IP: UserID, city, DeviceType, ts_s and columns to keep."""
    ts = integer_text(F.col("Timestamp"))
    rows = (
        archive.distinct()
        .where(F.col("UserID").isNotNull() & F.col("currentIP").isNotNull() & F.col("DeviceType").isNotNull())
        .withColumn("ts_s", ts)
        .where(F.col("ts_s").isNotNull())
    )
    loc = geo.select(F.col("IP").alias("currentIP"), "city")
    return rows.join(loc, "currentIP").select("UserID", "city", "DeviceType", "ts_s", *keep)


def build_profiles(archive: DataFrame, geo: DataFrame) -> DataFrame:
    """One derived profile per archived user.

    Counts are partial aggregates on (user, city) and (user, device); the
    winners are chosen with min over (-count, name) and a two-row rank that
    is limited per task before the shuffle, so a heavy user is never
    gathered in one place.
    """
    rows = archive_cities(archive, geo)
    # One aggregate feeds all three choices, so its exchange is shared.
    combos = rows.groupBy("UserID", "city", "DeviceType").agg(
        F.count(F.lit(1)).alias("_n"), F.max("ts_s").alias("_t"))
    city_counts = combos.groupBy("UserID", "city").agg(F.sum("_n").alias("_n"))
    home = city_counts.groupBy("UserID").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("city"))).alias("_h")) \
        .select("UserID", F.col("_h.city").alias("Location"))

    dev_counts = combos.groupBy("UserID", "DeviceType").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy("UserID").orderBy(F.col("_n").desc(), F.col("DeviceType"))
    top2 = dev_counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    devices = top2.groupBy("UserID").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "DeviceType"))),
                                 lambda s: s["DeviceType"]), ",").alias("DeviceType"))

    latest = combos.groupBy("UserID").agg(F.max("_t").alias("Time"))
    return home.join(devices, "UserID").join(latest, "UserID").select(*PROFILE_COLUMNS)


def chosen_profile_rows(profiles: DataFrame) -> DataFrame:
    """One stored profile row per UserID in the table layout (the row lookups use)."""
    p = choose_profiles(profiles)
    return p.select(F.col("user_id").alias("UserID"), F.col("home").alias("Location"),
                    F.col("devices").alias("DeviceType"), F.col("written_s").alias("Time"))


def refresh_profiles(derived: DataFrame, profiles: DataFrame) -> DataFrame:
    """Derived profiles replace stored ones; users not in the archive keep theirs."""
    d = derived.select(*[F.col(c).alias(f"d_{c}") for c in PROFILE_COLUMNS])
    s = chosen_profile_rows(profiles).select(*[F.col(c).alias(f"s_{c}") for c in PROFILE_COLUMNS])
    j = d.join(s, F.col("d_UserID") == F.col("s_UserID"), "full_outer")
    has_d = F.col("d_UserID").isNotNull()
    return j.select(
        *[F.when(has_d, F.col(f"d_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in PROFILE_COLUMNS],
        F.when(has_d, F.lit("derived")).otherwise(F.lit("kept")).alias("source"),
    )


def _device_set(col):
    return F.coalesce(F.array_sort(F.array_distinct(F.split(col, ",", -1))), F.array().cast("array<string>"))


def profile_drift(derived: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users whose stored home or device set differs from the derived profile."""
    s = chosen_profile_rows(profiles)
    j = s.alias("s").join(derived.alias("d"), "UserID")
    home_differs = ~F.col("s.Location").eqNullSafe(F.col("d.Location"))
    devices_differ = _device_set(F.col("s.DeviceType")) != _device_set(F.col("d.DeviceType"))
    return j.select(
        F.col("UserID").alias("user_id"),
        F.col("s.Location").alias("stored_home"), F.col("d.Location").alias("derived_home"),
        F.col("s.DeviceType").alias("stored_devices"), F.col("d.DeviceType").alias("derived_devices"),
        home_differs.alias("home_differs"), devices_differ.alias("devices_differ"),
    ).where(F.col("home_differs") | F.col("devices_differ"))


def replay_messages(archive: DataFrame) -> DataFrame:
    """Archive rows as wire JSON (compact, keys in wire order, null keys left out)."""
    texts = ["RequestID", "UserID", "Timestamp", "currentIP", "DeviceType", "isLast"]
    return archive.select(F.to_json(F.struct(*[F.col(c) for c in texts])).alias("message"))
