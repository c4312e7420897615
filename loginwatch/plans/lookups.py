"""Lookup preparation jobs: the IP table from raw ranges and the profile table from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.operators import locate, prepare
from loginwatch.operators.decode import decode_logins
from loginwatch.sources.files import read_cities_csv, read_geo_ranges_csv, write_lookup_csv, write_records
from loginwatch.sources.tables import (
    CITY_POPULATION, GEO_RANGES, IP_LOCATIONS, LOGIN_ARCHIVE, LOGIN_MESSAGES, USER_PROFILES, read_table,
)
from loginwatch.sources.versions import publish_tables


def top_cities(spark: SparkSession, data_dir: str, *, k: int = prepare.DEFAULT_TOP_K) -> DataFrame:
    return prepare.top_cities(read_table(spark, data_dir, CITY_POPULATION), k)


def country_geo_rows(spark: SparkSession, data_dir: str, *, country: str = prepare.DEFAULT_COUNTRY) -> DataFrame:
    return prepare.country_geo_rows(read_table(spark, data_dir, GEO_RANGES), country)


def restrict_to_cities(spark: SparkSession, data_dir: str, *, country: str = prepare.DEFAULT_COUNTRY,
                       k: int = prepare.DEFAULT_TOP_K) -> DataFrame:
    return prepare.restrict_to_cities(
        read_table(spark, data_dir, GEO_RANGES), read_table(spark, data_dir, CITY_POPULATION), country, k)


def cap_per_city(spark: SparkSession, data_dir: str, *, country: str = prepare.DEFAULT_COUNTRY,
                 n: int = prepare.DEFAULT_PER_CITY) -> DataFrame:
    ranges = prepare.country_ranges(read_table(spark, data_dir, GEO_RANGES), country)
    return prepare.to_lookup(prepare.cap_per_city(ranges, n))


def prepare_geo_lookup(spark: SparkSession, data_dir: str, *, country: str = prepare.DEFAULT_COUNTRY,
                       k: int = prepare.DEFAULT_TOP_K, n: int = prepare.DEFAULT_PER_CITY) -> DataFrame:
    return prepare.prepare_geo_lookup(
        read_table(spark, data_dir, GEO_RANGES), read_table(spark, data_dir, CITY_POPULATION), country, k, n)


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.distinct_cities(read_table(spark, data_dir, IP_LOCATIONS))


def refresh_geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.refresh_geo_lookup(prepare_geo_lookup(spark, data_dir), read_table(spark, data_dir, IP_LOCATIONS))


def trusted_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.trusted_endpoints(read_table(spark, data_dir, USER_PROFILES), read_table(spark, data_dir, IP_LOCATIONS))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.read_profiles(read_table(spark, data_dir, USER_PROFILES))


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.duplicate_profiles(read_table(spark, data_dir, USER_PROFILES))


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.build_profiles(read_table(spark, data_dir, LOGIN_ARCHIVE), read_table(spark, data_dir, IP_LOCATIONS))


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.refresh_profiles(build_profiles(spark, data_dir), read_table(spark, data_dir, USER_PROFILES))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.profile_drift(build_profiles(spark, data_dir), read_table(spark, data_dir, USER_PROFILES))


def replay_login_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.replay_messages(read_table(spark, data_dir, LOGIN_ARCHIVE))


def geo_lookup_from_csv(spark: SparkSession, range_files: list[str], cities_file: str, *,
                        country: str = prepare.DEFAULT_COUNTRY, k: int = prepare.DEFAULT_TOP_K,
                        n: int = prepare.DEFAULT_PER_CITY) -> DataFrame:
    """The IP lookup from raw CSV files: headerless range extracts, which may share rows, and cities with a header."""
    ranges = prepare.union_geo_ranges(*[read_geo_ranges_csv(spark, path) for path in range_files])
    return prepare.prepare_geo_lookup(ranges, read_cities_csv(spark, cities_file), country, k, n)


def extend_ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows for the addresses that logins used but the lookup lacks, from the ranges that contain them."""
    logins = decode_logins(read_table(spark, data_dir, LOGIN_MESSAGES)).where(~F.col("malformed"))
    return locate.extend_lookup(logins, read_table(spark, data_dir, IP_LOCATIONS), read_table(spark, data_dir, GEO_RANGES))


# Reference SQL (DuckDB) for the preparation jobs with default parameters,
# over the tables registered as views under their names.  Tests compare the
# jobs with it.

TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Population DESC NULLS LAST, City, State) AS INTEGER) AS rank,
       City, State, Population
FROM (SELECT DISTINCT City, State, Population, Latitude, Longitude FROM city_population)
QUALIFY rank <= 100
"""

COUNTRY_GEO_ROWS_SQL = """
SELECT DISTINCT ip_start AS IP, country AS Country, state AS State, city
FROM geo_ranges WHERE country = 'US'
"""

RESTRICT_TO_CITIES_SQL = f"""
SELECT DISTINCT g.*
FROM geo_ranges g
WHERE g.country = 'US' AND g.city IN (SELECT City FROM ({TOP_CITIES_SQL}))
"""

_CAPPED_RANGES_SQL = """
SELECT ip_start AS IP, country AS Country, state AS State, city
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY city
    ORDER BY CAST(split_part(ip_start, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip_start, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(ip_start, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip_start, '.', 4) AS BIGINT)) AS rn
  FROM ({ranges})
)
WHERE rn <= 10
"""

CAP_PER_CITY_SQL = _CAPPED_RANGES_SQL.format(
    ranges="SELECT DISTINCT ip_start, country, state, city FROM geo_ranges WHERE country = 'US' AND city IS NOT NULL")

PREPARE_GEO_LOOKUP_SQL = _CAPPED_RANGES_SQL.format(
    ranges=f"SELECT DISTINCT ip_start, country, state, city FROM ({RESTRICT_TO_CITIES_SQL})")

DISTINCT_CITIES_SQL = """
SELECT city, count(*) AS ips, count(DISTINCT State) AS states FROM ip_locations GROUP BY city
"""

_CHOSEN_PROFILES_SQL = """
SELECT UserID, Location, DeviceType FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID ORDER BY Location NULLS FIRST, DeviceType NULLS FIRST) AS rn
  FROM user_profiles)
WHERE rn = 1
"""

DUPLICATE_PROFILES_SQL = f"""
WITH counted AS (
  SELECT UserID, count(*) AS profile_rows FROM user_profiles GROUP BY UserID HAVING count(*) >= 2),
distinct_rows AS (
  SELECT UserID, count(*) AS distinct_profiles
  FROM (SELECT DISTINCT UserID, Location, DeviceType, Time FROM user_profiles) GROUP BY UserID)
SELECT c.UserID AS user_id, c.profile_rows, d.distinct_profiles, p.Location AS chosen_home, p.DeviceType AS chosen_devices
FROM counted c JOIN distinct_rows d USING (UserID) JOIN ({_CHOSEN_PROFILES_SQL}) p USING (UserID)
"""

READ_PROFILES_SQL = """
SELECT UserID AS user_id, Location AS home, string_split(DeviceType, ',') AS devices, Time AS written_s
FROM user_profiles
"""

TRUSTED_ENDPOINTS_SQL = f"""
WITH devices AS (
  SELECT UserID, Location, unnest(string_split(DeviceType, ',')) AS device
  FROM ({_CHOSEN_PROFILES_SQL}) WHERE Location IS NOT NULL AND DeviceType IS NOT NULL)
SELECT DISTINCT d.UserID AS user_id, l.IP AS ip, d.device
FROM devices d JOIN ip_locations l ON l.city = d.Location
WHERE d.device <> ''
"""


def export_geo_lookup(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Prepare the IP lookup and overwrite its CSV (header, no index column)."""
    write_lookup_csv(prepare_geo_lookup(spark, data_dir), out_path)


def export_geo_lookup_from_csv(spark: SparkSession, range_files: list[str], cities_file: str, out_path: str) -> None:
    """Prepare the IP lookup from raw CSV files and overwrite its CSV."""
    write_lookup_csv(geo_lookup_from_csv(spark, range_files, cities_file), out_path)


def export_profiles(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Refresh the profiles from the archive and overwrite the profile CSV."""
    write_lookup_csv(refresh_profiles(spark, data_dir).drop("source"), out_path)


def save_refreshed_geo_lookup(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Publish the refreshed IP lookup under ``out_dir``, which may be ``data_dir``."""
    publish_tables(spark, out_dir, {IP_LOCATIONS: refresh_geo_lookup(spark, data_dir).drop("change")})


def save_extended_ip_lookup(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Publish the IP lookup with the located addresses added under ``out_dir``, which may be ``data_dir``."""
    publish_tables(spark, out_dir, {IP_LOCATIONS: read_table(spark, data_dir, IP_LOCATIONS).unionByName(extend_ip_lookup(spark, data_dir))})


def publish_login_archive(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every archived login as a wire record, one JSON text per line."""
    write_records(replay_login_archive(spark, data_dir), out_path)
