"""Stored tables, one Parquet dataset each under a data folder.

Columns are selected explicitly so that Catalyst prunes the scan to what a
job uses; filters written downstream are pushed into the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession

from loginwatch.sources.versions import current_folders

LOGIN_MESSAGES = "login_messages"
LOGIN_ARCHIVE = "login_archive"
USER_PROFILES = "user_profiles"
IP_LOCATIONS = "ip_locations"
GEO_RANGES = "geo_ranges"
CITY_POPULATION = "city_population"
SESSION_SNAPSHOT = "session_snapshot"

# Column layout of each table, in stored order.
COLUMNS = {
    LOGIN_MESSAGES: ["topic_partition", "topic_offset", "appended_at", "value"],
    LOGIN_ARCHIVE: ["RequestID", "UserID", "Timestamp", "currentIP", "DeviceType", "isLast"],
    USER_PROFILES: ["UserID", "Location", "DeviceType", "Time"],
    IP_LOCATIONS: ["IP", "Country", "State", "city"],
    GEO_RANGES: [
        "ip_start", "ip_end", "country", "state", "subdivision_2", "city",
        "postal_code", "latitude", "longitude", "time_zone",
    ],
    CITY_POPULATION: ["City", "State", "Population", "Latitude", "Longitude"],
    SESSION_SNAPSHOT: ["UserID", "LastLoginTime"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Named tables with their known columns, all from one version where tables were replaced."""
    replaced = current_folders(spark, data_dir)
    return [spark.read.parquet(replaced.get(name) or table_path(data_dir, name)).select(*COLUMNS[name]) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table with its known columns."""
    return read_tables(spark, data_dir, name)[0]
