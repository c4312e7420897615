"""CSV and text files: the lookup files the detector reads and writes, and record folders.

Schemas are given explicitly, so no pass over the data is spent on inference
and numbers keep their exact types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.sources.csv_records import read_csv_records
from loginwatch.sources.versions import current_folders, publish

PROFILE_CSV_SCHEMA = "UserID string, Location string, DeviceType string, Time bigint"
GEO_CSV_SCHEMA = "IP string, Country string, State string, city string"
# The raw range file has no header; its ten columns, in order.
GEO_RANGES_CSV_SCHEMA = (
    "ip_start string, ip_end string, country string, state string, subdivision_2 string, city string, "
    "postal_code string, latitude double, longitude double, time_zone string"
)


# Texts keep their white space.  An empty text is written quoted and a null bare; when reading, the
# null mark is a text that cannot stand in a lookup, so a bare field is null and a quoted one is not.
_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A quoted text may hold line breaks.
_READ_CSV = _CSV | {"nullValue": "\x00", "multiLine": True}


def lookup_csv_folder(spark: SparkSession, path: str) -> str:
    """The folder with the current CSV files of a lookup: a version under ``path``, or ``path`` itself."""
    return current_folders(spark, path).get("lookup", path)


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile CSV with a header; the quoted device list stays one comma-joined text."""
    return spark.read.csv(lookup_csv_folder(spark, path), schema=PROFILE_CSV_SCHEMA, header=True, **_READ_CSV)


def read_geo_csv(spark: SparkSession, path: str) -> DataFrame:
    """IP-location CSV with a header."""
    return spark.read.csv(lookup_csv_folder(spark, path), schema=GEO_CSV_SCHEMA, header=True, **_READ_CSV)


def read_geo_ranges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ten-column range file, read by many tasks; the first line is data, not a header."""
    return read_csv_records(spark, path, GEO_RANGES_CSV_SCHEMA, header=False, options=_READ_CSV)


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """City populations with a header, read by many tasks; only the named columns are kept, typed."""
    names = spark.read.csv(path, header=True, **_READ_CSV).columns
    raw = read_csv_records(spark, path, ", ".join(f"`{n}` string" for n in names), header=True, options=_READ_CSV)
    return raw.select(
        F.col("City").cast("string"), F.col("State").cast("string"),
        F.col("Population").try_cast("bigint").alias("Population"),
        F.col("Latitude").try_cast("double").alias("Latitude"),
        F.col("Longitude").try_cast("double").alias("Longitude"),
    )


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Replace a lookup as CSV with a header and no index column.

    One file per partition; readers take the folder as one table.  The new
    files become current when all are written (:func:`lookup_csv_folder`).
    """
    publish(df.sparkSession, path, {"lookup": lambda folder: df.write.csv(folder, header=True, **_CSV)})


def write_records(df: DataFrame, path: str, column: str = "message") -> None:
    """Write one text record per row (verdict or login JSON), replacing the folder."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def read_records(spark: SparkSession, path: str, column: str = "message") -> DataFrame:
    """Text records written by :func:`write_records`, one row per line."""
    return spark.read.text(path).select(F.col("value").alias(column))


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table (quarantine, reports) as Parquet, replacing the folder."""
    df.write.mode("overwrite").parquet(path)
