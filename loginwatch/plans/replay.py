"""Replay of the login archive through the whole chain, each stage reading only the records of the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.operators import enrich, reports
from loginwatch.operators.decode import ARCHIVE_TEXTS, decode_archive
from loginwatch.operators.prepare import replay_messages
from loginwatch.operators.verdicts import judge_archive
from loginwatch.sources.files import read_records, write_records, write_table
from loginwatch.sources.materialize import new_folder
from loginwatch.sources.tables import IP_LOCATIONS, LOGIN_ARCHIVE, USER_PROFILES, read_table


def read_login_records(spark: SparkSession, path: str) -> DataFrame:
    """Archive rows from wire records; a key that a record lacks is null."""
    parsed = F.from_json("message", ", ".join(f"{name} string" for name in ARCHIVE_TEXTS))
    return read_records(spark, path).select(F.inline(F.array(parsed)))


def replay_archive(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Publish, judge and notify; leaves ``logins``, ``verdicts``, ``quarantine``, ``notifications`` and ``run_reports``.

    Logins and verdicts are text folders with one JSON record a line.  All
    verdicts of a replay arrive when their file is written, in file order.
    """
    profiles, geo = read_table(spark, data_dir, USER_PROFILES), read_table(spark, data_dir, IP_LOCATIONS)
    write_records(replay_messages(read_table(spark, data_dir, LOGIN_ARCHIVE)), f"{out_path}/logins")

    logins = decode_archive(read_login_records(spark, f"{out_path}/logins"))
    write_table(enrich.archive_rejects(logins, profiles, geo), f"{out_path}/quarantine")
    judged = judge_archive(logins, profiles, geo).select(
        F.col("RequestID").alias("request_id"), F.col("UserID").alias("user_id"), "ts_s", F.col("currentIP").alias("ip"),
        F.col("DeviceType").alias("device"), F.coalesce(F.col("isLast") == "True", F.lit(False)).alias("is_last"), "alert", "current_location")
    write_records(judged.select(reports.verdict_record(judged).alias("message")), f"{out_path}/verdicts")

    records = spark.read.text(f"{out_path}/verdicts").select(
        F.col("value").alias("message"), F.col("_metadata.file_modification_time").alias("appended_at"),
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"))
    verdicts = reports.decode_verdict_records(records)
    write_table(reports.only_alerts(verdicts).select(
        "request_id", "user_id", "ts_s", "ip", "device", "is_last", "alert", reports.notification_text().alias("notification")),
        f"{out_path}/notifications")
    write_table(reports.end_of_run_reports(verdicts), f"{out_path}/run_reports")


def replay_and_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notifications of a replay of the whole login archive."""
    folder = new_folder(spark, "replay")
    replay_archive(spark, data_dir, folder)
    return spark.read.parquet(f"{folder}/notifications")
