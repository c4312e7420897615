"""Reporting jobs: verdict records, notifications and run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginwatch.operators import reports
from loginwatch.sources.files import write_records
from loginwatch.plans.detection import judged_logins
from loginwatch.sources.materialize import materialize


def encode_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.encode_verdicts(judged_logins(spark, data_dir))


def read_verdict_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict records decoded back to typed rows (a lossless round trip)."""
    return reports.decode_verdict_records(encode_verdicts(spark, data_dir))


def render_notifications(spark: SparkSession, data_dir: str, *, time_zone: str = "UTC") -> DataFrame:
    return reports.render_notifications(judged_logins(spark, data_dir), time_zone)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.run_metrics(judged_logins(spark, data_dir))


def end_of_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    # The verdicts are read twice (run start, markers): judge once, and keep only what the reports need.
    verdicts = judged_logins(spark, data_dir).select(*reports.ARRIVAL_ORDER, "ts_s", "is_last")
    return reports.end_of_run_reports(materialize(verdicts))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latency_percentiles(judged_logins(spark, data_dir))


def export_verdict_records(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every verdict record, unkeyed, one JSON text per line."""
    write_records(encode_verdicts(spark, data_dir), out_path)
