"""The streaming detector and its consumers against replays and batch results."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import judge_in_order
from loginwatch.operators.decode import decode_logins
from loginwatch.operators.enrich import signin_facts
from loginwatch.operators.reports import end_of_run_reports, render_notifications, verdicts_per_minute
from loginwatch.sources.tables import IP_LOCATIONS, LOGIN_MESSAGES, USER_PROFILES, read_table
from loginwatch.streaming import consumers


def _arrival_expected(spark, data_dir):
    decoded = decode_logins(read_table(spark, data_dir, LOGIN_MESSAGES))
    facts = signin_facts(decoded, read_table(spark, data_dir, USER_PROFILES), read_table(spark, data_dir, IP_LOCATIONS))
    facts = facts.where(F.col("user_found") & F.col("ip_found")).join(
        decoded.select("topic_partition", "topic_offset", "appended_at"), ["topic_partition", "topic_offset"])
    rows = [r.asDict() for r in facts.collect()]
    rows.sort(key=lambda r: (r["appended_at"], r["topic_partition"], r["topic_offset"]))
    verdicts, last = judge_in_order(rows)
    return {(r["topic_partition"], r["topic_offset"]): v for r, v in zip(rows, verdicts)}, last


def test_verdicts_that_depend_on_the_order(spark, odd_dir):
    from loginwatch.plans.detection import classify_logins, order_sensitive_verdicts

    by_arrival, _ = _arrival_expected(spark, odd_dir)
    by_time = {(r.topic_partition, r.topic_offset): r.alert for r in classify_logins(spark, odd_dir).collect()}
    want = {k: (by_time[k], alert) for k, (_, alert) in by_arrival.items() if by_time[k] != alert}
    got = {(r.topic_partition, r.topic_offset): (r.batch_alert, r.stream_alert) for r in order_sensitive_verdicts(spark, odd_dir).collect()}
    assert got == want and want
