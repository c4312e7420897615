"""Warnings to the holders of accounts whose alerts pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.functions.rules import KIND_EITHER
from loginwatch.operators.decode import MESSAGE_KEY
from loginwatch.operators.sessions import judge_sessions
from loginwatch.operators.verdicts import MESSAGE_ORDER
from loginwatch.sources.materialize import Workspace, materialize


def issue_warnings(alerts: DataFrame, min_alerts: int = 3, window_s: int = 86_400) -> DataFrame:
    """One row for each alert that brings a warning.

    ``alerts`` holds the message key, request_id, user_id, ts_s and
    current_location.  An alert brings a warning if it is at least the
    ``min_alerts``-th of its user within ``window_s`` seconds and no warning was
    given within that time.

    Time is cut into stretches of ``window_s`` seconds, and each alert also
    counts in the next one, so an account's alerts are spread over tasks.  That
    a warning silences the next ones is the rule of a session that only its
    first login opens, so the session engine picks the warnings.
    """
    second = F.pmod("ts_s", F.lit(window_s))
    stretch = F.expr(f"ts_s div {window_s} - if(ts_s % {window_s} < 0, 1, 0)")
    here = F.struct(stretch.alias("stretch"), (second + window_s).alias("second"), F.lit(True).alias("own"))
    carried = F.struct(F.try_add(stretch, F.lit(1)).alias("stretch"), second.alias("second"), F.lit(False).alias("own"))
    order = Window.partitionBy("user_id", "stretch").orderBy("second", *MESSAGE_ORDER)
    gone = F.count("*").over(Window.partitionBy("user_id", "stretch").orderBy("second").rangeBetween(Window.unboundedPreceding, -window_s))
    with Workspace(alerts.sparkSession, "warnings") as work:
        spread = alerts.select(*MESSAGE_ORDER, "user_id", "ts_s", F.to_json("current_location", {"ignoreNullFields": "false"}).alias("place"),
                               F.inline(F.array(here, carried)))
        counted = work.write(spread.withColumn("number", F.row_number().over(order)).withColumn("alerts", F.col("number") - gone))
        due = counted.where("own").where(F.col("alerts") >= min_alerts).withColumn("kind", F.lit(KIND_EITHER)).drop("place", "own", "second")
        given = work.write(judge_sessions(due, user="user_id", ts="ts_s", kind="kind", order=MESSAGE_ORDER, ttl_s=window_s).where("accepted"))
        # The recent alerts of a warning are the last ones up to it, and no two warnings share one.
        recent = given.select(*MESSAGE_KEY, "user_id", "stretch", "ts_s", "alerts", F.col("number").alias("upto")).join(
            counted.select("user_id", "stretch", "number", "place"), ["user_id", "stretch"]).where("number <= upto and number > upto - alerts")
        return materialize(recent.groupBy(*MESSAGE_KEY, "user_id", "ts_s", "alerts").agg(F.count_distinct("place").alias("places")))
