"""Verdict records, notifications and run metrics.

Verdict records are the JSON the alerts topic carries.  Notifications are the
text sent to a user for every alert.  Run metrics (count, start, mean latency,
duration, throughput) are computed over every verdict, accepted ones included,
in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginwatch import ALERT_BOTH, ALERT_NEW_DEVICE, ALERT_NONE, ALERT_SIGN_IN
from loginwatch.functions.text import calendar_seconds, epoch_seconds_ceil, utc_date
from loginwatch.sources.materialize import materialize

# Arrival order of stored messages.
ARRIVAL_ORDER = ["appended_at", "topic_partition", "topic_offset"]

_VERDICT_RECORD = T.StructType([
    T.StructField("RequestID", T.StringType()),
    T.StructField("UserID", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("currentIP", T.StringType()),
    T.StructField("DeviceType", T.StringType()),
    T.StructField("isLast", T.StringType()),
    T.StructField("Alert", T.StringType()),
    T.StructField("currentLocation", T.ArrayType(T.StringType())),
])

# Notification layout: greeting (with a trailing space), body lines, closing.
NOTIFICATION_LINES = [
    "Hi %s, ",
    "We detected a sign-in to your account.",
    "When: %s",
    "Device: %s",
    "Location: %s",
    "IP: %s",
    "Alert Type: %s",
    "If this was you, you can disregard this message. Otherwise, please let us know.",
]
# English weekday, month name, unpadded day, year and 24-hour time.
NOTIFICATION_TIME_FORMAT = "EEEE, MMMM d, yyyy HH:mm:ss"


def verdict_record(df: DataFrame) -> Column:
    """The verdict as compact JSON, keys in wire order; null request id and location are left out."""
    wire = F.struct(
        F.col("request_id").alias("RequestID"),
        F.col("user_id").alias("UserID"),
        F.col("ts_s").cast("string").alias("Timestamp"),
        F.col("ip").alias("currentIP"),
        F.col("device").alias("DeviceType"),
        F.when(F.col("is_last"), F.lit("True")).otherwise(F.lit("False")).alias("isLast"),
        F.col("alert").alias("Alert"),
        F.col("current_location").alias("currentLocation"),
    )
    return F.to_json(wire)


def encode_verdicts(verdicts: DataFrame) -> DataFrame:
    """(topic_partition, topic_offset, message) for every verdict."""
    return verdicts.select("topic_partition", "topic_offset", verdict_record(verdicts).alias("message"))


def decode_verdict_records(records: DataFrame, value_col: str = "message") -> DataFrame:
    """Typed verdict rows from verdict JSON records; extra columns are kept."""
    parsed = F.from_json(F.col(value_col), _VERDICT_RECORD)
    keep = [c for c in records.columns if c != value_col]
    return records.withColumn("_r", parsed).select(
        *keep,
        F.col("_r.RequestID").alias("request_id"),
        F.col("_r.UserID").alias("user_id"),
        F.col("_r.Timestamp").try_cast("bigint").alias("ts_s"),
        F.col("_r.currentIP").alias("ip"),
        F.col("_r.DeviceType").alias("device"),
        F.coalesce(F.col("_r.isLast") == "True", F.lit(False)).alias("is_last"),
        F.col("_r.Alert").alias("alert"),
        F.col("_r.currentLocation").alias("current_location"),
    )


def local_time_text(ts_s: Column, time_zone: str = "UTC") -> Column:
    """Epoch seconds as wall-clock text in ``time_zone``, independent of the session time zone.

    A time outside the calendar is written as its number of seconds.
    """
    utc_wall = F.timestamp_add("SECOND", calendar_seconds(ts_s), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall)
    return F.coalesce(F.date_format(local_wall, NOTIFICATION_TIME_FORMAT), ts_s.cast("string"))


def notification_text(time_zone: str = "UTC") -> Column:
    """Eight-line notification for a verdict row with an alert."""
    template = "\n".join(NOTIFICATION_LINES)
    return F.format_string(
        template,
        F.col("user_id"),
        local_time_text(F.col("ts_s"), time_zone),
        F.col("device"),
        F.array_join(F.col("current_location"), " "),
        F.col("ip"),
        F.col("alert"),
    )


def only_alerts(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("alert") != ALERT_NONE)


def render_notifications(verdicts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """One notification per alert."""
    return only_alerts(verdicts).select(
        "topic_partition", "topic_offset", "user_id", notification_text(time_zone).alias("notification"),
    )


def with_received(verdicts: DataFrame) -> DataFrame:
    """Add received_s: the arrival instant in epoch seconds, rounded up."""
    return verdicts.withColumn("received_s", epoch_seconds_ceil(F.col("appended_at")))


def _ratios(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("seconds_per_event", F.col("duration_s").cast("double") / F.col("event_count"))
        .withColumn("events_per_second", F.try_divide(F.col("event_count").cast("double"), F.col("duration_s")))
        .withColumn(
            "events_per_second",
            F.when(F.col("duration_s") != 0, F.col("events_per_second")),
        )
    )


def run_metrics(verdicts: DataFrame) -> DataFrame:
    """One row of run figures over all verdicts; every part is a partial aggregate."""
    v = with_received(verdicts)
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    agg = v.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min_by("ts_s", arrival).alias("run_start_s"),
        F.sum(F.col("received_s") - calendar_seconds(F.col("ts_s"))).alias("_lat"),
        F.max("received_s").alias("_last"),
    )
    out = agg.select(
        "event_count",
        "run_start_s",
        F.expr("_lat div event_count").alias("mean_latency_s"),
        F.try_subtract("_last", "run_start_s").alias("duration_s"),
    )
    return _ratios(out)


def run_totals(verdicts: DataFrame) -> DataFrame:
    """One row: verdict count, latency sum and the ts_s of the first verdict in arrival order."""
    v = with_received(verdicts)
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return v.agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("received_s") - calendar_seconds(F.col("ts_s"))).alias("latency"),
        F.min_by("ts_s", arrival).alias("run_start_s"),
    )


def marker_totals(verdicts: DataFrame) -> DataFrame:
    """Per end-of-run marker: verdicts up to and including it (``_n``), their latency sum (``_s``).

    The arrival order is cut into stretches of even size, one a partition, so
    no task sees all verdicts, also when all arrive in one minute.  A running
    total inside the marker's own stretch is added to those of whole stretches before it.
    """
    v = with_received(verdicts)
    latency = F.col("received_s") - calendar_seconds(F.col("ts_s"))
    v = materialize(v.select(*ARRIVAL_ORDER, "is_last", "received_s", latency.alias("_lat"))
                    .repartitionByRange(*ARRIVAL_ORDER).withColumn("_bucket", F.spark_partition_id()))

    per_bucket = v.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_nb"), F.sum("_lat").alias("_sb"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    prior = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_sb").over(before), F.lit(0)).alias("_s_before"),
    )

    markers_buckets = v.where(F.col("is_last")).select("_bucket").distinct()
    in_marked = v.join(markers_buckets, "_bucket", "left_semi")
    upto = Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = in_marked.select(
        "_bucket", "topic_partition", "topic_offset", "is_last", "received_s",
        F.count(F.lit(1)).over(upto).alias("_n_in"),
        F.sum("_lat").over(upto).alias("_s_in"),
    ).where(F.col("is_last"))
    return running.join(prior, "_bucket").select(
        "topic_partition", "topic_offset", "received_s",
        (F.col("_n_before") + F.col("_n_in")).alias("_n"),
        (F.col("_s_before") + F.col("_s_in")).alias("_s"),
    )


def finish_reports(totals: DataFrame) -> DataFrame:
    """Report columns from event_count, run_start_s, _lat_total and duration_s."""
    out = totals.select(
        "topic_partition", "topic_offset", "event_count", "run_start_s",
        F.expr("_lat_total div event_count").alias("mean_latency_s"), "duration_s",
    )
    return _ratios(out)


def end_of_run_reports(verdicts: DataFrame) -> DataFrame:
    """Cumulative run figures at every end-of-run marker, in arrival order (see :func:`marker_totals`)."""
    run_start = run_totals(verdicts).select("run_start_s").scalar()
    at_markers = marker_totals(verdicts).select(
        "topic_partition",
        "topic_offset",
        F.col("_n").alias("event_count"),
        run_start.alias("run_start_s"),
        F.col("_s").alias("_lat_total"),
        F.try_subtract("received_s", run_start).alias("duration_s"),
    )
    return finish_reports(at_markers)


def latency_percentiles(verdicts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50, p90 and p99 of arrival minus event time.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    v = with_received(verdicts).select(
        utc_date(F.col("appended_at")).alias("day"), (F.col("received_s") - calendar_seconds(F.col("ts_s"))).alias("_lat"))
    q = F.percentile_approx(F.col("_lat"), [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("day").agg(F.count(F.lit(1)).alias("verdicts"), q.alias("_q")).select(
        "day", "verdicts",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def verdict_window_counts(verdicts: DataFrame) -> list[Column]:
    """Aggregates shared by the per-minute monitor."""
    alert = F.col("alert")
    return [
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(alert != ALERT_NONE).alias("alerts"),
        F.count_if(alert.isin(ALERT_NEW_DEVICE, ALERT_BOTH)).alias("new_device"),
        F.count_if(alert.isin(ALERT_SIGN_IN, ALERT_BOTH)).alias("sign_in"),
    ]


def verdicts_per_minute(verdicts: DataFrame) -> DataFrame:
    """Verdicts and alerts per one-minute window of arrival time."""
    w = F.window(F.col("appended_at"), "1 minute")
    return (
        verdicts.groupBy(w.alias("_w"))
        .agg(*verdict_window_counts(verdicts))
        .select(F.col("_w.start").alias("window_start"), "verdicts", "alerts", "new_device", "sign_in")
    )
