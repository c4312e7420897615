"""Stream consumers of the verdict sink: session table, alert reports, per-minute monitor.

Each reads the detector's verdict records as a stream from the earliest
position and keeps its progress in its own checkpoint.  Every micro-batch
writes folders that carry its number, once, so a restart neither repeats nor
skips output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginwatch.operators import reports
from loginwatch.streaming.detector import SESSION_SCHEMA, accepted_changes
from loginwatch.streaming.state import CarriedTable, ChangeLog, write_batch

# What a consumer reads of the verdict sink: where and when a record came, and its text.
RECORD_SCHEMA = "topic_partition int, topic_offset bigint, appended_at timestamp, message string"


def read_verdict_stream(spark: SparkSession, verdicts_path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of the verdict sink as a stream, from its first file."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_verdicts(reader.parquet(verdicts_path))


def typed_verdicts(records: DataFrame) -> DataFrame:
    """Typed verdicts from any stream of records: a topic's ``value`` bytes or the sink's ``message``."""
    if "value" in records.columns:
        records = records.withColumn("value", F.col("value").cast("string")).withColumnRenamed("value", "message")
    return reports.decode_verdict_records(records)


def _start(df: DataFrame, checkpoint: str, available_now: bool, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Session table ------------------------------------------------------------

def start_session_table(stream: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = False,
                        compact_every: int = 20) -> StreamingQuery:
    """Upsert each micro-batch's changed users into the session table (see :class:`ChangeLog`)."""
    table = ChangeLog(stream.sparkSession, table_path, SESSION_SCHEMA, compact_every=compact_every)
    return _start(stream, checkpoint, available_now, lambda batch, batch_id: table.write(accepted_changes(batch), batch_id))


def read_session_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current session table: user_id, last_accepted_s, last_arrival."""
    return ChangeLog(spark, table_path, SESSION_SCHEMA).read()


# Alert notifications and run reports --------------------------------------

def start_alert_reports(stream: DataFrame, notifications_path: str, reports_path: str, state_path: str,
                        checkpoint: str, *, time_zone: str = "UTC", available_now: bool = False) -> StreamingQuery:
    """Write a notification per alert and, at every end-of-run marker, the cumulative run report.

    Run totals (count, latency sum, run start) pass from one micro-batch to the
    next as a single row; within a micro-batch the figures at each marker come from
    :func:`reports.marker_totals`.
    """
    spark = stream.sparkSession
    carried = CarriedTable(spark, state_path, "events bigint, latency bigint, run_start_s bigint")

    def report(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            notes = reports.only_alerts(batch).select(
                "topic_partition", "topic_offset", "user_id", "alert", reports.notification_text(time_zone).alias("notification"))
            write_batch(notes, notifications_path, batch_id)

            before = carried.before(batch_id).first() or Row(events=0, latency=0, run_start_s=None)
            totals = reports.run_totals(batch).first()
            run_start = totals.run_start_s if before.run_start_s is None else before.run_start_s
            start = F.lit(run_start).cast("bigint")
            at_markers = reports.marker_totals(batch).select(
                "topic_partition", "topic_offset", (F.col("_n") + before.events).alias("event_count"), start.alias("run_start_s"),
                (F.col("_s") + before.latency).alias("_lat_total"), F.try_subtract("received_s", start).alias("duration_s"))
            write_batch(reports.finish_reports(at_markers), reports_path, batch_id)

            now = (before.events + totals.events, before.latency + (totals.latency or 0), run_start)
            carried.write(spark.createDataFrame([now], "events bigint, latency bigint, run_start_s bigint"), batch_id)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, available_now, report)


# Per-minute monitor -------------------------------------------------------

def start_minute_windows(stream: DataFrame, path: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Count each batch's verdicts by arrival minute; a late verdict adds to its minute in a later batch."""
    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(reports.verdicts_per_minute(batch), path, batch_id)

    return _start(stream, checkpoint, available_now, count)


def read_minute_windows(spark: SparkSession, path: str) -> DataFrame:
    """Verdict counts per arrival minute over all batches so far."""
    counts = ["verdicts", "alerts", "new_device", "sign_in"]
    return spark.read.parquet(path).groupBy("window_start").agg(*[F.sum(c).alias(c) for c in counts])
