"""Kafka topics: the login stream in, verdict records out.

These need Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``); everything else in the package works from stored
tables and file streams without it.  Records are unkeyed UTF-8 JSON values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOGIN_TOPIC = "server_logs"
ALERT_TOPIC = "alerts"


def read_topic_stream(spark: SparkSession, servers: str, topic: str, *, starting: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream in the stored-message layout (partition, offset, append time, value).

    ``starting`` is ``"latest"`` (only records that arrive after start, as a
    live detector subscribes) or ``"earliest"`` (replay everything retained).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value"),
    )


def publish(df: DataFrame, servers: str, topic: str, column: str = "message") -> None:
    """Publish one unkeyed record per row of a stored DataFrame (replay, backfill)."""
    (
        df.select(F.encode(F.col(column), "UTF-8").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, column: str = "message"):
    """Start a streaming query that publishes one unkeyed record per row."""
    return (
        df.select(F.encode(F.col(column), "UTF-8").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
