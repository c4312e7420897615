"""CSV files with line breaks inside quotes, read by many tasks.

Spark's own reader gives such a file to one task, because a task that starts in
the middle cannot tell whether it stands inside quotes.  Here the file is read
as lines; the number of quotes in each block, added up over the blocks before
it, tells that.  Lines are then put together to records, which Spark parses.

Quotes must stand around fields and be doubled inside them (RFC 4180).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginwatch.sources.materialize import materialize


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line, value, odd): lines in order, and whether each holds an odd number of quotes."""
    text = F.regexp_replace("value", "^\ufeff", "")
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), text.alias("value"), (F.regexp_count("value", F.lit('"')) % 2).alias("odd"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, first): the text of every record, and whether it is the first of its file."""
    # Written once, so that both passes see the same blocks.
    lines = materialize(_lines(spark, path))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    entry = blocks.select("file", "block", F.coalesce(F.sum("odd").over(before), F.lit(0)).alias("entry"))

    in_block = Window.partitionBy("file", "block").orderBy("line")
    quotes = F.col("entry") + F.sum("odd").over(in_block)
    placed = lines.join(entry, ["file", "block"]).withColumn("open_after", quotes % 2 == 1) \
        .withColumn("starts", (quotes - F.col("odd")) % 2 == 0)
    placed = placed.withColumn("number", F.count_if("starts").over(in_block))
    whole = placed.where("starts and not open_after").select("value", ((F.col("block") == 0) & (F.col("number") == 1)).alias("first"))

    # A record that began in an earlier block carries on the last one there.
    pieces = materialize(placed.where("not starts or open_after").select("file", "block", "line", "value", "starts", "number"))
    opened = pieces.where("starts").groupBy("file", "block").agg(F.max("number").alias("last"))
    latest = entry.select("file", "block").join(opened, ["file", "block"], "left").withColumn(
        "from", F.last(F.when(F.col("last").isNotNull(), F.struct("block", "last")), ignorenulls=True).over(before))
    key = F.when(F.col("number") > 0, F.struct("block", F.col("number").alias("last"))).otherwise(F.col("from"))
    joined = pieces.join(latest.select("file", "block", "from"), ["file", "block"]).groupBy("file", key.alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    broken = joined.select(F.array_join("parts.value", "\n").alias("value"), ((F.col("key.block") == 0) & (F.col("key.last") == 1)).alias("first"))
    return whole.union(broken).select(F.regexp_replace("value", "\r$", "").alias("record"), "first").where("record != ''")


def read_csv_records(spark: SparkSession, path: str, schema: str, *, header: bool, options: dict) -> DataFrame:
    """The rows of ``spark.read.csv`` with ``multiLine``, in no certain order."""
    records = csv_records(spark, path)
    kept = records.where("not first") if header else records
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items()}
    return kept.select(F.from_csv("record", schema, options).alias("row")).select("row.*")
