"""From raw documents to training batches, one stage after the other.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it.  ``data_dir`` holds the tables
``documents``, ``labels`` (quality 0 or 1 for some documents) and
``benchmark`` (texts that no training document may contain).  All stages but
the last return the columns of ``documents``.  Null texts count as empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm import jobs, line_dedup, near_duplicates, packing, phrase_index, quality
from loginwatch.llm.rows import keep_matching
from loginwatch.sources.materialize import materialize
from loginwatch.sources.tables import table_path


def _beside(docs: DataFrame, added: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` keeps of ``docs``, whose own columns are safe from those that it adds."""
    names = {c: f"_own_{i}_{c}" for i, c in enumerate(docs.columns) if c.lower() in added}
    back = {new: old for old, new in names.items()}
    return work(docs.withColumnsRenamed(names)).drop(*added).withColumnsRenamed(back).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~jobs.held_out())
    network = quality.fit(docs, labels)
    return _beside(docs, ["score"], lambda own: quality.score_quality(own, network).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that stand in ten or more documents out of all of them; every document stays."""
    kept = _beside(docs, ["n_lines", "n_dropped"], line_dedup.drop_repeated_lines)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    found = near_duplicates.near_duplicates(docs)
    kept = keep_matching(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).distinct(), "left_semi")
    repeated = found.groupBy("doc_id", "text_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain ten consecutive words of a benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return keep_matching(docs, phrase_index.contamination(docs, items).where("n_hit > 0"), "left_anti")


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Plan training batches of all remaining documents with the least padding."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the batch plan."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
