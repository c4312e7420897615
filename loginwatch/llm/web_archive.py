"""Web archives and their fixity: Merkle trees over replicas locate damaged records.

An archive is a set of files of WARC records, each at its byte offset.  For an
audit every replica hashes its records and builds a tree for each file: a
leaf covers an ordered range of offsets, a node the ranges below it.  Replicas
first compare the few root hashes, then only the children of nodes that
differ, and at last the records of the damaged ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.sources.materialize import Workspace, materialize

LEAF_BYTES = 1 << 16
FANOUT = 16
FILE_BYTES = 1 << 28


def write_archive(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as WARC records: file, offset, page_id, record.

    Files hold consecutive page ids and about ``FILE_BYTES`` each at most, so
    that the offsets of a file are one task's work at any size of the corpus.  A null url or html is empty, and
    repeated rows are each written.  Other columns are ignored.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", " "),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body.cast("binary"), 256), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // FILE_BYTES + 1)
    placed = pages.select("page_id", record.alias("record")).repartitionByRange(files, "page_id").withColumn("file", F.spark_partition_id())
    before = Window.partitionBy("file").orderBy("page_id", F.xxhash64("record"), "_tie").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.withColumn("_tie", F.monotonically_increasing_id()).withColumn(
        "offset", F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(before), F.lit(0)))
    return materialize(sizes.select("file", "offset", "page_id", "record"))


def _node(children: DataFrame, order: str) -> DataFrame:
    """Hash of each node from its children in order; a node has a bounded number of them."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order), F.col("hash"))))
    text = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c[order].cast("string"), c["hash"])), ",")
    return children.groupBy("file", "node").agg(F.sha2(text.cast("binary"), 256).alias("hash"))


def _tree(work: Workspace, records: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of nodes (file, node, hash), leaves first."""
    tree = [work.write(_node(records.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)), "offset"))]
    for _ in range(levels):
        below = tree[-1].select("file", F.col("node").alias("child"), F.floor(F.col("node") / FANOUT).alias("node"), "hash")
        tree.append(work.write(_node(below, "child")))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that are not the same on both sides, with both hashes."""
    theirs = theirs.withColumnRenamed("hash", "other")
    return ours.join(theirs, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other")))


def audit(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: file, offset and status.

    The status is ``changed``, ``missing`` (only in the archive) or ``extra``
    (only in the replica).  Both need file, offset and record; equal replicas,
    also empty ones, give no rows.  A null record differs from an empty one.
    Records that share a file and an offset are compared as one.
    """
    with Workspace(archive.sparkSession, "fixity") as work:
        hashed = []
        for side in (archive, replica):
            own = F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null"))
            each = side.groupBy("file", "offset").agg(F.array_join(F.sort_array(F.collect_list(own)), "+").alias("hash"))
            hashed.append(work.write(each))
        last = max(s.agg(F.max("offset")).first()[0] or 0 for s in hashed)
        levels = 0
        while last >= LEAF_BYTES * FANOUT**levels:
            levels += 1
        ours, theirs = (_tree(work, side, levels) for side in hashed)
        damaged = work.write(_differing(ours[-1], theirs[-1], ["file", "node"]).select("file", "node"))
        for a, b in zip(ours[-2::-1], theirs[-2::-1]):
            above = damaged.withColumnRenamed("node", "parent")
            below = [side.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(above, ["file", "parent"], "left_semi").drop("parent") for side in (a, b)]
            damaged = work.write(_differing(*below, ["file", "node"]).select("file", "node"))
        records = [side.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(damaged, ["file", "node"], "left_semi").drop("node") for side in hashed]
        status = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
        return materialize(_differing(*records, ["file", "offset"]).select("file", "offset", status.alias("status")))
