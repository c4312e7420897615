"""Intermediate tables: written once to shared storage, read by several steps, then removed.

Tables go under the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster is storage that all executors share.  Writing computes the
input once, the copy is columnar and compressed, and a lost executor then
costs a re-read, not a recomputation of everything upstream.

A table needed only inside one operator belongs to a :class:`Workspace`, which
removes it when the operator is done.  A table that a returned DataFrame still
reads (:func:`materialize`) is removed when the session's JVM ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FOLDER = "loginwatch-intermediate"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Only a session whose executors are threads of this process may do without
    one: it gets a temporary folder, which is then set for the session.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="loginwatch-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str = "table") -> str:
    """Path of a new folder on shared storage, removed when the session's JVM ends."""
    path = f"{shared_root(spark)}/{_FOLDER}/{label}-{uuid.uuid4().hex}"
    files, target = file_system(spark, path)
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path in its form."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def write_and_read(df: DataFrame, path: str, *partition_by: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a DataFrame that reads it.

    Tasks hold one row group in memory, when writing and when reading.  Its size
    is only looked at every 100 rows, so rows of megabytes need ``group_rows``,
    the number of rows in a group.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading it back."""
    return write_and_read(df, new_folder(df.sparkSession))


class Workspace:
    """Intermediate tables of one operator; leaving the ``with`` block removes them.

    What the operator returns must not read them any more: pass it through
    :func:`materialize` inside the block.
    """

    def __init__(self, spark: SparkSession, label: str = "work"):
        self._spark = spark
        self.folder = new_folder(spark, label)
        self._tables = 0

    def write(self, df: DataFrame, *partition_by: str, group_rows: int | None = None) -> DataFrame:
        """Write ``df`` as the next table of this workspace and read it back; see :func:`write_and_read`."""
        self._tables += 1
        return write_and_read(df, f"{self.folder}/{self._tables}", *partition_by, group_rows=group_rows)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        files, target = file_system(self._spark, self.folder)
        files.delete(target, True)
