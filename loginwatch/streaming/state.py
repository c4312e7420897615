"""Outputs and state of streaming jobs that handle one micro-batch at a time.

Everything is a plain table with one folder a micro-batch.  A folder is
written aside and renamed when it is finished, so readers see it whole, and a
micro-batch that is repeated after a failure keeps what its first run
finished.  Each job removes only folders that it wrote itself since it was
started; what an earlier run left behind is small and is not read any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.sources.materialize import file_system
from loginwatch.sources.versions import folder_names, move_into_place


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write a micro-batch's folder unless it stands already; tells whether it was written."""
    spark, target = df.sparkSession, batch_folder(root, batch_id)
    files, path = file_system(spark, target)
    if files.exists(path):
        return False
    draft = f"{root}/_draft-{uuid.uuid4().hex}"
    df.write.parquet(draft)
    move_into_place(spark, draft, target)
    return True


def batches_before(spark: SparkSession, root: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What micro-batches wrote under ``root``, all or those before number ``batch_id``, with their ``batch_id``."""
    numbers = _batch_ids(spark, root)
    paths = [batch_folder(root, n) for n in numbers if batch_id is None or n < batch_id]
    schema = f"{schema}, batch_id bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.removeprefix("batch_id=")) for n in folder_names(spark, root) if n.startswith("batch_id="))


class _Folders:
    """Micro-batch folders under one root, of which the own ones can be removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._own = spark, root, []

    def write(self, df: DataFrame, batch_id: int) -> None:
        if write_batch(df, self.root, batch_id):
            self._own.append(batch_id)

    def ids(self) -> list[int]:
        return _batch_ids(self.spark, self.root)

    def remove_before(self, batch_id: int) -> None:
        for old in [b for b in self._own if b < batch_id]:
            files, path = file_system(self.spark, batch_folder(self.root, old))
            files.delete(path, True)
            self._own.remove(old)


class CarriedTable:
    """A small table that every micro-batch replaces; the one before is found by its number alone."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._folders, self._schema = _Folders(spark, root), schema

    def before(self, batch_id: int) -> DataFrame:
        """What the previous micro-batch left; empty for the first."""
        spark = self._folders.spark
        if batch_id == 0:
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).parquet(batch_folder(self._folders.root, batch_id - 1))

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._folders.write(df, batch_id)
        self._folders.remove_before(batch_id - 1)


class ChangeLog:
    """The newest row of every key, kept as the changes of each micro-batch and now and then a whole table.

    A micro-batch writes only the keys that it changed.  Every
    ``compact_every`` micro-batches the changes are merged into a new whole
    table.  Readers take the newest whole table and the changes after it.  What
    the whole table before that one covers is removed, so a reader that began
    before the merge still finds its folders, and their number stays bounded.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "user_id", compact_every: int = 20):
        self._spark, self._schema, self._key, self._every = spark, f"{schema}, changed_in bigint", key, compact_every
        self._changes, self._whole = _Folders(spark, f"{root}/changes"), _Folders(spark, f"{root}/whole")

    def _newest(self, before: int | None) -> DataFrame:
        def known(folders: _Folders) -> list[int]:
            return [b for b in folders.ids() if before is None or b < before]
        base = known(self._whole)[-1:]
        paths = [batch_folder(self._whole.root, b) for b in base]
        paths += [batch_folder(self._changes.root, b) for b in known(self._changes) if not base or b > base[0]]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        rows = self._spark.read.schema(self._schema).parquet(*paths)
        if len(paths) == 1:
            return rows
        newest = F.max_by(F.struct(*[c for c in rows.columns if c != self._key]), "changed_in").alias("row")
        return rows.groupBy(self._key).agg(newest).select(self._key, "row.*")

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it is, or as the micro-batches before number ``before`` left it."""
        return self._newest(before).drop("changed_in")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Add the changed rows, one for each key, of a micro-batch."""
        self._changes.write(changed.withColumn("changed_in", F.lit(batch_id).cast("bigint")), batch_id)
        if (batch_id + 1) % self._every == 0:
            covered = max([b for b in self._whole.ids() if b < batch_id], default=-1)
            self._whole.write(self._newest(batch_id + 1), batch_id)
            self._changes.remove_before(covered + 1)
            self._whole.remove_before(covered)
