"""Tables that are replaced as a whole: new folders first, then one small pointer that is switched last.

``<root>/_versions/<number>.json`` names the folder of every table that was
ever replaced under ``root``; the greatest number counts.  A reader takes one
pointer for all its tables, so it never mixes an old table with a new one.  A
job that stops before the pointer stands leaves the old version as it was,
and can be run again.  Folders of earlier versions stay, because readers may
still use them; remove them when none does.

One job at a time may publish under a root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loginwatch.sources.materialize import file_system

_POINTERS = "_versions"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in ascending order; none where the folder is missing."""
    files, target = file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(target)) if files.exists(target) else []


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished file or folder, so that it appears whole or not at all."""
    files, old = file_system(spark, source)
    _, new = file_system(spark, target)
    files.mkdirs(new.getParent())
    if files.exists(new) or not files.rename(old, new):
        raise FileExistsError(f"{target} exists, or {source} could not be moved there")


def _pointer(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    names = [n for n in folder_names(spark, f"{root}/{_POINTERS}") if n[0].isdigit()]
    if not names:
        return 0, {}
    files, target = file_system(spark, f"{root}/{_POINTERS}/{names[-1]}")
    stream = files.open(target)
    try:
        return int(names[-1].split(".")[0]), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """By table name the folder that holds its current version; only tables that were published."""
    root = root.rstrip("/")
    return {name: f"{root}/{folder}" for name, folder in _pointer(spark, root)[1].items()}


def publish(spark: SparkSession, root: str, writers: dict[str, Callable[[str], None]]) -> None:
    """Call each table's writer with a new folder, then make all of them current at once."""
    root = root.rstrip("/")
    number, folders = _pointer(spark, root)
    version = f"version-{number + 1:09d}-{uuid.uuid4().hex}"
    for name, write in writers.items():
        write(f"{root}/{version}/{name}")
    text = json.dumps(folders | {name: f"{version}/{name}" for name in writers})
    draft = f"{root}/{_POINTERS}/_{version}.json"
    files, target = file_system(spark, draft)
    stream = files.create(target, False)
    stream.writeBytes(text)
    stream.close()
    move_into_place(spark, draft, f"{root}/{_POINTERS}/{number + 1:09d}.json")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Publish DataFrames as Parquet; they may read the tables that they replace."""
    publish(spark, root, {name: df.write.parquet for name, df in tables.items()})
