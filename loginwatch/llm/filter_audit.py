"""How document filters interact: what each removes, by the order in which they are applied.

Every document is reduced to a mask of the filters it fails.  In a given order
it is removed by the first failing filter, so all orders that begin with the
same passing filters and then that failing one remove it at the same step.  In
lexicographic rank (Lehmer code) these orders are neighbours: each mask is a
few intervals of ranks for each step.  Its counts are added where an interval
starts and taken off where it ends, and running sums over the ranks give the
totals of all orders at once.

Spark reduces the documents to counts for each part and mask, at most
2**filters rows a part; the arrays are built for each part from these.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.sources.materialize import Workspace, materialize

_SPACE = "[ \t\n\x0b\x0c\r]+"


# Filters --------------------------------------------------------------------

def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, in capitals or holds signs of markup and code."""
    counts = F.transform(F.array(F.filter(F.split(text, _SPACE), lambda w: w != "")), lambda words: F.struct(
        F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct")))[0]
    return [counts["all"] < 50, 100 * counts["distinct"] < 65 * counts["all"],
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text), text.rlike("[#$%&*|]")]


def failure_masks(docs: DataFrame, labels: DataFrame, work: Workspace) -> DataFrame:
    """Per document its ``part`` (source), ``mask`` of failed filters A to E from the lowest bit, and labels ``good`` and ``toxic``.

    E fails a text that a document of smaller id has too.  Null texts count as
    empty, a null source is the empty one, repeated rows count each and do
    not fail E for each other, and a null id is greater than any other.
    Documents without a label are neither good nor toxic; of repeated labels
    one that says so is enough.
    """
    text = F.coalesce("text", F.lit(""))
    bits = F.transform(F.array(F.struct(*[f.alias(f"f{i}") for i, f in enumerate(text_failures(text))])), lambda f: reduce(
        Column.__add__, [f[f"f{i}"].cast("int") * (1 << i) for i in range(4)]))[0]
    read = work.write(docs.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.coalesce("source", F.lit("")).alias("part"), bits.alias("mask"),
        F.sha2(text.cast("binary"), 256).alias("text_key")))
    # Copies of one text have different ids, so a join by both spreads a large group of them.
    first = read.groupBy("text_key").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("bigint")).alias("good"), F.max((F.col("toxic") == 1).cast("bigint")).alias("toxic"))
    joined = read.join(first, ["text_key", "id"], "left").join(known, "id", "left")
    return joined.select("part", (F.col("mask") + F.when(F.col("first"), 0).otherwise(16)).alias("mask"),
                         F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


# Orders ---------------------------------------------------------------------

def lehmer_rank(prefix: tuple[int, ...], filters: int) -> int:
    """Lexicographic rank of the first order of all filters that begins with ``prefix``."""
    return sum(sum(f not in prefix[:i] for f in range(own)) * factorial(filters - 1 - i) for i, own in enumerate(prefix))


def removal_intervals(mask: int, filters: int) -> list[tuple[int, int, int]]:
    """(step from 0, first rank, end rank) of the orders that remove documents with this mask at that step."""
    passed, failed = ([f for f in range(filters) if (mask >> f & 1) == bit] for bit in (0, 1))
    found = []
    for step in range(len(passed) + 1):
        for before in permutations(passed, step):
            for own in failed:
                first = lehmer_rank((*before, own), filters)
                found.append((step, first, first + factorial(filters - 1 - step)))
    return found


def removals(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Sums of ``counts`` (one row a mask) by rank of the order, step and column."""
    changes = np.zeros((factorial(filters) + 1, filters, counts.shape[1]), dtype=np.int64)
    for mask, own in zip(masks.tolist(), counts):
        for step, first, end in removal_intervals(mask, filters):
            changes[first, step] += own
            changes[end, step] -= own
    return changes.cumsum(axis=0)[:-1]


def audit_orders(masks: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and lost.

    ``masks`` has one row a document: ``part``, ``mask`` (bit i: filter
    ``names[i]`` fails), ``good`` and ``toxic`` (0 or 1).  ``redundant``
    fails the step's filter but was removed before, ``unique_fails`` fails no
    other filter, and ``shapley`` is what the filter removes over all orders.
    A table without rows gives none.
    """
    size = len(names)
    orders = list(permutations(range(size)))
    own = np.array(orders)
    written = np.repeat(["".join(names[f] for f in order) for order in orders], size)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        mask, counts = rows["mask"].to_numpy(), rows[["documents", "good", "toxic"]].to_numpy()
        removed = removals(mask, counts, size)
        failing = np.array([counts[mask >> f & 1 == 1, 0].sum() for f in range(size)])
        alone = np.array([counts[mask == 1 << f, 0].sum() for f in range(size)])
        over_all = np.bincount(own.ravel(), removed[:, :, 0].ravel(), size).astype(np.int64)
        columns = {"kept": counts[:, 0].sum() - removed[:, :, 0].cumsum(axis=1), "removed": removed[:, :, 0], "redundant": failing[own] - removed[:, :, 0],
                   "unique_fails": alone[own], "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2], "shapley": over_all[own]}
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": written, "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
                             **{name: values.ravel() for name, values in columns.items()}})
    counted = masks.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    longs = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return counted.groupBy("part").applyInPandas(audit, ", ".join(["part string, filter_order string, step int", *[f"{c} bigint" for c in longs]]))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five text filters over whole documents (see :func:`failure_masks` and :func:`audit_orders`)."""
    with Workspace(docs.sparkSession, "filter-audit") as work:
        return materialize(audit_orders(failure_masks(docs, labels, work)))
