"""Length-bucketed batches: bucket boundaries that waste the least padding, batches of a token budget.

Texts are cut into pieces of at most ``max_length`` tokens, tokens being UTF-8
bytes, and each text ends with one end token.  A histogram of all piece
lengths, whose size does not depend on the corpus, goes to a dynamic program
that finds the boundaries with the least padding in total.  Inside a bucket
every batch holds as many pieces as the token budget allows.

Batches are numbered without gathering a bucket in one task: pieces are dealt
into groups by hash, numbered inside their group, and shifted by the sizes of
the groups before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.llm.rows import text_key
from loginwatch.sources.materialize import Workspace, materialize

GROUP_PIECES = 50_000


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` boundaries, each a length that occurs, with the least padding in total."""
    lengths = np.array(sorted(histogram), dtype=np.float64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.float64)
    before = np.concatenate([[0.0], np.cumsum(counts)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    # cost[j]: least padding of the j shortest lengths; the last bucket starts after the first i of them.
    cost = np.concatenate([[0.0], lengths * before[1:] - tokens[1:]])
    starts = [np.zeros(len(cost), dtype=np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        new, start = cost.copy(), np.zeros(len(cost), dtype=np.int64)
        for j in range(1, len(cost)):
            padding = cost[:j] + lengths[j - 1] * (before[j] - before[:j]) - (tokens[j] - tokens[:j])
            start[j] = padding.argmin()
            new[j] = padding[start[j]]
        cost = new
        starts.append(start)
    found, j = [], len(lengths)
    for start in reversed(starts):
        if j:
            found.append(int(lengths[j - 1]))
            j = start[j]
    return found[::-1]


def pieces(docs: DataFrame, max_length: int) -> DataFrame:
    """Pieces of whole texts: doc_id, text_key, start (in bytes) and n_tokens, the last with its end token."""
    total = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    sized = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), total.alias("_total"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_total") - 1, F.lit(max_length).cast("bigint")))
    return sized.select("doc_id", "text_key", starts.alias("start"), "_total").select(
        "doc_id", "text_key", "start", F.least(F.lit(max_length), F.col("_total") - F.col("start")).alias("n_tokens"))


def pack(docs: DataFrame, *, max_length: int = 4096, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Batch plan: doc_id, text_key, start, n_tokens, bucket_length, batch, slot.

    A batch is named by (bucket_length, batch); its pieces have slots from 0
    and are padded to bucket_length, so it holds at most ``batch_tokens``
    tokens (or one piece).  All batches of a bucket but its last are full.  A
    null or empty text is one piece with the end token alone, repeated rows
    and rows with a null id are packed like any other, and further columns
    are ignored.
    """
    with Workspace(docs.sparkSession, "packing") as work:
        cut = work.write(pieces(docs, max_length))
        histogram = {r.n_tokens: r["count"] for r in cut.groupBy("n_tokens").count().collect()}
        bounds = best_boundaries(histogram, buckets)
        bucket = F.element_at(F.filter(F.lit(bounds or [1]), lambda b: b >= F.col("n_tokens")), 1).cast("bigint")
        groups = sum(histogram.values()) // GROUP_PIECES + 1
        order = ["doc_id", "text_key", "start"]
        dealt = cut.withColumns({"bucket_length": bucket, "_group": F.pmod(F.xxhash64(*order), F.lit(groups))})
        window = Window.partitionBy("bucket_length", "_group").orderBy(*order)
        numbered = work.write(dealt.withColumn("_number", F.row_number().over(window)))
        earlier = Window.partitionBy("bucket_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
        sizes = numbered.groupBy("bucket_length", "_group").agg(F.count("*").alias("_size"))
        sizes = sizes.select("bucket_length", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
        at = F.col("_before") + F.col("_number") - 1
        room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
        return materialize(numbered.join(sizes, ["bucket_length", "_group"]).select(
            *order, "n_tokens", "bucket_length", F.floor(at / room).alias("batch"), (at % room).alias("slot")))
