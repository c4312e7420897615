"""Exact join of near-duplicate documents on the Jaccard similarity of their word n-grams.

1. Documents with equal n-gram sets form one class; only classes are compared.
2. Two similar sets share one of their rarest n-grams, so a class enters a
   tile for each n-gram of a short prefix, rarest first.  Tiles are banded by
   set size: a class near the top of its band also enters the next one.
   "Rare" comes from counts of all documents in a fixed number of hash
   buckets; the counts only steer the order, never the result.
3. Tiles with equal members are compared once.  Hashed bitmaps bound each
   pair's overlap from above; classes that no pair can link drop out.
4. The rest is compared by exact intersection, and of each group only a star
   of links is kept, so a group of many near copies gives as many links as it
   has members.
5. Components are joined across groups by alternating stars.
6. A large tile is first compared only inside blocks of bounded size, which
   share a few members.  That joins nearly all of its near copies.  What then
   still stands outside the tile's largest component is compared with the
   whole tile, so no link is lost and the work follows the size of the tile.

N-grams are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.llm.rows import text_key
from loginwatch.llm.words import SPACED, hash_words, mix
from loginwatch.operators.components import connected
from loginwatch.sources.materialize import Workspace, materialize

BUCKET_BITS = 20
SLICES = 64
BLOCK = 500  # classes of a tile that are compared at once
SHARED = 16  # classes of a large tile that stand in each of its blocks


# Sets -----------------------------------------------------------------------

def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text is one n-gram, an empty one has none."""
    if not len(words):
        return words
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        grams = mix(grams + words[i:len(words) - size + 1 + i])
    return np.unique(grams)


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _classify(n: int):
    """Task function: each document's class key, and the task's n-gram counts in slices."""
    def classify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.uint32)
        for frame in frames:
            keys, sizes = [], []
            for words in hash_words(frame["text"].tolist(), SPACED):
                grams = ngram_set(words, n)
                np.add.at(counts, _bucket(grams), 1)
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).hexdigest())
                sizes.append(len(grams))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_key": frame["text_key"], "class_key": keys,
                                "n_ngrams": sizes, "slice": -1, "counts": None})
        parts = np.split(counts, SLICES)
        yield pd.DataFrame({"doc_id": None, "text_key": None, "class_key": None, "n_ngrams": None,
                            "slice": range(SLICES), "counts": [p.tobytes() for p in parts]})
    return classify


def _add_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the slices of one partition, in memory of fixed size."""
    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        for number, counts in zip(frame["slice"], frame["counts"]):
            own = np.frombuffer(counts, dtype=np.uint32)
            sums[number] = sums[number] + own if number in sums else own.astype(np.uint64)
    yield pd.DataFrame({"slice": list(sums), "counts": [s.tobytes() for s in sums.values()]})


# Tiles ----------------------------------------------------------------------

def _fold(bits: bytes, size: int) -> np.ndarray:
    """Bitmap of ``size`` bytes from one that is a power of two times as wide."""
    return np.bitwise_or.reduce(np.frombuffer(bits, dtype=np.uint64).reshape(-1, size // 8), axis=0)


def tiles_and_bitmap(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, bytes]:
    """Tile numbers of a set, and its bitmap of about four bits for each n-gram."""
    size = len(grams)
    band = size.bit_length()
    bands = [band, band + 1] if 100 * size >= percent * (1 << band) else [band]
    prefix = size + (-percent * size) // 100 + 1
    order = np.lexsort((grams, counts[_bucket(grams)]))[:prefix]
    tiles = np.concatenate([mix(grams[order] + np.uint64(b)) for b in bands])
    width = max(64, 4 << bands[-1])
    bits = np.zeros(width, dtype=np.uint8)
    bits[(grams & np.uint64(width - 1)).astype(np.int64)] = 1
    return tiles.view(np.int64), np.packbits(bits, bitorder="little").tobytes()


def _place(counts, n: int, percent: int):
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for words in hash_words(frame["text"].tolist(), SPACED):
                grams = ngram_set(words, n)
                found.append(tiles_and_bitmap(grams, counts.value, percent) if len(grams) else (grams.view(np.int64), b""))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_key": frame["text_key"],
                                "tiles": [t for t, _ in found], "bits": [b for _, b in found]})
    return place


# Comparison -----------------------------------------------------------------

def _groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of equal key together, from frames sorted by it."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        cuts = np.flatnonzero(np.diff(frame[key].to_numpy())) + 1
        for first, end in zip([0, *cuts[:-1]], cuts):
            yield frame.iloc[first:end]
        rest = frame.iloc[cuts[-1] if len(cuts) else 0:]
    if rest is not None and len(rest):
        yield rest


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it is connected with."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, labels, len(linked)).min(axis=1)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _may_link(sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Pairs whose bitmaps leave room for the overlap that the similarity needs."""
    width = min(map(len, bits))
    maps = np.stack([_fold(b, width) for b in bits])
    missing = np.stack([np.bitwise_count(own & ~maps).sum(axis=1, dtype=np.int64) for own in maps])
    most = sizes[:, None] - missing
    return (100 + percent) * np.minimum(most, most.T) >= percent * (sizes[:, None] + sizes)


def _sift(percent: int):
    """Task function over tile blocks: groups of classes that bitmaps cannot tell apart.

    Pairs of two settled classes are known to be connected and are left out.
    """
    def sift(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, nodes = [], []
        for rows in _groups(frames, "block"):
            node, first = np.unique(rows["node"].to_numpy(), return_index=True)
            rows = rows.iloc[first]
            unsettled = rows["unsettled"].to_numpy(dtype=bool)
            possible = _may_link(rows["n_ngrams"].to_numpy(), rows["bits"].tolist(), percent)
            labels = _labels(possible & (unsettled[:, None] | unsettled))
            for label in np.flatnonzero(np.bincount(labels) > 1):
                members = node[labels == label]
                name = int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)
                groups.append(np.full(len(members), name))
                nodes.append(members)
            if len(groups) >= 1000:
                yield pd.DataFrame({"group": np.concatenate(groups), "node": np.concatenate(nodes)})
                groups, nodes = [], []
        if groups:
            yield pd.DataFrame({"group": np.concatenate(groups), "node": np.concatenate(nodes)})
    return sift


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of a bounded group of sorted sets."""
    if len(sets) == 2:
        both = np.concatenate(sets)
        both.sort()
        common = np.count_nonzero(both[1:] == both[:-1])
        return np.array([[len(sets[0]), common], [common, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    step = max(1, (1 << 22) // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(np.count_nonzero(counts > 1)), step):
        first, end = np.searchsorted(column, [start, start + step])
        present = np.zeros((len(sets), step), dtype=np.float32)
        present[owner[first:end], column[first:end] - start] = 1
        total += (present @ present.T).astype(np.int64)
    return total


def _link(percent: int):
    """Task function over groups with their sets: a star of exact links for each component."""
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(frames, "group"):
            node, first = np.unique(rows["node"].to_numpy(), return_index=True)
            sets = [np.asarray(s) for s in rows["ngrams"].iloc[first]]
            sizes = np.array([len(s) for s in sets])
            labels = _labels((100 + percent) * overlaps(sets) >= percent * (sizes[:, None] + sizes))
            yield pd.DataFrame({"a": node, "b": node[labels]})[labels != np.arange(len(node))]
    return link


def _sets(n: int):
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = [ngram_set(words, n).view(np.int64) for words in hash_words(frame["text"].tolist(), SPACED)]
            yield pd.DataFrame({"node": frame["node"], "ngrams": [np.sort(g) for g in grams]})
    return sets


# Join -----------------------------------------------------------------------

def _first_documents(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows of ``docs`` that stand for a class, with its node."""
    c = classes.select("node", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), "n_ngrams")
    return docs.join(c, docs["doc_id"].eqNullSafe(c["_id"]) & (docs["text_key"] == c["_key"])).drop("_id", "_key")


def _shared_tiles(work: Workspace, placed: DataFrame) -> DataFrame:
    """(tile, node, size) of tiles with several members; of tiles with equal members only one."""
    members = placed.select("node", F.explode("tiles").alias("tile"))
    # Counting reduces before the shuffle, and Spark can split a large tile in the joins.
    sizes = work.write(members.groupBy("tile").agg(F.count("*").alias("size")).where("size > 1"))
    rows = work.write(members.join(sizes.hint("merge"), "tile"))
    same = rows.groupBy("tile", "size").agg(F.bit_xor(F.xxhash64("node")).alias("x"), F.min("node").alias("low"))
    chosen = same.groupBy("size", "x", "low").agg(F.min("tile").alias("tile")).select("tile")
    return work.write(rows.join(chosen.hint("merge"), "tile").select("tile", "node", "size"))


def _numbers(count: Column) -> Column:
    """0 to ``count`` - 1; nothing for 0."""
    return F.filter(F.sequence(F.lit(0).cast("bigint"), count), lambda i: i < count)


def first_blocks(tiles: DataFrame) -> DataFrame:
    """(node, block, unsettled): small tiles whole, large ones in blocks that share some members."""
    blocks = F.ceil(F.col("size") / BLOCK)
    own = tiles.select("node", F.xxhash64("tile", F.pmod(F.xxhash64("node"), blocks)).alias("block"))
    shared = tiles.where(F.col("size") > BLOCK) \
        .groupBy("tile", "size", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SHARED))).agg(F.min("node").alias("node"))
    everywhere = shared.select("node", F.explode(F.transform(_numbers(blocks), lambda i: F.xxhash64("tile", i))).alias("block"))
    return own.union(everywhere).withColumn("unsettled", F.lit(True))


def open_blocks(tiles: DataFrame, joined: DataFrame) -> DataFrame:
    """(node, block, unsettled) for large tiles whose members are not all in one component.

    Members outside the largest component meet each other and all the rest.
    """
    known = tiles.where(F.col("size") > BLOCK).join(joined.hint("merge"), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    parts = known.groupBy("tile", "size", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("tile", "size").agg(F.max(F.struct("n", "component")).alias("top")).where("top.n < size").select(
        "tile", F.col("top.component").alias("largest"),
        F.ceil(F.col("top.n") / BLOCK).alias("inner"), F.ceil((F.col("size") - F.col("top.n")) / BLOCK).alias("outer"))
    rows = known.join(largest.hint("merge"), "tile").withColumn("unsettled", F.col("component") != F.col("largest"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("unsettled"), F.col("outer")).otherwise(F.col("inner")))
    with_outer = F.transform(_numbers(F.col("outer")), lambda i: F.when(
        F.col("unsettled"), F.xxhash64("tile", F.lit("outer"), F.least(own, i), F.greatest(own, i))).otherwise(F.xxhash64("tile", F.lit("inner"), i, own)))
    with_inner = F.transform(_numbers(F.when(F.col("unsettled"), F.col("inner")).otherwise(0)), lambda i: F.xxhash64("tile", F.lit("inner"), own, i))
    return rows.select("node", F.explode(F.concat(with_outer, with_inner)).alias("block"), "unsettled")


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document row: doc_id, text_key, n_ngrams and component_id.

    Documents link when their sets of ``words``-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id that links reach.  A text of fewer words is one n-gram.  A document
    without words links with nothing and is its own component.  Repeated rows
    are each returned; rows with a null id take part, but never name a
    component unless all its ids are null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    with Workspace(spark, "near-duplicates") as work:
        classified = work.write(docs.mapInPandas(
            _classify(words),
            "doc_id bigint, text_key bigint, class_key string, n_ngrams bigint, slice int, counts binary"))
        keyed = classified.where("slice < 0").drop("slice", "counts")
        slices = classified.where("slice >= 0").select("slice", "counts").repartition("slice")
        sums = sorted(slices.mapInPandas(_add_counts, "slice int, counts binary").collect())
        counts = spark.sparkContext.broadcast(np.concatenate(
            [np.frombuffer(r.counts, dtype=np.uint64) for r in sums] or [np.zeros(1 << BUCKET_BITS, np.uint64)]))

        classes = work.write(keyed.where("n_ngrams > 0").groupBy("class_key", "n_ngrams").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("low_id"),
        ).withColumn("node", F.monotonically_increasing_id()))
        placed = work.write(_first_documents(docs.mapInPandas(
            _place(counts, words, percent), "doc_id bigint, text_key bigint, tiles array<bigint>, bits binary"), classes.hint("shuffle_hash")))

        def links(blocks: DataFrame) -> DataFrame:
            compared = blocks.join(placed.select("node", "n_ngrams", "bits").hint("merge"), "node")
            groups = work.write(compared.repartition("block").sortWithinPartitions("block").mapInPandas(
                _sift(percent), "group bigint, node bigint").distinct())
            # A written table has a known size: Spark sends it to the texts only if it is small.
            wanted = work.write(classes.join(groups.select("node").distinct(), "node", "left_semi"))
            sets = _first_documents(docs, wanted).select("node", "text").mapInPandas(_sets(words), "node bigint, ngrams array<bigint>")
            return groups.join(sets.hint("merge"), "node").repartition("group").sortWithinPartitions("group") \
                .mapInPandas(_link(percent), "a bigint, b bigint")

        tiles = _shared_tiles(work, placed)
        joined = connected(work, links(first_blocks(tiles)))
        still_open = work.write(open_blocks(tiles, joined))
        if not still_open.isEmpty():
            joined = connected(work, joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links(still_open)))

        labelled = classes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lowest = labelled.groupBy("component").agg(F.min("low_id").alias("component_id"))
        of_class = labelled.join(lowest, "component").select("class_key", "component_id")
        own = F.when(F.col("n_ngrams") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        return materialize(keyed.join(of_class, "class_key", "left").select(
            "doc_id", "text_key", "n_ngrams", own.alias("component_id")))
