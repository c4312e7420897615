"""Benchmark decontamination with a positional inverted index.

The corpus index is partitioned by document.  Every task turns its documents
into segments of about a million words; a segment is one row that holds, for
each of its terms, the sorted list of positions where the term stands.  Terms are
64-bit word hashes.
Building it shuffles nothing, and a frequent word or a hot source only makes
lists longer inside segments that are all of one size.

A search takes the words of each benchmark window from the rarest in the
segment to the most frequent.  The rarest word's positions, less its offset
in the window, are the possible starts; each further list, adjusted by its
own offset, removes the starts it does not confirm.  What is left is an exact
match.  With a slack the same lists answer a proximity search instead.

Items often share passages, such as instructions.  A window is searched once
however many items hold it, windows go in parts with a bounded number of
possible starts, and items that hold the same windows are reported in one row.

Benchmarks are sent to the tasks in blocks of bounded size, one pass over the
index for each block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.llm.rows import text_key
from loginwatch.llm.words import ALPHANUMERIC, hash_words, mix
from loginwatch.sources.materialize import Workspace, materialize

SEGMENT_WORDS = 1_000_000
BLOCK_CHARS = 8_000_000
# Possible starts examined at a time; a single word's list in one segment can exceed it.
PART_STARTS = 1_000_000

INDEX_SCHEMA = (
    "segment bigint, doc_ids array<bigint>, text_keys array<bigint>, starts array<int>, "
    "terms array<bigint>, ends array<int>, positions array<int>"
)
_HIT_SCHEMA = "segment bigint, doc_no int, item_ids array<string>, hit_words array<int>"

# Index ----------------------------------------------------------------------

def _segment_row(number: int, docs: list[tuple]) -> pd.DataFrame:
    """Index row of (doc_id, text_key, word hashes) entries."""
    stream = np.concatenate([words for *_, words in docs])
    positions = np.argsort(stream, kind="stable").astype(np.int32)
    terms, counts = np.unique(stream, return_counts=True)
    return pd.DataFrame({
        "segment": [number],
        "doc_ids": [[None if pd.isna(doc_id) else int(doc_id) for doc_id, *_ in docs]],
        "text_keys": [[key for _, key, _ in docs]],
        "starts": [np.cumsum([0, *(len(words) for *_, words in docs)]).astype(np.int32)],
        "terms": [terms.view(np.int64)], "ends": [np.cumsum(counts).astype(np.int32)], "positions": [positions],
    })


def _index_segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number, docs, size = TaskContext.get().partitionId() << 32, [], 0
    for frame in frames:
        for doc in zip(frame["doc_id"], frame["text_key"], hash_words(frame["text"].tolist(), ALPHANUMERIC)):
            docs.append(doc)
            size += len(doc[-1])
            if size >= SEGMENT_WORDS:
                yield _segment_row(number, docs)
                number, docs, size = number + 1, [], 0
    if docs:
        yield _segment_row(number, docs)


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of whole texts, one row per segment; store it before searching."""
    columns = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    return columns.mapInPandas(_index_segments, INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """One row per indexed document: segment, doc_no, doc_id, text_key, n_words."""
    one = F.posexplode(F.arrays_zip("doc_ids", "text_keys", F.slice("starts", 2, F.size("doc_ids")).alias("end")))
    ends = index.select("segment", "starts", one.alias("doc_no", "d"))
    return ends.select(
        "segment", "doc_no", F.col("d.doc_ids").alias("doc_id"), F.col("d.text_keys").alias("text_key"),
        (F.col("d.end") - F.get("starts", F.col("doc_no"))).cast("bigint").alias("n_words"))


# Search ---------------------------------------------------------------------

def _windows(texts: list[str | None], length: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By window length: the number of each window's item, and the hashes of its words."""
    grouped = defaultdict(lambda: ([], []))
    for number, words in enumerate(hash_words(texts, ALPHANUMERIC)):
        if len(words):
            rows = np.lib.stride_tricks.sliding_window_view(words, min(length, len(words)))
            grouped[rows.shape[1]][0].append(np.full(len(rows), number))
            grouped[rows.shape[1]][1].append(rows)
    return {size: (np.concatenate(item), np.concatenate(rows)) for size, (item, rows) in grouped.items()}


def _distinct_windows(item: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct windows, for each the number of the set of items that hold it, and those sets."""
    rows, window = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique((window.ravel().astype(np.int64) << 32) | item)
    window, item = pairs >> 32, pairs & 0xFFFFFFFF
    firsts = np.searchsorted(window, np.arange(len(rows)))
    names = np.add.reduceat(mix(item.astype(np.uint64) + np.uint64(1)), firsts)
    _, one, holders = np.unique(names, return_index=True, return_inverse=True)
    sets = np.split(item, firsts[1:])
    order = np.argsort(holders, kind="stable")
    return rows[order], holders[order], [sets[i] for i in one]


def _parts(sizes: np.ndarray) -> list[slice]:
    """Cuts of a list into stretches whose sizes add up to about PART_STARTS."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PART_STARTS)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)]) if b > a]


class _Postings:
    """The lists of one segment as a single sorted array of (term, position) keys."""

    def __init__(self, row):
        self.positions = np.asarray(row.positions, dtype=np.int64)
        self.ends = np.asarray(row.ends, dtype=np.int64)
        self.counts = np.diff(self.ends, prepend=0)
        self.starts = np.asarray(row.starts, dtype=np.int64)
        self.keys = (np.repeat(np.arange(len(self.ends)), self.counts) << 32) | self.positions
        self.terms = np.asarray(row.terms, dtype=np.int64).view(np.uint64)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the lists of these words, -1 where the segment lacks the word."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def within(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands somewhere from low to high."""
        at = np.searchsorted(self.keys, (terms << 32) | low)
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= ((terms << 32) | high))

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def search(self, windows: np.ndarray, slack: int | None) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of all matches; windows hold codes of this segment.

        The position is the match's start, or with a slack that of its rarest word.
        """
        order = np.argsort(self.counts[windows], axis=1, kind="stable")
        rows = np.arange(len(windows))
        rarest = windows[rows, order[:, 0]]
        counts = self.counts[rarest]
        window = np.repeat(rows, counts)
        within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = self.positions[np.repeat(self.ends[rarest] - counts, counts) + within]
        doc = self.document(at)
        first, last = self.starts[doc], self.starts[doc + 1] - 1
        if slack is None:
            at = at - order[window, 0]
            fits = (at >= first) & (at + windows.shape[1] - 1 <= last)
            window, at, first, last = window[fits], at[fits], first[fits], last[fits]
        for k in range(1, windows.shape[1]):
            offset = order[window, k]
            term = windows[window, offset]
            if slack is None:
                low = high = at + offset
            else:
                low, high = np.maximum(at - slack, first), np.minimum(at + slack, last)
            kept = self.within(term, low, high)
            window, at, first, last = window[kept], at[kept], first[kept], last[kept]
        return window, at


def _hits(segment: int, postings: _Postings, holders: np.ndarray, at: np.ndarray, names: list[list[str]]) -> Iterator[pd.DataFrame]:
    """One row per document and set of items with the positions hit."""
    if not len(at):
        return
    key = np.unique((holders << 32) | at)
    holders, at = key >> 32, key & 0xFFFFFFFF
    doc = postings.document(at)
    cuts = np.flatnonzero(np.diff(holders) | np.diff(doc)) + 1
    firsts = np.concatenate([[0], cuts])
    holders, doc, words = holders[firsts], doc[firsts].astype(np.int32), np.split(at.astype(np.int32), cuts)
    for part in _parts(np.array([len(names[h]) for h in holders])):
        yield pd.DataFrame({
            "segment": segment, "doc_no": doc[part], "item_ids": [names[h] for h in holders[part]], "hit_words": words[part]})


def _searcher(items, length: int, slack: int | None):
    """Task function that matches a broadcast block of items against index segments."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = [name for name, _ in items.value]
        groups = _windows([text for _, text in items.value], length)
        vocabulary = np.unique(np.concatenate([rows.ravel() for _, rows in groups.values()] or [[]]))
        phrases = []
        for size, (item, rows) in groups.items():
            windows, holders, sets = _distinct_windows(item, np.searchsorted(vocabulary, rows))
            phrases.append((size, windows, holders, [[ids[i] for i in own] for own in sets]))
        for frame in frames:
            for row in frame.itertuples():
                if not len(row.positions):
                    continue
                postings = _Postings(row)
                codes = postings.codes(vocabulary)
                for size, windows, holders, names in phrases:
                    own = codes[windows]
                    present = (own >= 0).all(axis=1)
                    own, held = own[present], holders[present]
                    for part in _parts(postings.counts[own].min(axis=1)):
                        window, at = postings.search(own[part], slack)
                        hit_by = held[part][window]
                        if slack is None:
                            hit_by, at = np.repeat(hit_by, size), (at[:, None] + np.arange(size)).ravel()
                        yield from _hits(row.segment, postings, hit_by, at, names)
    return search


def search_index(index: DataFrame, items: DataFrame, *, window: int = 10, slack: int | None = None) -> DataFrame:
    """Matches of benchmark items in a stored index: segment, doc_no, item_ids (texts), hit_words.

    Every run of ``window`` consecutive words of an item is searched as an
    exact phrase; an item of fewer words is one phrase.  With ``slack`` a run
    matches where all its words stand, in any order, at most that many words
    from its rarest word, and the hit is that word.  A row names all items
    that hold the phrases found.  A document can have several rows for an
    item, with different or repeated positions.
    """
    spark = index.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        sent = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        found.append(materialize(index.mapInPandas(_searcher(sent, window, slack), _HIT_SCHEMA)))
        sent.unpersist()
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    return hits


def contamination(docs: DataFrame, items: DataFrame, *, window: int = 10) -> DataFrame:
    """Per document row: doc_id, text_key, n_words, n_hit and the ids of the items it contains.

    A document word is hit when it lies inside any occurrence of a window.
    Null and empty texts have no words; repeated rows are reported each; rows
    with a null id are kept.  An item with a null id counts under the empty
    id, repeated items count once, and an item without words matches nothing.
    Other columns of either table are ignored.
    """
    with Workspace(docs.sparkSession, "phrase-index") as work:
        index = work.write(build_index(docs), group_rows=1)  # a segment takes about 10 MB
        hits = search_index(index, items, window=window)
        # One position can be hit by several items, so positions are counted once for each document.
        per_doc = hits.groupBy("segment", "doc_no").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hit_words")))).cast("bigint").alias("n_hit"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        joined = indexed_documents(index).join(per_doc, ["segment", "doc_no"], "left")
        return materialize(joined.select(
            "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
