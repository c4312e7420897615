"""Removal of lines that many documents repeat, against levelled sorted runs of line hashes.

A run is a table of line hashes, sorted, each with the number of documents
that hold the line.  A new batch of documents is one run on the lowest level;
when a level has ``fanout`` runs they are merged into one run of the next
level, so a key is rewritten a logarithmic number of times and a lookup reads
few runs.  A batch then loses the lines that the runs hold often enough.

Only hashes and line numbers are shuffled for the decision.  Counts are taken
within each task before the shuffle, so a line that stands in every document
is one row for each task.  Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.llm.rows import ascii_lower, text_key
from loginwatch.sources.materialize import Workspace, materialize

_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line without outer white space and letter case; null for shorter ones."""
    key = F.btrim(line, F.lit(_SPACE))
    return F.when(F.char_length(key) >= min_chars, F.md5(ascii_lower(key)))


def hashed_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Per document row its id, text_key and the hashes of its lines in order."""
    hashes = F.transform(_lines(F.col("text")), lambda line: line_hash(line, min_chars))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), hashes.alias("hashes"))


class LineRuns:
    """Levelled sorted runs of (hash, n_docs); ``seen`` is an earlier job's saved run."""

    def __init__(self, work: Workspace, fanout: int = 4, seen: DataFrame | None = None):
        self._work, self._fanout = work, fanout
        self._levels: list[list[DataFrame]] = [[]]
        self._oldest = [seen] if seen is not None else []

    def _store(self, counted: DataFrame) -> DataFrame:
        return self._work.write(counted.groupBy("hash").agg(F.sum("n_docs").alias("n_docs")).sortWithinPartitions("hash"))

    def add(self, hashed: DataFrame) -> None:
        """Add a batch of :func:`hashed_lines` as a run, and merge the levels that are full."""
        own = hashed.select(F.explode(F.array_distinct("hashes")).alias("hash"), F.lit(1).cast("bigint").alias("n_docs"))
        self._levels[0].append(self._store(own.where(F.col("hash").isNotNull())))
        for level, runs in enumerate(self._levels):
            if len(runs) < self._fanout:
                break
            if level + 1 == len(self._levels):
                self._levels.append([])
            self._levels[level + 1].append(self._store(reduce(DataFrame.unionByName, runs)))
            self._levels[level] = []

    def merged(self) -> DataFrame:
        """All runs as one, to be saved for the next job."""
        runs = [run for level in self._levels for run in level] + self._oldest
        return runs[0] if len(runs) == 1 else self._store(reduce(DataFrame.unionByName, runs))


def _without(lines: Column, dropped: Column) -> Column:
    """The array without the elements at the given ascending positions.

    Takes the stretches between dropped positions, so the cost stays linear in long documents.
    """
    def stretch(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_lines(docs: DataFrame, hashed: DataFrame, runs: DataFrame, work: Workspace, min_docs: int) -> DataFrame:
    """Documents without the lines that ``runs`` hold for at least ``min_docs`` documents.

    ``hashed`` holds :func:`hashed_lines` of the same documents.
    """
    frequent = work.write(runs.where(F.col("n_docs") >= min_docs).select("hash"))
    found = hashed.select("doc_id", "text_key", F.posexplode("hashes").alias("line", "hash")).join(frequent, "hash", "left_semi")
    dropped = materialize(found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("_dropped")))
    d = dropped.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_dropped")
    # Hashing the short lists of positions spares a sort of the texts, and runs alike at every size.
    d = d.hint("shuffle_hash")
    joined = docs.join(d, docs["doc_id"].eqNullSafe(d["_id"]) & (text_key(docs["text"]) == d["_key"]), "left")
    # One-element arrays bind the split text and the positions, which are then computed once for each row.
    dropped_lines = F.coalesce("_dropped", F.array().cast("array<int>"))
    result = F.transform(F.array(_lines(docs["text"])), lambda lines: F.transform(F.array(dropped_lines), lambda gone: F.struct(
        F.array_join(_without(lines, gone), "\n").alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"), F.size(gone).cast("bigint").alias("n_dropped")))[0])[0]
    own = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(*own, F.inline(F.array(result)))


def drop_repeated_lines(docs: DataFrame, *, min_docs: int = 10, min_chars: int = 1, batches: int = 4) -> DataFrame:
    """Documents without the lines that stand in at least ``min_docs`` documents of the table.

    Lines are compared without outer white space and without the case of A-Z;
    those of fewer than ``min_chars`` characters stay.  Returns every row with
    its other columns, the kept lines as ``text``, and ``n_lines`` (before)
    and ``n_dropped``, which replace input columns of these names.  A null
    text is one empty line, a text that loses all lines becomes empty, each
    repeated row counts as a document, and rows with a null id are treated
    alike.
    """
    with Workspace(docs.sparkSession, "line-runs") as work:
        batch = F.pmod(F.col("text_key"), F.lit(batches)).alias("batch")
        hashed = work.write(hashed_lines(docs, min_chars).select("*", batch), "batch")
        runs = LineRuns(work)
        for number in range(batches):
            runs.add(hashed.where(F.col("batch") == number))
        return drop_lines(docs, hashed, runs.merged(), work, min_docs)
