"""Interpolated modified Kneser-Ney language model: counted in Spark, stored as sorted hash arrays, mapped by workers.

Training.  Every task counts the n-grams of its documents a few million words
at a time and sends them, packed, to the part of the model that their hash
falls in.  Each part is merged and written as one file: sorted n-gram hashes,
then their counts.  From its distinct n-grams come the continuation counts of
the words after the first and the totals of the words before the last, which
make the next lower order in the same way.

Scoring.  Workers map these files into memory and look up the n-grams of whole
texts in sorted order, so that they touch only the pages that hold them.
Documents are not shuffled.

Words are 48-bit hashes; n-grams are 64-bit ones.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginwatch.llm.words import SPACED, hash_words, mix
from loginwatch.sources.materialize import Workspace, new_folder

BEGIN, END = 1, 2  # in place of word hashes, which are greater
WORD_BYTES = 6
COUNTED_WORDS = 2_000_000  # counted at once
SCORED_CHARS = 4_000_000  # looked up at once
PART_BYTES = 16_000_000  # text for each part of the model

# What is known of an n-gram: how often it counts, how often it occurs, and as the words before
# another one the sum of counts and the number of words that follow once, twice and more often.
COUNT, TOTAL, FOLLOWING, ONCE, TWICE, MORE = range(6)
_GRAMS = "part int, words binary, counts binary, file string, summary array<double>"


class Level(NamedTuple):
    """All n-grams of one length: files in the order of their hashes, columns of counts, discounts."""

    files: list[str]
    columns: int
    discounts: tuple[float, float, float]


class Model(NamedTuple):
    """``levels`` by length from 1; ``start`` holds FOLLOWING to MORE of the empty context."""

    levels: list[Level]
    start: list[float]
    n_words: int
    n_tokens: int


# N-grams --------------------------------------------------------------------

def token_grams(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """One row for each token, with the ``order`` - 1 tokens before it; the number of tokens of each text."""
    pieces, counts = [np.empty(0, np.uint64)], []
    begin, end = np.full(order - 1, BEGIN, np.uint64), np.array([END], np.uint64)
    for words in hash_words(texts, SPACED):
        pieces += [begin, np.maximum(words >> np.uint64(64 - 8 * WORD_BYTES), np.uint64(END + 1)), end]
        counts.append(len(words) + 1)
    stream = np.concatenate(pieces)
    if not counts:
        return np.empty((0, order), np.uint64), np.array(counts, dtype=np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(stream, order)
    return rows[rows[:, -1] != BEGIN], np.array(counts)


def gram_hash(words: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(words), np.uint64)
    for column in words.T:
        hashes = mix(hashes + column)
    return hashes


def _merge(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams by ascending hash, and the sums of their counts."""
    hashes = gram_hash(words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    if not len(firsts):
        return hashes, words, counts
    return hashes[firsts], words[order[firsts]], np.add.reduceat(counts[order], firsts, axis=0)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _packed(words: np.ndarray, counts: np.ndarray, parts: int) -> pd.DataFrame:
    """Rows for the parts that the distinct n-grams belong to."""
    hashes, words, counts = _merge(words, counts)
    part = _part(hashes, parts)
    # N-grams with one first word side by side, and their bytes in planes, take less room on the way.
    order = np.lexsort((words[:, 0], part))
    part, words, counts = part[order], words[order], counts[order]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[:len(part)])
    ends = [*cuts[1:], len(part)]
    short = np.ascontiguousarray(words, dtype="<u8").view(np.uint8).reshape(*words.shape, 8)[:, :, :WORD_BYTES]
    return pd.DataFrame({
        "part": part[cuts].astype(np.int32), "words": [short[a:b].transpose(1, 2, 0).tobytes() for a, b in zip(cuts, ends)],
        "counts": [counts[a:b].tobytes() for a, b in zip(cuts, ends)], "file": None, "summary": None})


def _unpacked(words: bytes, counts: bytes, length: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    short = np.frombuffer(words, np.uint8).reshape(length, WORD_BYTES, -1).transpose(2, 0, 1)
    full = np.zeros((len(short), length, 8), np.uint8)
    full[:, :, :WORD_BYTES] = short
    return full.view("<u8")[:, :, 0], np.frombuffer(counts, _type(columns)).reshape(-1, columns)


def _type(columns: int):
    """The longest n-grams have one count, which above 16 million is kept to seven digits."""
    return np.float32 if columns == 1 else np.float64


# Training -------------------------------------------------------------------

def _counter(order: int, parts: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in frames:
            for texts in _chunks(frame["text"].tolist()):
                grams, _ = token_grams(texts, order)
                waiting.append(grams)
                size += len(grams)
                if size >= COUNTED_WORDS:
                    yield _packed(np.concatenate(waiting), np.ones((size, 1), _type(1)), parts)
                    waiting, size = [], 0
        if size:
            yield _packed(np.concatenate(waiting), np.ones((size, 1), _type(1)), parts)
    return count


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in groups of bounded length; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > SCORED_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def _shorter(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What distinct n-grams tell of those one word shorter."""
    seen = counts[:, COUNT] > 0
    words, counts = words[seen], counts[seen].astype(np.float64)
    count, total = counts[:, COUNT], counts[:, TOTAL if counts.shape[1] > 1 else COUNT]
    last, first = np.zeros((2, len(words), 6))
    last[:, COUNT], last[:, TOTAL] = 1, total
    first[:, FOLLOWING], first[:, ONCE], first[:, TWICE], first[:, MORE] = count, count == 1, count == 2, count > 2
    return np.concatenate([words[:, 1:], words[:, :-1]]), np.concatenate([last, first])


def _builder(folder: str, length: int, columns: int, parts: int):
    """Task function that merges the n-grams of each part, writes its file and passes on what the next order needs."""
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        received = defaultdict(list)
        for frame in frames:
            for part, words, counts in zip(frame["part"], frame["words"], frame["counts"]):
                received[part].append(_unpacked(words, counts, length, columns))
        for part, pieces in received.items():
            hashes, words, counts = _merge(*map(np.concatenate, zip(*pieces)))
            # An attempt that is repeated writes a file of its own; only the names that a finished task returns are used.
            path = f"{folder}/{length}-{part}-{uuid.uuid4().hex}"
            system, name = fs.FileSystem.from_uri(path)
            with system.open_output_stream(name) as out:
                out.write(hashes.tobytes())
                out.write(counts.tobytes())
            count = counts[:, COUNT].astype(np.float64)
            summary = [*((count == n).sum() for n in (1, 2, 3, 4)), (count > 2).sum(), count.sum(), (count > 0).sum(), counts[:, min(TOTAL, columns - 1)].sum()]
            yield pd.DataFrame({"part": [part], "words": None, "counts": None, "file": path, "summary": [[float(s) for s in summary]]})
            if length > 1:
                yield _packed(*_shorter(words, counts), parts)
    return build


def discounts(once: float, twice: float, thrice: float, four: float) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from how many n-grams count 1, 2, 3 and 4 times."""
    if not (once and twice and thrice):
        return 0.5, 0.75, 0.9
    share = once / (once + 2 * twice)
    found = 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice
    return tuple(min(max(d, 0.1), float(n)) for n, d in enumerate(found, 1))  # never zero, so that every token stays possible


def train(docs: DataFrame, *, order: int = 2) -> Model:
    """Count all texts of ``docs``; the model's files stay until the session ends.

    Null texts count as empty, repeated rows count each, and other columns are
    ignored.  A model of no documents gives every token the same probability.
    """
    spark = docs.sparkSession
    docs = docs.select("text")
    parts = math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / PART_BYTES)
    folder, levels, summary = new_folder(spark, "language-model"), [], np.zeros(8)
    with Workspace(spark, "n-grams") as work:
        grams = docs.mapInPandas(_counter(order, parts), _GRAMS)
        for length in range(order, 0, -1):
            columns = 1 if length == order else 6
            built = work.write(grams.repartitionById(parts, F.col("part")).mapInPandas(_builder(folder, length, columns, parts), _GRAMS))
            files = sorted(built.where("file is not null").select("part", "file", "summary").collect())
            summary = np.sum([np.zeros(8), *(r.summary for r in files)], axis=0)
            known = {r.part: r.file for r in files}
            levels.insert(0, Level([known.get(p) for p in range(parts)], columns, discounts(*summary[:4].tolist())))
            grams = built.where("file is null")
    once, twice, _, _, more, counted, n_words, n_tokens = summary.tolist()
    return Model(levels, [counted, once, twice, more], int(n_words), int(n_tokens))


# Scoring --------------------------------------------------------------------

def _mapped(path: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of one file; one on remote storage is first copied to a nameless local file."""
    system, name = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(name, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(name) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = len(data) // (8 + columns * np.dtype(_type(columns)).itemsize)
    return data[:8 * size].view(np.uint64), data[8 * size:].view(_type(columns)).reshape(size, columns)


class _Reader:
    """Looks up n-grams of one length in the mapped files."""

    def __init__(self, level: Level):
        self.level, self.open = level, {}

    def find(self, words: np.ndarray) -> np.ndarray:
        """Counts of each n-gram, zeros for unknown ones."""
        hashes, back = np.unique(gram_hash(words), return_inverse=True)
        found = np.zeros((len(hashes), self.level.columns))
        ends = np.searchsorted(_part(hashes, len(self.level.files)), np.arange(len(self.level.files) + 1))
        for part, path in enumerate(self.level.files):
            own = slice(ends[part], ends[part + 1])
            if path is None or own.start == own.stop:
                continue
            if part not in self.open:
                self.open[part] = _mapped(path, self.level.columns)
            keys, counts = self.open[part]
            at = np.minimum(np.searchsorted(keys, hashes[own]), len(keys) - 1)
            found[own] = np.where((keys[at] == hashes[own])[:, None], counts[at], 0)
        return found[back]


def _discounted(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0, *off])[np.minimum(counts, 3).astype(np.int64)], 0)


def token_probabilities(model: Model, readers: list[_Reader], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its last token's probability after the others, and how often that token occurs in training."""
    order = len(model.levels)
    probability = np.full(len(grams), 1 / (model.n_words + 1))
    context, occurs = np.broadcast_to([0, 0, *model.start], (len(grams), 6)), None
    for length in range(1, order + 1):
        own = readers[length - 1].find(grams[:, order - length:])
        if occurs is None:
            occurs = own[:, min(TOTAL, own.shape[1] - 1)]
        off = model.levels[length - 1].discounts
        following = np.maximum(context[:, FOLLOWING], 1)
        left = np.where(context[:, FOLLOWING] > 0, context[:, ONCE:] @ np.array(off) / following, 1)
        probability = _discounted(own[:, COUNT], off) / following + left * probability
        if length < order:
            context = readers[length - 1].find(grams[:, order - length - 1:-1])
    return probability, occurs


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lm_tokens``, ``lm_known``, ``lm_base`` and ``lm_score``, which replace columns of these names.

    ``lm_tokens`` counts the words and the end of the text, ``lm_known`` those
    that occur in training.  ``lm_score`` is the log10 probability of the
    text, ``lm_base`` that under single words with half a count added; the
    perplexity is 10 ** (-lm_score / lm_tokens).  Null texts count as empty:
    one token, the end.
    """
    names = ["lm_tokens", "lm_known", "lm_base", "lm_score"]
    docs = docs.select(*[c for c in docs.columns if c not in names])
    types = [T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [_Reader(level) for level in model.levels]
        for batch in batches:
            done = 0
            for texts in _chunks(batch["text"].to_pylist()):
                grams, counts = token_grams(texts, len(model.levels))
                probability, occurs = token_probabilities(model, readers, grams)
                base = np.log10((occurs + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
                firsts = np.cumsum(counts) - counts
                values = [counts, np.add.reduceat((occurs > 0).astype(np.int64), firsts), np.add.reduceat(base, firsts), np.add.reduceat(np.log10(probability), firsts)]
                part = batch.slice(done, len(texts))
                done += len(texts)
                for name, value in zip(names, values):
                    part = part.append_column(name, pa.array(value))
                yield part
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *map(T.StructField, names, types)]))
