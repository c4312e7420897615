"""Fill-in-the-middle examples: texts cut in three at unit boundaries found with a wavelet matrix.

Every character has a class: white space or the inside of a word, the end of a
word, the end of a sentence, or a line break.  Units (characters, words,
sentences, lines) end at characters of some classes, so the number of units
before a position is a sum of ranks.  The classes of a batch of texts form one
wavelet matrix, two bit vectors with running counts, which answers ranks at
any position in constant time.  A cut after k units is found by bisection on
these counts, for all texts of the batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSIDE, WORD_END, SENTENCE_END, LINE_END = range(4)
# The classes whose characters end a unit.
UNITS = {
    "character": [INSIDE, WORD_END, SENTENCE_END, LINE_END],
    "word": [WORD_END, SENTENCE_END],
    "sentence": [SENTENCE_END, LINE_END],
    "line": [LINE_END],
}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_BATCH_CHARS = 2_000_000


def character_classes(points: np.ndarray) -> np.ndarray:
    """Class of each code point; white space and a line break end the word or sentence before them."""
    space = (points == 32) | ((points >= 9) & (points <= 13))
    closes = ~space & np.append(space[1:], True)
    classes = np.where(closes, np.where(np.isin(points, [ord(c) for c in ".!?…。！？"]), SENTENCE_END, WORD_END), INSIDE)
    classes[points == 10] = LINE_END
    return classes.astype(np.uint8)


class _Bits:
    """A bit vector with the number of ones before every 64th bit."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


class WaveletMatrix:
    """Ranks of the four classes: one bit vector for each bit of a class, the second in the order of the first."""

    def __init__(self, classes: np.ndarray):
        high = classes >= 2
        self.high, self.zeros = _Bits(high), int(np.count_nonzero(~high))
        self.low = _Bits(np.concatenate([classes[~high], classes[high]]) & 1 == 1)

    def rank(self, wanted: int, at: np.ndarray) -> np.ndarray:
        """Characters of class ``wanted`` before each position."""
        ones = self.high.ones(at)
        first, end = (self.zeros, self.zeros + ones) if wanted >= 2 else (0, at - ones)
        odd = self.low.ones(end) - self.low.ones(np.asarray(first))
        return odd if wanted & 1 else end - first - odd

    def ends(self, unit: str, at: np.ndarray) -> np.ndarray:
        """Units that end before each position."""
        return sum(self.rank(wanted, at) for wanted in UNITS[unit])

    def cut(self, unit: str, first: np.ndarray, last: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The least position from ``first`` to ``last`` with ``count`` unit ends since ``first``, else ``last``."""
        goal, low, high = self.ends(unit, first) + count, first.copy(), last.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reached = self.ends(unit, middle) >= goal
            low, high = np.where(reached | (low >= high), low, middle + 1), np.where(reached, middle, high)
        return low


def find_cuts(texts: list[str], unit: str, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of units of each text, and where its prefix and its middle end.

    Each of the two cuts comes after ``draw`` modulo (units + 1) units.
    """
    lengths = np.array([len(t) for t in texts])
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    last = np.cumsum(lengths + 1) - 1  # a line break keeps the texts apart
    first = last - lengths
    classes = character_classes(points)
    matrix = WaveletMatrix(classes)
    whole = matrix.ends(unit, last) - matrix.ends(unit, first)
    tail = (lengths > 0) & ~np.isin(classes[last - 1], UNITS[unit])
    units = whole + tail
    chosen = np.sort(draws % (units + 1)[:, None], axis=1)
    return units, np.stack([matrix.cut(unit, first, last, k) - first for k in chosen.T], axis=1)


def _batches(texts: list[str]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BATCH_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def rearrange(docs: DataFrame, *, unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with ``fim_units``, ``fim_form``, ``fim_prefix``, ``fim_middle`` and ``fim_text``, which replace columns of these names.

    ``percent`` of the texts are cut; of these ``spm_percent`` put the suffix
    first (``spm``), the others the prefix (``psm``).  Choices follow from the
    seed and doc_id alone, so a repeated run and a repeated row give the same
    example.  A text that is null, empty or holds one of the marks stays
    ``plain``, with null lengths.  A null doc_id is chosen for like any other.
    """
    names = ["fim_units", "fim_form", "fim_prefix", "fim_middle", "fim_text"]
    types = [T.LongType(), T.StringType(), T.LongType(), T.LongType(), T.StringType()]
    kept = docs.select(*[c for c in docs.columns if c not in names])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])
    schema = T.StructType([*kept.schema.fields, *map(T.StructField, names, types)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            drawn = np.array(batch[batch.num_columns - 1].to_pylist()).reshape(-1, 4)
            batch = batch.select(range(batch.num_columns - 1))
            for start, end in _batches(texts):
                units, cuts = find_cuts(texts[start:end], unit, drawn[start:end, :2])
                rows = []
                for text, n, (a, b), (_, _, third, fourth) in zip(texts[start:end], units.tolist(), cuts.tolist(), drawn[start:end].tolist()):
                    if not text or third % 100 >= percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        rows.append((n, "plain", None, None, text))
                    elif fourth % 100 < spm_percent:
                        rows.append((n, "spm", a, b - a, "".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])))
                    else:
                        rows.append((n, "psm", a, b - a, "".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])))
                part = batch.slice(start, end - start)
                for name, kind, values in zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()], zip(*rows)):
                    part = part.append_column(name, pa.array(values, kind))
                yield part
    return kept.withColumn("_draws", draws).mapInArrow(cut, schema)


def restore(text: Column, form: Column) -> Column:
    """The text that an example was made from; the marks cannot stand in a text that was cut."""
    def between(first: str, second: str) -> Column:
        start = F.locate(first, text) + len(first)
        return F.substring(text, start, F.locate(second, text) - start)
    middle = F.substring(text, F.locate(MIDDLE, text) + len(MIDDLE), F.char_length(text))
    return F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))) \
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(text)
