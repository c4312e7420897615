"""Token ids of a corpus in bit-plane files, and the way back.

Documents are sorted by id across the files; each ends with an end id.  The
ids of a file are cut into blocks of fixed size.  A block is transposed into
byte planes (all lowest bytes, then all second bytes, ...), where the upper
planes are nearly constant, and each plane is compressed with zstandard.

A file is a Parquet part whose rows are blocks.  Beside the planes a row
holds the chunk index: the number of its first id, and which documents end in
it and where, so any stretch of ids can be read without the others.

Tokenizers that drop white space encode every word by itself.  Each Python
worker therefore encodes a word once and looks it up afterwards, by its 64-bit hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loginwatch.llm.words import CASED, batches, split_words
from loginwatch.sources.materialize import write_and_read

BLOCK_IDS = 1 << 17
# The tokenizer's preparation only lower-cases plain letters, so its model can encode them at once.
# Other words keep their case: special tokens and the composition of accents depend on it.
_PLAIN = re.compile("([A-Za-z]+)([.,]?)")
_SLOT_BITS = 22
_CACHE_IDS = 1 << 24

_FILE_SCHEMA = "file int, block int, first bigint, n_ids int, planes array<binary>, doc_ids array<bigint>, ends array<bigint>"
_DOC_SCHEMA = "file int, doc_id bigint, start bigint, ids binary"


class WordEncoder:
    """Encodes whole texts with a tokenizer that lower-cases and drops white space.

    Known words stand in a table of fixed size at one of two slots that their hash
    names.  A newer word may take a slot over; the older one is then encoded again when it returns.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._signs = {sign: self._tokenizer.encode(sign, add_special_tokens=False).ids for sign in ["", ".", ","]}
        self._clear()

    def _clear(self) -> None:
        slots = 1 << _SLOT_BITS
        self._hashes = np.zeros(slots, np.uint64)
        self._first, self._length = np.zeros(slots, np.int32), np.zeros(slots, np.int32)
        self._ids, self._used = np.zeros(_CACHE_IDS // 8, np.uint32), 0

    def _encode_together(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Ids of words encoded as one text, and how many are each word's, by where they stand in it."""
        text = "\n".join(words)
        starts = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 10) + 1
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        owner = np.searchsorted(starts, np.fromiter((o[0] for o in encoded.offsets), np.int64, len(encoded)), side="right")
        return encoded.ids, np.bincount(owner, minlength=len(words))[:len(words)]

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words; returns where the ids of each begin and how many they are."""
        matches = [_PLAIN.fullmatch(w) for w in words]
        tokenize = self._tokenizer.model.tokenize
        plain = [[t.id for t in tokenize(m[1].lower())] + self._signs[m[2]] for m in matches if m]
        others, sizes = self._encode_together([w for w, m in zip(words, matches) if not m])
        order = np.argsort([m is None for m in matches], kind="stable")
        first, length = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        length[order] = [*map(len, plain), *sizes]
        ends = self._used + np.cumsum(length[order])
        first[order] = ends - length[order]
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(ends[-1], np.uint32)])
        self._ids[self._used:ends[-1]] = [*chain.from_iterable(plain), *others]
        self._used = int(ends[-1])
        return first, length

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order."""
        for batch in batches(texts):
            if self._used > _CACHE_IDS:
                self._clear()
            words = split_words(batch, CASED)
            slot, other = words.hashes >> np.uint64(64 - _SLOT_BITS), words.hashes & np.uint64((1 << _SLOT_BITS) - 1)
            slot = np.where(self._hashes[slot] == words.hashes, slot, other)
            first, length = self._first[slot], self._length[slot]
            new = np.flatnonzero(self._hashes[slot] != words.hashes)
            if len(new):
                _, at, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
                at = new[at]
                own = self._learn([words.data[a:b].decode() for a, b in zip(words.first[at].tolist(), words.end[at].tolist())])
                first[new], length[new] = own[0][which], own[1][which]
                # Of several new words for one slot, the same one must fill all three columns.
                slot = words.hashes[at] >> np.uint64(64 - _SLOT_BITS)
                taken, last = np.unique(np.where(self._hashes[slot] == 0, slot, other[at]), return_index=True)
                self._hashes[taken], self._first[taken], self._length[taken] = words.hashes[at[last]], own[0][last], own[1][last]
            ends = np.cumsum(length, dtype=np.int64)
            ids = self._ids[np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
            text_ends = np.concatenate([[0], ends])[np.cumsum(words.counts)]
            yield from np.split(ids, text_ends[:-1])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return WordEncoder(path)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of 32-bit ids, lowest first."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p), dtype=np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


def _encode_file(tokenizer: str, end_id: int):
    """Task function: the blocks of one file, from documents in the order of their ids."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, encoder = TaskContext.get().partitionId(), _encoder(tokenizer)
        waiting, size, total, block, first, doc_ids, ends = [], 0, 0, 0, 0, [], []

        def row(ids: np.ndarray) -> pd.DataFrame:
            inside = int(np.searchsorted(ends, first + len(ids), side="right"))
            out = pd.DataFrame({"file": [file], "block": [block], "first": [first], "n_ids": [len(ids)], "planes": [to_planes(ids)],
                                "doc_ids": [doc_ids[:inside]], "ends": [ends[:inside]]})
            del doc_ids[:inside], ends[:inside]
            return out

        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"], encoder.encode(frame["text"].tolist())):
                waiting += [ids, np.array([end_id], dtype=np.uint32)]
                size += len(ids) + 1
                total += len(ids) + 1
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ends.append(total)
                if size >= BLOCK_IDS:
                    joined = np.concatenate(waiting)
                    while len(joined) >= BLOCK_IDS:
                        yield row(joined[:BLOCK_IDS])
                        joined, block, first = joined[BLOCK_IDS:], block + 1, first + BLOCK_IDS
                    waiting, size = [joined], len(joined)
        if size:
            yield row(np.concatenate(waiting))
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int) -> DataFrame:
    """Encode whole texts with the tokenizer file and write them to ``path``; returns the blocks.

    A null or empty text gives the end id alone.  Repeated rows are each
    written, rows with equal ids in any order, and null ids come first.  Other
    columns are ignored.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_and_read(ordered.mapInPandas(_encode_file(tokenizer, end_id), _FILE_SCHEMA), path)


def _decode_files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents from blocks in order; a document may go on over several blocks."""
    parts: list[np.ndarray] = []
    for frame in frames:
        for b in frame.itertuples():
            ids = from_planes(b.planes)
            cuts = np.asarray(b.ends, dtype=np.int64) - b.first
            pieces = np.split(ids, cuts)
            found = []
            for piece in pieces[:-1]:
                found.append(np.concatenate([*parts, piece]).tobytes())
                parts = []
            if len(pieces[-1]):
                parts.append(pieces[-1])
            if found:
                sizes = np.array([len(f) // 4 for f in found])
                yield pd.DataFrame({"file": b.file, "doc_id": pd.array(b.doc_ids, dtype="Int64"), "start": b.ends - sizes, "ids": found})


def read_token_files(blocks: DataFrame, *columns: str | Column) -> DataFrame:
    """Per document: doc_id, start (number of ids before it in all files) and ``columns``.

    These are computed from ``ids``, the document's ids as little-endian
    32-bit numbers, which by default are returned themselves.
    """
    sizes = blocks.groupBy("file").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    docs = blocks.repartition("file").sortWithinPartitions("file", "block").mapInPandas(_decode_files, _DOC_SCHEMA)
    wanted = docs.select("file", "doc_id", "start", *(columns or ["ids"]))
    return wanted.join(before, "file").withColumn("start", F.col("start") + F.col("before")).drop("file", "before")
