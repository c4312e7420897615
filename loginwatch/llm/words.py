"""Vectorised word hashing: all words of a batch of texts as 64-bit numbers.

A word is a run of bytes between separators in the text's UTF-8 form.  Its
hash is a polynomial in its bytes modulo 2**64, taken from running sums over
the whole batch, so the cost is a few array operations for each byte and no
Python object for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BATCH_BYTES = 1 << 20

_LOWER = bytes(range(256)).lower()
# Translation tables: every separator turned into a space and, except in CASED, A-Z lower-cased.
ALPHANUMERIC = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in _LOWER)
SPACED = bytes(32 if c == 32 or 9 <= c <= 13 else c for c in _LOWER)
CASED = bytes(32 if 9 <= c <= 13 else c for c in range(256))

_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size-1) modulo 2**64, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 2 * _BATCH_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Words of several texts: hashes, the number of words of each text, and where words stand in ``data``."""

    hashes: np.ndarray
    counts: np.ndarray
    data: bytes
    first: np.ndarray
    end: np.ndarray


def split_words(texts: list[bytes], table: bytes) -> Words:
    """Words of UTF-8 texts after translation by ``table``, where a space separates."""
    joined = b" ".join([b"", *texts, b""]).translate(table)
    data = np.frombuffer(joined, dtype=np.uint8)
    edges = np.flatnonzero(np.diff((data != 32).view(np.int8))) + 1
    first, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * _power(_INVERSE, len(data))[first])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(hashes, np.diff(np.searchsorted(first, text_ends), prepend=0), joined, first, end)


def batches(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in batches of about a megabyte; null is empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.encode("utf-8", "replace") if text else b"")
        size += len(batch[-1])
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def hash_words(texts: list[str | None], table: bytes) -> Iterator[np.ndarray]:
    """For each text, in order, the hashes of its words; none for null."""
    for batch in batches(texts):
        words = split_words(batch, table)
        yield from np.split(words.hashes, np.cumsum(words.counts)[:-1])
