"""Bucket boundaries against all choices, and batches that hold every byte once."""

import itertools
import random
from collections import defaultdict

from loginwatch.llm import packing

SCHEMA = "doc_id long, text string, batch string, start int"


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


def test_boundaries_are_optimal():
    draw = random.Random(0)
    for _ in range(40):
        histogram = {draw.randint(1, 60): draw.randint(1, 9) for _ in range(draw.randint(1, 9))}
        for k in (1, 2, 3, 12):
            found = packing.best_boundaries(histogram, k)
            choices = [c + (max(histogram),) for c in itertools.combinations(sorted(histogram)[:-1], min(k, len(histogram)) - 1)]
            assert len(found) <= k and padding(histogram, found) == min(padding(histogram, c) for c in choices)


def test_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    draw = random.Random(1)
    rows = [(i, "é" * draw.choice([0, 1, 5, 40, 333]), "clash", 1) for i in range(300)] + [(5, None, "", 1), (None, "x", "", 1), (9, "twice", "", 1), (9, "twice", "", 1)]
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), max_length=100, buckets=4, batch_tokens=500).collect()
    assert sum(r.n_tokens for r in found) == sum(len((t or "").encode()) + 1 for _, t, *_ in rows)
    covered, batches = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in found:
        covered[r.doc_id, r.text_key].append((r.start, r.n_tokens))
        batches[r.bucket_length][r.batch].append(r.slot)
        assert r.n_tokens <= r.bucket_length
    for parts in covered.values():
        at = 0
        for start, size in sorted(set(parts)):
            assert start == at
            at += size
    for length, own in batches.items():
        room = max(1, 500 // length)
        assert sorted(own) == list(range(len(own)))
        for number, slots in own.items():
            assert sorted(slots) == list(range(len(slots))) and (len(slots) == room or number == len(own) - 1 and len(slots) < room)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0
