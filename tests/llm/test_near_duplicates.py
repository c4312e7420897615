"""Components of similar documents against a comparison of all pairs of made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginwatch.llm import near_duplicates
from loginwatch.operators.components import connected
from loginwatch.sources.materialize import Workspace

SCHEMA = "doc_id long, text string, node string, tiles int"


def ngrams(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(str.maketrans("\t\n\x0b\x0c\r", " " * 5)).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, n, percent):
    sets = [ngrams(r[1], n) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(root(i), []).append(r[0])
    low = {k: min((i for i in ids if i is not None), default=None) for k, ids in groups.items()}
    return sorted(((r[0], len(sets[i]), low[root(i)]) for i, r in enumerate(rows)), key=repr)


def made_up_rows():
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "The"]
    rows, passage = [], draw.choices(vocabulary, k=40)
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([3, 12, 60, 130])) + (passage if draw.random() < 0.4 else [])
        for _ in range(draw.choice([1, 2, 25])):
            text = list(base)
            for _ in range(draw.randint(0, max(1, len(text) // 40))):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            rows.append((len(rows) * 3 + 5, draw.choice([" ", "\n", "  "]).join(text).upper(), "clash", 1))
    rows += [(1, None, "", 1), (2, "", "", 1), (3, " \t", "", 1), (4, "one", "", 1), (900, "ONE", "", 1), rows[7], (None, rows[9][1], "", 1),
             (None, "alone here", "", 1), (901, "a b c d e f g h", "", 1), (902, "a b c d e f g h h", "", 1)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [500, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_rows()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), words=4, percent=85).collect()
    assert sorted(((r.doc_id, r.n_ngrams, r.component_id) for r in found), key=repr) == brute(rows, 4, 85)


def test_large_group_of_differing_copies(spark, monkeypatch):
    """Each text differs from one made-up base; some only link through others, and some with none."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "SHARED", 3)
    draw = random.Random(4)
    base, rows = [f"w{i}" for i in range(100)], []
    for i in range(400):
        text = list(base)
        for _ in range(draw.choice([1, 1, 2, 3, 5])):
            text[draw.randrange(100)] = f"x{draw.randrange(3)}"
        rows.append((i, " ".join(text), "", 1))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), words=4, percent=85).collect()
    expected = brute(rows, 4, 85)
    assert sorted(((r.doc_id, r.n_ngrams, r.component_id) for r in found), key=repr) == expected
    assert len({r[2] for r in expected}) > 1


def test_blocks_follow_the_size_of_a_tile(spark):
    def tiles(n):
        return spark.range(n).selectExpr("7L as tile", "id as node", f"{n}L as size")
    for n in (20_000, 80_000):
        assert near_duplicates.first_blocks(tiles(n)).count() < 1.1 * n
        joined = spark.range(n).selectExpr("id as node", "if(id < 100, id, 100L) as component")
        assert near_duplicates.open_blocks(tiles(n), joined).count() <= 1.2 * n
        assert near_duplicates.open_blocks(tiles(n), joined.withColumn("component", F.lit(0))).isEmpty()


def test_open_blocks_hold_every_open_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    component = {i: 0 if i < 40 else 40 + i % 4 for i in range(60)}
    tiles = spark.range(60).selectExpr("7L as tile", "id as node", "60L as size")
    blocks = {}
    for r in near_duplicates.open_blocks(tiles, spark.createDataFrame(list(component.items()), "node long, component long")).collect():
        blocks.setdefault(r.block, []).append(r.node)
    met = {(a, b) for nodes in blocks.values() for a in nodes for b in nodes}
    assert all((a, b) in met for a in component for b in component if component[a] != component[b])


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(199)] + [(500, 501), (502, 501)]
    with Workspace(spark) as work:
        found = {r.node: r.component for r in connected(work, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500, 502: 500}


def test_overlaps():
    draw = np.random.default_rng(0)
    sets = [np.unique(draw.integers(0, 400, 300)) for _ in range(30)]
    assert (near_duplicates.overlaps(sets) == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]).all()
