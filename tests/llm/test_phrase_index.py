"""Phrase and proximity search against a brute-force scan of made-up texts."""

import random
import re
import tracemalloc
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loginwatch.llm import phrase_index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, item_id string"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(docs, items, n):
    out = []
    for doc_id, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(n, len(w))
            grams = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    found.add("" if item_id is None else str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    vocabulary = ["the", "Of", "été", "ÉTÉ", "a1", "x", "und", "straße", "日本", "no"]
    text = lambda n: draw.choice([" ", "-", ", "]).join(draw.choices(vocabulary, k=n))
    items = [(i, text(draw.randint(1, 9))) for i in range(12)] + [(None, text(5)), (3, text(6)), (50, None), (51, "?!"), (0, "the of")]
    docs = [(i, text(draw.choice([0, 3, 40, 300])), "clash") for i in range(60)]
    docs += [(100, None, None), (101, "", "x"), (None, text(50), "x"), (7, text(30), "x"), docs[5], docs[5]]
    return docs, items


def test_matches_brute_force(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", 150)
    monkeypatch.setattr(phrase_index, "PART_STARTS", 20)
    found = phrase_index.contamination(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in found), key=repr) == brute(docs, items, 4)


def test_proximity(spark):
    docs = spark.createDataFrame(
        [(1, "red one two blue three green", ""), (2, "red one two three four five blue green", ""), (3, "green red", ""), (4, "blue", "")], DOCS)
    items = spark.createDataFrame([(9, "blue green red")], "item_id long, text string")
    index = phrase_index.materialize(phrase_index.build_index(docs))
    near = lambda slack: {r.doc_id for r in phrase_index.search_index(index, items, slack=slack)
                          .join(phrase_index.indexed_documents(index), ["segment", "doc_no"]).collect()}
    assert near(3) == {1}
    assert near(7) == {1, 2}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b", "")], DOCS)
    assert [(r.n_words, r.n_hit) for r in phrase_index.contamination(one, items).collect()] == [(2, 0)]


def test_shared_preambles_take_no_more_memory():
    """Items made up for this test all begin with the same instructions, which thousands of documents hold."""
    preamble = " ".join(f"instruction{i}" for i in range(30))
    texts = [f"{preamble} d{i}" for i in range(5000)]
    hashed = phrase_index.hash_words(texts, phrase_index.ALPHANUMERIC)
    segment = phrase_index._segment_row(0, [(i, i, words) for i, words in enumerate(hashed)])

    def search(n):
        items = SimpleNamespace(value=[(f"i{i}", f"{preamble} question {i}") for i in range(n)])
        tracemalloc.start()
        rows = covered = 0
        for found in phrase_index._searcher(items, 10, None)(iter([segment])):
            assert found["item_ids"].map(len).eq(n).all()
            rows, covered = rows + len(found), covered + found.groupby("doc_no")["hit_words"].agg(lambda w: len(set().union(*w))).max()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows >= 5000 and covered >= 30
        return peak
    assert search(1000) < 1.5 * search(10)


def test_segments_are_stored_apart(spark, monkeypatch):
    """A task holds a row group in memory, so segments must not pile up in one."""
    groups, search = [], phrase_index.search_index

    def spy(index, items, **options):
        files = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in index.inputFiles()]
        groups.extend(m.row_group(i).num_rows for m in files for i in range(m.num_row_groups))
        return search(index, items, **options)
    monkeypatch.setattr(phrase_index, "search_index", spy)
    docs = spark.range(3).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), phrase_index.SEGMENT_WORDS).alias("text"))
    items = spark.createDataFrame([("x", "other")], "item_id string, text string")
    assert phrase_index.contamination(docs, items).count() == 3
    assert groups == [1, 1, 1]
