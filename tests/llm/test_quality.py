"""Held-out accuracy on made-up texts, and scores that read whole texts."""

import random

import numpy as np

from loginwatch.llm import quality

SCHEMA = "doc_id long, text string, score string, quality int"


def made_up_text(draw, good, n):
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n)]
    return " ".join(words) + "." if good else " ".join(w + draw.choice(["###", "$$", "!!"]) for w in words)


def test_held_out_accuracy(spark):
    draw = random.Random(1)
    rows = [(i, made_up_text(draw, i % 4 > 0, draw.choice([5, 60, 900])), "clash", int(i % 4 > 0)) for i in range(700)]
    odd = [(None, "null id ok", "", None), (900, None, "", 1), (901, "", "", None), rows[3]]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    labels = docs.where("doc_id < 400 or doc_id = 900").select("doc_id", "quality")
    found = quality.score_quality(docs, quality.fit(docs, labels, sample=350)).collect()
    assert len(found) == len(rows) + len(odd)
    tested = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in tested) >= 0.97 * len(tested)
    empty = {r.score for r in found if not r.text}
    assert len(empty) == 1 and all(0 <= r.score <= 1 for r in found)


def test_score_reads_the_whole_text_alone():
    draw = random.Random(2)
    texts = [made_up_text(draw, i % 2, draw.choice([1, 20, 300])) for i in range(80)]
    network = quality.train_network(texts, [i % 2 for i in range(80)])
    together = quality.score_texts(network, texts)
    assert np.allclose(together, [quality.score_texts(network, [t])[0] for t in texts], atol=1e-5)
    long = "plain words " * 50_000
    assert quality.score_texts(network, [long])[0] > quality.score_texts(network, [long + "w### x$$ y!! " * 50_000])[0] + 0.01


def test_gradients_match_differences():
    draw = np.random.default_rng(3)
    network = quality.Network(draw.normal(0, 1, (quality.WIDTH, 256, quality.FILTERS)), draw.normal(0, 1, quality.FILTERS),
                              draw.normal(0, 0.1, quality.FILTERS), np.array(0.1))
    texts, labels = [b"some text" * 20, b"other"], np.array([1.0, 0.0])

    def loss(n):
        data, chunks = quality._lay_out(texts)
        top = np.maximum(n.answers(data).reshape(-1, quality.CHUNK, quality.FILTERS).max(axis=1) + n.bias, 0)
        p = n.probability(np.add.reduceat(top, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None])
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
    slopes = quality._gradients(network, texts, labels)
    for part, where in ((0, (2, ord("t"), 3)), (1, (4,)), (2, (5,)), (3, ())):
        moved = [np.array(p) for p in network]
        moved[part][where] += 1e-5
        assert abs((loss(quality.Network(*moved)) - loss(network)) / 1e-5 - np.asarray(slopes[part])[where]) < 1e-4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    network = quality.fit(docs, docs.select("doc_id", "quality"))
    assert quality.score_quality(docs, network).count() == 0
    assert 0.2 < quality.score_texts(network, ["text"])[0] < 0.8
