"""Anchors against their definition, and likeness against the true share, on made-up texts."""

import random

from pyspark.sql import functions as F

from loginwatch.llm import fingerprints as fp


def test_anchors_match_their_definition(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(50)], k=n)) for n in (1, 3, 4, 5, 9, 200)] + ["", None, " \n", "a  b\tc\nd e"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    hashes = {r.w: r.h for r in rows.select(F.explode(F.split("text", "\\s+")).alias("w")).distinct().withColumn("h", F.xxhash64("w")).collect()}
    for r in rows.select("i", fp.anchors(F.col("text")).alias("a")).collect():
        h = [hashes[w] for w in (texts[r.i] or "").split()]
        runs = range(max(1, len(h) - fp.K + 1)) if h else []
        closed = [i for i in runs if len(h) < fp.K or min(h[i], h[i + fp.K - 1]) == min(h[i:i + fp.K])]
        assert [a.position for a in r.a] == (closed or list(runs))


def test_likeness_follows_the_shared_part(spark):
    draw = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([60, 300, 2000]))]
        cut = len(words) * 3 // 4
        rows.append((i, " ".join(words), " ".join(words[:cut] + [f"v{draw.randrange(5000)}" for _ in words[cut:]])))
    a, b = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    found = spark.createDataFrame(rows, "i int, a string, b string").select("i", a.alias("a"), b.alias("b"))
    near = [r[0] for r in found.select(fp.likeness(F.col("a"), F.col("b"))).collect()]
    assert all(0.5 < x < 0.95 for x in near) and abs(sum(near) / len(near) - 0.75) < 0.04
    others = found.select("i", "a").join(found.select((F.col("i") - 1).alias("i"), F.col("a").alias("b")), "i")
    assert max(r[0] for r in others.select(fp.likeness(F.col("a"), F.col("b"))).collect()) < 0.1


def test_short_passage_shared_by_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [tuple(" ".join([*(f"{side}{i}w{j}" for j in range(5000)), passage]) for side in "ab") for i in range(10)]
    texts = spark.createDataFrame(rows, "a string, b string")
    near = [r[0] for r in texts.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))).collect()]
    assert all(0.005 < x < 0.02 for x in near)


def test_texts_without_words(spark):
    rows = spark.createDataFrame([(None, ""), ("", "a"), ("a", "a")], "a string, b string")
    assert [r[0] for r in rows.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))).collect()] == [1.0, 0.0, 1.0]


def test_passages_stand_where_the_texts_agree(spark):
    """Made-up texts: two passages of the first stand in the second in reverse order."""
    def words(name, n):
        return [f"{name}{i}" for i in range(n)]
    a = words("a", 50) + words("p", 80) + words("b", 30) + words("q", 60)
    b = words("q", 60) + words("c", 45) + words("p", 80)
    rows = spark.createDataFrame([(" ".join(a), " ".join(b)), ("x " * 90, "x " * 80), ("", "a b c d e"), (None, None), ("one two", "one two")], "a string, b string")
    found = [r[0] for r in rows.select(fp.passages(fp.anchors(F.col("a")), fp.anchors(F.col("b")))).collect()]
    assert len(found[0]) == 2 and found[1:4] == [[], [], []] and len(found[4]) == 1
    for p, whole in zip(found[0], (80, 60)):
        assert a[p.start:p.start + p.n_words] == b[p.other_start:p.other_start + p.n_words] and whole - 20 < p.n_words <= whole
