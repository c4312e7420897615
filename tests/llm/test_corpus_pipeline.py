"""The whole pipeline over a small made-up corpus with a known outcome for every document."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder):
    draw = random.Random(7)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n)]
    passage = words(20)
    rows = [(i, " ".join(words(80)) + ("\nSubscribe now" if i < 20 else ""), "en", "s", 1) for i in range(60)]
    rows += [(100 + i, " ".join(w + "###" for w in words(80)), "en", "s", 1) for i in range(30)]
    rows += [(200, rows[5][1] + " tail", None, None, None), (201, rows[6][1], "en", "s", 1), rows[7],
             (202, " ".join(words(30) + passage + words(30)), "en", "s", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] < 100 or r[0] >= 200)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_own_columns_odd_rows_and_empty_tables(spark, tmp_path):
    """Columns named like those of the operators come out unchanged; null, empty and long texts pass."""
    write_corpus(spark, tmp_path)
    odd = spark.createDataFrame([(300, None, None, None, None), (301, "", "", "", 0), (None, "no id but some words", "en", "s", 1), (302, "long words " * 40_000, "en", "s", 1)], DOCS)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").union(odd)
    docs = docs.selectExpr("*", "doc_id * 2 as n_lines", "'mine' as Score", "doc_id + 1 as n_dropped")
    for table in (docs, docs.limit(0)):
        left = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, str(tmp_path)).persist()
            assert left.columns == docs.columns, name
            assert all(r.Score == "mine" and (r.doc_id is None or (r.n_lines, r.n_dropped) == (2 * r.doc_id, r.doc_id + 1)) for r in left.collect())
        assert corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path)).count() >= left.count() > -1
        assert bool(left.count()) == (table is docs)


def test_stages(spark, tmp_path):
    write_corpus(spark, tmp_path)
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == left[1] == sorted([*range(60), 7, 200, 201, 202])
    assert left[2] == [*range(60), 202] and left[3] == [*range(60)]
    assert not any("Subscribe" in r.text or r.n_chars != len(r.text) for r in docs.collect())
    batches = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in batches) == [*range(60)]
