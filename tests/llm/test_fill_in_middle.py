"""Cuts and ranks against regular expressions on made-up texts, and an exact round trip."""

import hashlib
import random
import re

import numpy as np

from loginwatch.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, fim_form string"


def made_up_texts():
    draw = random.Random(5)
    parts = ["\n", "\n\n", "a", "wörd ", "😀", ". ", "!", " ", "\r\n", "end.\n", "<P", "\t"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(300)]
    return texts + ["", None, "no break", "\n", "a <M> b\nc", "x" * 70_000 + "\n" + "y\n" * 30_000, texts[0]]


def expected(doc_id, text, seed=7):
    text = text or ""
    h = [int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_line_cuts_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    out = fim.rearrange(spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3))
    found = out.withColumn("restored", fim.restore(out.fim_text, out.fim_form)).collect()
    assert len(found) == len(rows) + 2 and {r.fim_form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r.doc_id or 0]
        assert (r.fim_units, r.fim_form, r.fim_prefix, r.fim_middle, r.fim_text) == expected(r.doc_id, text)
        assert r.restored == (text or "")


def test_ranks_match_counts():
    draw = np.random.default_rng(1)
    for size in (1, 63, 64, 65, 1000):
        classes = draw.integers(0, 4, size).astype(np.uint8)
        matrix = fim.WaveletMatrix(classes)
        for wanted in range(4):
            assert matrix.rank(wanted, np.arange(size + 1)).tolist() == [0, *np.cumsum(classes == wanted)]


def test_other_units_keep_words_and_sentences_whole():
    text = "One two.  Three 3.14 four! five\nsix"
    draws = np.array([[i, i] for i in range(40)])
    for unit, pattern in (("word", r"\s*\S+"), ("sentence", r".*?(?:[.!](?=\s)|\n)|.+$"), ("character", r"(?s).")):
        pieces = re.findall(pattern, text)
        units, cuts = fim.find_cuts([text] * 40, unit, draws)
        ends = [0, *np.cumsum([len(p) for p in pieces])]
        assert units[0] == len(pieces), unit
        assert cuts[:, 0].tolist() == [ends[i % len(ends)] for i in range(40)], unit


def test_share_of_plain_texts_and_empty_table(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('a', char(10), 'b', id) as text")
    forms = {r.fim_form: r["count"] for r in fim.rearrange(docs, percent=40, spm_percent=25).groupBy("fim_form").count().collect()}
    assert 1100 < forms["plain"] < 1300 and 130 < forms["spm"] < 270
    assert fim.rearrange(docs.limit(0)).count() == 0
