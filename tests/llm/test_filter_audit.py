"""Filter interactions against a simulation of every order, document by document."""

import random
import re
from collections import Counter
from itertools import permutations

from loginwatch.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents():
    draw = random.Random(3)
    rows, texts = [], []
    for i in range(400):
        words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(draw.choice([0, 3, 49, 50, 80, 300]))]
        if draw.random() < 0.3:
            words = draw.choices(words[:20] or [""], k=len(words))
        text = draw.choice([" ", "\n", "\t "]).join(words)
        text = text.upper() if draw.random() < 0.2 else text
        text += draw.choice(["", "", " # ", " |", " "])
        texts.append(draw.choice(texts) if texts and draw.random() < 0.3 else text)
        rows.append((i, texts[-1], draw.choice(["web", "books", "", None]), "clash"))
    return rows + [(1000, None, "web", ""), (1001, "", "web", ""), (None, "only here", "web", ""), (None, texts[0], "web", ""), (1002, "x " * 60_000, "web", ""), rows[5]]


def brute(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        key = float("inf") if doc_id is None else doc_id
        first[text or ""] = min(first.get(text or "", key), key)
    docs = []
    for doc_id, text, source, _ in rows:
        t, key = text or "", float("inf") if doc_id is None else doc_id
        words = [w for w in re.split("[\x20\x09-\x0d]+", t) if w]
        failing = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t),
                   "D": any(c in "#$%&*|" for c in t), "E": key != first[t]}
        docs.append((source or "", {f for f in failing if failing[f]}, labels.get(doc_id, (0, 0))))
    found, over_all = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {d[0] for d in docs}:
            own = [d for d in docs if d[0] == part]
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                over_all[part, f] += len(gone)
                found[part, order, step] = [len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own),
                                            sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
    return {k: (*v, over_all[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_matches_a_simulation_of_every_order(spark):
    rows = made_up_documents()
    labels = [(i, i % 3 % 2, int(i % 7 == 0)) for i in range(0, 400, 2)] + [(1000, None, 1)]
    found = filter_audit.filter_interactions(spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(labels, LABELS)).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    assert len(got) == len(found) == 3 * 120 * 5
    assert got == brute(rows, {i: (q, t) for i, q, t in labels})


def test_ranks_are_lexicographic():
    orders = list(permutations(range(4)))
    assert [filter_audit.lehmer_rank(order, 4) for order in orders] == list(range(24))


def test_empty_tables(spark):
    assert filter_audit.filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
