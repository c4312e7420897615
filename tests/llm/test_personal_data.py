"""Spans against Python's regular expressions; all personal data and secrets here are made up."""

import random
import re
import time

from loginwatch.llm import personal_data

SCHEMA = "doc_id long, text string, spans string, exact int"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    if text and text.isalpha():
        return []  # the patterns below would take hours over a long word
    return [(kind, m.start(), m.end()) for kind, pattern, valid in rules for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_exact_kinds_match_brute_force(spark):
    draw = random.Random(4)
    parts = ["a.b@c.de", "x@y.z_q@w.e", "@", ".", "1.2.3.4", "001.2.3.255", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "0",
             "00000000000000000", "+1 (555) 010-9999", "+12", " ", " ", "😀", "é", "-", "\n", "+49.30.1234567)", "7", "user%x@host.example.com"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "1" * 60_000, "a" * 200_000, "1 " * 30_000, "+" * 20_000, "a@" * 20_000, "1." * 20_000, texts[0]]
    rows = [(i if i else None, t, "clash", 1) for i, t in enumerate(texts)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(s) for s in r.spans if s.kind != "secret"] == brute(texts[r.doc_id or 0]), texts[r.doc_id or 0]


def test_secrets_are_learned(spark):
    draw = random.Random(9)
    code = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    rows, wanted = [], {}
    for i in range(300):
        secret = [code("0123456789abcdef", 32), "AKIA" + code("ABCDEFGHIJ234567", 16), None][i % 3]
        before = "été plain words version 20240101 and order 1234567890, " + ['token = "', "see ", "isbn 97812345 "][i % 3]
        rows.append((i, before + (secret or "nothing2") + '" end', "", 0))
        wanted[i] = [("secret", len(before), len(before) + len(secret))] if secret else []
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    right = sum([tuple(s) for s in r.spans] == wanted[r.doc_id] for r in found)
    assert right >= 297


def test_long_secrets(spark):
    draw = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows, wanted = [], {}
    for i in range(200):
        alphabet, n = [(letters + letters.upper() + "0123456789+/", 1600), ("0123456789abcdef", 32)][i % 2]
        before = "plain words on page 20240101 and order 1234567890, " + ["key: ", 'token = "'][i % 2]
        rows.append((i, before + "".join(draw.choices(alphabet, k=n)) + " end", "", 0))
        wanted[i] = ("secret", len(before), len(before) + n)
    rows.append((200, "a" * 200_000 + "-1", "", 0))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(wanted.get(r.doc_id) in [tuple(s) for s in r.spans] for r in found) >= 198


def test_assigned_secrets_need_no_digit(spark):
    """Words and short numbers assigned to a secret word, among ordinary secrets and harmless assignments."""
    draw = random.Random(12)
    rows, wanted = [], {}
    for i in range(400):
        word = "".join(draw.choices("abcdefghijkl", k=draw.randint(6, 14)))
        name, secret = [("token = ", "".join(draw.choices("0123456789abcdef", k=32))), ("password: ", word), ("PIN=", str(draw.randint(1000, 9999))), ("monkey: ", word)][i % 4]
        before = "some words, see page 12345678 and " + name
        rows.append((i, before + secret + " then more", "", 0))
        wanted[i] = [("secret", len(before), len(before) + len(secret))] if i % 4 < 3 else []
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum([tuple(s) for s in r.spans] == wanted[r.doc_id] for r in found) >= 390


def test_long_logs_take_linear_time(spark):
    """200,000 tokens, and addresses between them, in one text."""
    lines = "".join(f"id{i:08d}x 10.0.{i % 256}.1 token=ab{i:010d}cd\n" for i in range(100_000))
    start = time.monotonic()
    found = personal_data.find_personal_data(spark.createDataFrame([(1, lines, "", 0)], SCHEMA)).first()
    assert sum(s.kind == "ip" for s in found.spans) == 100_000
    assert time.monotonic() - start < 60


def test_spans_outside_others(spark):
    draw = random.Random(6)

    def spans(n):
        cuts = sorted(draw.sample(range(3000), 2 * n))
        return list(zip(cuts[::2], cuts[1::2]))
    rows = [(spans(draw.choice([0, 1, 5, 300])), spans(draw.choice([0, 1, 4, 300])) + spans(draw.choice([0, 2]))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "a array<struct<start:int,end:int>>, b array<struct<start:int,end:int>>")
    for r in docs.select("a", "b", personal_data.outside(docs.a, docs.b).alias("clear")).collect():
        assert r.clear == [s for s in r.a if not any(o.start < s.end and s.start < o.end for o in r.b)]


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
