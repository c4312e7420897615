"""Exact round trips of made-up conversations, control strings included."""

import random

from pyspark.sql import functions as F

from loginwatch.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"


def test_round_trip(spark):
    draw = random.Random(8)
    parts = ["<|end|>", "<|", "|>", "\\", "<", "|", "<\\|", "<|text|>", "<|next|>", "\n", "hi", "é😀", "### Assistant:", "$1", "</turn>", ""]
    rows = [(draw.randrange(40), draw.randrange(12), draw.choice(["user", "assistant", "assistant", "system", "<|role|>", "a\nb", None]),
             draw.choice([None, "".join(draw.choices(parts, k=draw.randint(0, 8)))]), 1) for _ in range(400)]
    rows += [rows[0], (50, None, "assistant", "x" * 100_000, 1), (None, 1, "user", "a", 1), (None, 2, "assistant", "b", 1)]
    wanted = {}
    for conv, turn, role, text, _ in rows:
        wanted.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))
    found = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                             chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert len(found) == len(wanted)
    for r in found:
        turns = [t[1:] for t in sorted(wanted[r.conv_id])]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == [text for role, text in turns if role == "assistant"]


def test_adjacent_turns_share_a_block(spark):
    rows = [(1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, 2, "assistant", "c", 0)]
    found = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.formatted == "<|role|>user<|text|>a<|next|>b<|end|><|role|>assistant<|text|>c<|end|>"
    assert found.formatted[found.loss_spans[0].start:found.loss_spans[0].end] == "c"


def test_empty_table(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
