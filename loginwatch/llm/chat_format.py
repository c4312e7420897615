r"""Chat formatting with Spark expressions only.

A conversation becomes one text.  Adjacent turns of one role share a block:

    <|role|>user<|text|>first text<|next|>second text<|end|><|role|>assistant<|text|>...

Control strings start with ``<|``.  Inside roles and texts every ``\`` is
written ``\\`` and every ``<|`` is written ``<\|``, so no text can pose as a
control string and :func:`read_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.llm.rows import running

_TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _pieces(turns: Column) -> Column:
    """Per turn what stands before its text, and the escaped text."""
    def piece(turn: Column, i: Column) -> Column:
        opened = F.concat(F.lit("<|role|>"), escape(turn["role"]), F.lit("<|text|>"))
        before = F.when(i == 0, opened).when(F.get(turns, i - 1)["role"] == turn["role"], F.lit("<|next|>")) \
            .otherwise(F.concat(F.lit("<|end|>"), opened))
        return F.struct(turn["role"].alias("role"), before.alias("before"), escape(turn["text"]).alias("text"))
    return F.transform(turns, piece)


def _loss_spans(pieces: Column, role: str) -> Column:
    """Start and end, in code points, of the texts of one role in the formatted text."""
    lengths = F.transform(pieces, lambda p: F.char_length(p["before"]) + F.char_length(p["text"]))
    ends = F.slice(running(lengths, F.lit(0), lambda a, b: a + b), 2, F.size(pieces))
    placed = F.zip_with(pieces, ends, lambda p, end: F.struct(
        p["role"].alias("role"), (end - F.char_length(p["text"])).alias("start"), end.alias("end")))
    return F.transform(F.filter(placed, lambda p: p["role"] == role), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))


def format_conversations(turns: DataFrame, *, learn: str = "assistant") -> DataFrame:
    """One row per conv_id: ``formatted`` and ``loss_spans``, the texts that training learns from.

    Rows (conv_id, turn, role, text) are put in the order of turn; ties go by
    role, then text, and repeated rows stay.  A null role or text is empty, a
    null turn comes first, and rows with a null conv_id form one conversation.
    Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = ordered.select("conv_id", F.explode(F.array(_pieces(F.col("turns")))).alias("pieces"))
    joined = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit("<|end|>"))
    return pieces.select("conv_id", joined.alias("formatted"), _loss_spans(F.col("pieces"), learn).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def block(written: Column) -> Column:
        role = unescape(F.regexp_replace(F.substring_index(written, "<|text|>", 1), r"^<\|role\|>", ""))
        texts = F.split(F.regexp_replace(written, r"^(?s:.*?)<\|text\|>", ""), r"<\|next\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block)).cast(_TURNS)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))
