"""Helpers shared by the text operators: row identity, ASCII lower case, digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does that for pure ASCII texts and is much faster than ``translate``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_key(text: Column) -> Column:
    """With the document id, tells rows apart that share an id but not a text."""
    return F.xxhash64(text)


def joined_sha256(values: Column) -> Column:
    """Lowercase hex SHA-256 of the sorted texts of an array, comma-joined."""
    return F.sha2(F.array_join(F.array_sort(values), ",").cast("binary"), 256)


def keep_matching(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with decisions on (doc_id, text_key), null ids included."""
    # Hashing the narrow decisions spares a sort of the texts, and runs alike at every size.
    d = decisions.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).hint("shuffle_hash")
    return docs.join(d, docs["doc_id"].eqNullSafe(d["_id"]) & (text_key(docs["text"]) == d["_key"]), how)


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


_STRETCH = 256


def running(values: Column, start: Column, combine) -> Column:
    """For each element what ``combine`` makes of ``start`` and all elements before it; one more for the whole array.

    Appending to an array copies it, so this is done within stretches of
    bounded size and then over their results: long arrays stay cheap.
    ``combine`` must be associative, and ``start`` must change nothing.
    """
    def scan(part: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def stretches(all_values: Column) -> Column:
        last = F.greatest(F.ceil(F.size(all_values) / _STRETCH).cast("int") - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: scan(F.slice(all_values, i * _STRETCH + 1, _STRETCH)))

    def joined(p: Column) -> Column:
        before = scan(F.transform(p, lambda own: F.element_at(own, -1)))
        whole = F.zip_with(p, F.slice(before, 1, F.size(p)), lambda own, b: F.transform(F.slice(own, 1, F.size(own) - 1), lambda x: combine(b, x)))
        return F.concat(F.flatten(whole), F.array(F.element_at(before, -1)))
    return bind(bind(values, stretches), joined)
