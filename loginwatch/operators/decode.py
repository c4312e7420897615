"""Wire decoding: login messages (JSON bytes) and archived logins (texts).

JSON is parsed once per message into a VARIANT, which keeps the JSON type of
every field, so a string is told apart from a number or a null without any
Python on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.text import integer_text

MESSAGE_KEY = ["topic_partition", "topic_offset"]
LOGIN_FIELDS = ["request_id", "user_id", "ts_s", "ip", "device", "is_last"]
ARCHIVE_TEXTS = ["RequestID", "UserID", "Timestamp", "currentIP", "DeviceType", "isLast"]

INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Stored copies share (topic_partition, topic_offset); keep one of each.

    Rows are sorted for this.  With the offset first, nearly every comparison
    ends at the first column; partitions are few.
    """
    return messages.dropDuplicates(["topic_offset", "topic_partition"])


def parse_value(value: Column) -> Column:
    """Message bytes as a VARIANT; null for invalid UTF-8 or invalid JSON."""
    return F.try_parse_json(F.try_validate_utf8(value.cast("string")))


def _json_type(obj: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(obj, f"$.{key}", "variant"))


def _json_string(obj: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else null.

    Of all JSON values only strings can be cast to binary, so a single look
    into the VARIANT tells the type and gives the text.
    """
    return F.try_variant_get(obj, f"$.{key}", "binary").cast("string")


def _json_timestamp(obj: Column) -> Column:
    """Timestamp as bigint: integer text in a JSON string, or a JSON integer."""
    number = F.when(_json_type(obj, "Timestamp").isin(*INTEGER_TYPES), F.variant_get(obj, "$.Timestamp", "bigint"))
    return F.coalesce(integer_text(_json_string(obj, "Timestamp")), number)


def computed_once(df: DataFrame, keep: list[str], new: dict[str, Column]) -> DataFrame:
    """Kept columns and new ones, which later filters read instead of computing them again.

    A generated row is a step that the optimizer moves no expression across.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[value.alias(name) for name, value in new.items()]))))


def _typed_logins(parsed: DataFrame, obj: Column, request_id: Column) -> DataFrame:
    """Typed fields of parsed login objects and a ``malformed`` flag; all fields but the request id are null when malformed.

    Every field is read once, before the flag is made of them: a look into a
    VARIANT costs far more than a null check.
    """
    is_last = F.coalesce(F.try_variant_get(obj, "$.isLast", "string") == "True", F.lit(False))
    read = computed_once(parsed, [*MESSAGE_KEY, "appended_at"], {
        "request_id": request_id, "user_id": _json_string(obj, "UserID"), "ts_s": _json_timestamp(obj),
        "ip": _json_string(obj, "currentIP"), "device": _json_string(obj, "DeviceType"), "is_last": is_last})
    readable = F.col("user_id").isNotNull() & F.col("ip").isNotNull() & F.col("device").isNotNull() & F.col("ts_s").isNotNull()
    typed = [F.when(readable, F.col(c)).alias(c) for c in LOGIN_FIELDS if c != "request_id"]
    return read.select(*MESSAGE_KEY, "appended_at", "request_id", *typed, (~readable).alias("malformed"))


def decode_logins(messages: DataFrame) -> DataFrame:
    """One row per message: typed login fields plus a ``malformed`` flag.

    A message is readable when it is a JSON object whose UserID, currentIP
    and DeviceType are JSON strings and whose Timestamp is integer text or a
    JSON integer.  Texts are kept unchanged; the envelope form is malformed.

    Stored copies are removed after decoding, so that only the fields that a
    query reads are sorted and shuffled for it, not whole messages.
    """
    return distinct_messages(decode_message_rows(messages))


def decode_message_rows(messages: DataFrame) -> DataFrame:
    """Decode every row as given (no removal of stored copies); usable on a stream."""
    parsed = computed_once(messages, [*MESSAGE_KEY, "appended_at"], {"_v": parse_value(F.col("value"))})
    logins = _typed_logins(parsed, F.col("_v"), _json_string(F.col("_v"), "RequestID"))
    return logins.withColumn("request_id", F.when(~F.col("malformed"), F.col("request_id")))


def unwrap_envelopes(messages: DataFrame) -> DataFrame:
    """Envelope messages ``{"request_id": ..., "data": {...}}`` as plain login rows.

    Only messages whose ``data`` is a JSON object give a row.  The request id
    comes from the envelope; the other fields follow :func:`decode_logins`.
    """
    parsed = computed_once(distinct_messages(messages), [*MESSAGE_KEY, "appended_at"], {"_v": parse_value(F.col("value"))})
    opened = computed_once(parsed, [*MESSAGE_KEY, "appended_at", "_v"], {"_d": F.variant_get(F.col("_v"), "$.data", "variant")})
    objects = opened.where(F.schema_of_variant(F.col("_d")).startswith("OBJECT"))
    return _typed_logins(objects, F.col("_d"), _json_string(F.col("_v"), "request_id"))


def decode_archive(archive: DataFrame) -> DataFrame:
    """Distinct archive rows with ``ts_s`` and a ``malformed`` flag; texts unchanged."""
    rows = archive.select(*ARCHIVE_TEXTS).distinct()
    ts_s = integer_text(F.col("Timestamp"))
    complete = (
        F.col("UserID").isNotNull() & F.col("currentIP").isNotNull()
        & F.col("DeviceType").isNotNull() & ts_s.isNotNull()
    )
    return rows.select(*ARCHIVE_TEXTS, ts_s.alias("ts_s"), (~complete).alias("malformed"))
