"""Text and time conversions that stay inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding white space, optional sign, ASCII digits.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Dotted IPv4 address: four decimal parts.
_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def integer_text(col: Column) -> Column:
    """Parse integer text to bigint; null when not integer text or out of range.

    '1.5', '1e9', '' and 'x' are not integer text; ' +12 ' is 12.
    """
    return F.regexp_extract(col, _INTEGER_TEXT, 1).try_cast("bigint")  # no match gives an empty text


def ipv4_number(col: Column) -> Column:
    """Dotted IPv4 read as a 32-bit number (4.59.56.0 sorts before 12.13.168.0).

    Null for text that is not a dotted IPv4 address.
    """
    parts = [F.regexp_extract(col, _IPV4, i).cast("bigint") for i in range(1, 5)]
    value = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    valid = col.rlike(_IPV4) & (parts[0] < 256) & (parts[1] < 256) & (parts[2] < 256) & (parts[3] < 256)
    return F.when(valid, value)


def calendar_seconds(ts_s: Column) -> Column:
    """Epoch seconds from year 1 to 9999, else null.

    Device clocks can send any integer, such as microseconds; dates and
    differences are only taken of times that a calendar has.
    """
    return F.when(ts_s.between(-62_135_596_800, 253_402_300_799), ts_s)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds_ceil(ts: Column) -> Column:
    """A timestamp as epoch seconds, rounded up to a whole second."""
    has_fraction = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) > 0
    return F.unix_seconds(ts) + F.when(has_fraction, F.lit(1)).otherwise(F.lit(0))


# One decimal number from 0 to 255 without leading zeros.
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def strict_ipv4_number(col: Column) -> Column:
    """A dotted IPv4 address as a 32-bit number; null for any other text, also padded or with leading zeros."""
    parts = [F.split(col, r"\.")[i].cast("bigint") for i in range(4)]
    value = ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3]
    return F.when(col.rlike(rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"), value)
