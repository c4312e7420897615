"""Location of single addresses by the raw range that contains them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.text import strict_ipv4_number
from loginwatch.operators.prepare import LOOKUP_COLUMNS, distinct_ranges


def locate_addresses(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """The lookup row of every distinct address (column ``ip``) that lies in a range with a city.

    Of several ranges that contain an address the one with the fewest
    addresses counts, then the one with the greatest start.

    A range of up to 2**k addresses touches at most two aligned blocks of that
    size.  It is filed under (k, block), and an address looks in its own block
    of each size in use: an equi-join with at most 33 rows an address.
    """
    low, high = strict_ipv4_number(F.col("ip_start")), strict_ipv4_number(F.col("ip_end"))
    sized = distinct_ranges(ranges).select("country", "state", "city", low.alias("low"), high.alias("high")) \
        .where("low <= high").withColumn("k", F.length(F.bin(F.col("high") - F.col("low"))))
    block = F.explode(F.array_distinct(F.array(F.expr("shiftright(low, k)"), F.expr("shiftright(high, k)"))))
    filed = sized.withColumn("block", block)
    sizes = sized.agg(F.collect_set("k").alias("sizes"))  # one row of at most 33 numbers
    asked = addresses.select("ip", strict_ipv4_number(F.col("ip")).alias("number")).where("number is not null").distinct()
    asked = asked.join(F.broadcast(sizes)).select("ip", "number", F.explode("sizes").alias("k")) \
        .withColumn("block", F.expr("shiftright(number, k)"))
    best = F.min_by(F.struct("country", "state", "city"), F.struct(F.col("high") - F.col("low"), -F.col("low")))
    found = asked.join(filed, ["k", "block"]).where("number between low and high").groupBy("ip").agg(best.alias("place"))
    return found.where("place.city is not null").select("ip", "place.country", "place.state", "place.city").toDF(*LOOKUP_COLUMNS)


def extend_lookup(logins: DataFrame, lookup: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows to add to the IP lookup: addresses that logins used, the lookup lacks and a range contains."""
    missing = logins.select("ip").distinct().join(lookup.select(F.col("IP").alias("ip")), "ip", "left_anti")
    return locate_addresses(missing, ranges)
