"""Address bursts, impossible travel and located addresses against plain-Python versions."""

import ipaddress
import math
import random
from collections import defaultdict

import pytest

from brute import decode_value
from loginwatch.operators import locate
from loginwatch.sources.tables import  LOGIN_MESSAGES, read_table

ENDS = [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1]


def _bursts(logins, window_s, min_users):
    by_ip, out = defaultdict(set), set()
    for ip, user, ts in logins:
        by_ip[ip].add((ts, user))
    for ip, rows in by_ip.items():
        found = [(len({u for t, u in rows if s <= t < s + window_s}), -s) for s in {t for t, _ in rows}]
        n, start = max(found)
        if n >= min_users:
            out.add((ip, n, -start, len({u for _, u in rows})))
    return out


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _travel(logins, places, max_kmh=900, min_km=100):
    by_user, out = defaultdict(set), {}
    for ip, user, ts in logins:
        if ip in places:
            by_user[user].add((ts, ip))
    for user, rows in by_user.items():
        rows = sorted(rows)
        for (t1, ip1), (t2, ip2) in zip(rows, rows[1:]):
            km = _km(places[ip1], places[ip2])
            if km > min_km and km > max_kmh * (t2 - t1) / 3600:
                out[user, t1, ip1, t2, ip2] = km
    return out


def _stored_logins(spark, data_dir):
    """(ip, user, time) of the readable stored messages."""
    rows = [decode_value(r.value) for r in read_table(spark, data_dir, LOGIN_MESSAGES).select("value").collect()]
    return {(ip, user, ts) for _, user, ts, ip, _, _, bad in rows if not bad}


def _number(text):
    try:
        return int(ipaddress.IPv4Address(text))
    except ValueError:
        return None


def _located(addresses, ranges):
    out = set()
    sized = [(_number(a), _number(b), *place) for a, b, *place in ranges]
    for ip in addresses:
        n = _number(ip)
        inside = [(b - a, -a, place) for a, b, *place in sized if None not in (n, a, b) and a <= n <= b]
        if inside:
            country, state, city = min(inside, key=lambda r: r[:2])[2]
            if city is not None:
                out.add((ip, country, state, city))
    return out


def test_smallest_range_locates(spark):
    ranges = [("0.0.0.0", "255.255.255.255", "US", None, "All"), ("10.0.0.0", "10.0.0.255", "US", "Ohio", "Wide"),
              ("10.0.0.7", "10.0.0.9", "US", "Ohio", "Early"), ("10.0.0.8", "10.0.0.10", "US", None, "Late"),
              ("10.0.0.20", "10.0.0.20", "US", "Ohio", None), ("10.0.0.30", "10.0.0.29", "US", "Ohio", "Turned"),
              ("10.0.0.031", "10.0.0.40", "US", "Ohio", "Padded")]
    addresses = ["10.0.0.7", "10.0.0.8", "10.0.0.9", "10.0.0.10", "10.0.0.11", "10.0.0.20", "10.0.0.30", "10.0.0.35",
                 "0.0.0.0", "255.255.255.255", "256.0.0.1", "01.2.3.4", " 1.2.3.4", "1.2.3.4\n", "::1", "", None, "1.2.3"]
    table = spark.createDataFrame(ranges, "ip_start string, ip_end string, country string, state string, city string")
    got = locate.locate_addresses(spark.createDataFrame([(a,) for a in addresses], "ip string"), table)
    assert {tuple(r) for r in got.collect()} == _located([a for a in addresses if a], ranges)
