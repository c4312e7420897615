"""The correcting detector against a replay that judges every login again at each arrival."""

import json
from collections import defaultdict
from datetime import datetime

from brute import judge_in_order, null_first_key
from loginwatch.functions.rules import KIND_BOTH, KIND_EITHER
from loginwatch.operators.decode import decode_logins
from loginwatch.operators.enrich import signin_facts
from loginwatch.plans.detection import classify_logins
from loginwatch.sources.tables import IP_LOCATIONS, LOGIN_MESSAGES, USER_PROFILES, read_table
from loginwatch.streaming import corrections

KEY = ["topic_partition", "topic_offset"]


def _alerts(rows):
    return {(r.topic_partition, r.topic_offset): (r.first_alert, r.alert) for r in rows.collect()}


def _alerts_on_arrival(spark, data_dir):
    """Each login's verdict in a judgement of only the logins that had arrived by then."""
    decoded = decode_logins(read_table(spark, data_dir, LOGIN_MESSAGES))
    facts = signin_facts(decoded, read_table(spark, data_dir, USER_PROFILES), read_table(spark, data_dir, IP_LOCATIONS))
    rows = facts.where("user_found and ip_found").join(decoded.select(*KEY, "appended_at", "request_id"), KEY).collect()
    users, found = defaultdict(list), {}
    for row in sorted(rows, key=lambda r: (r.appended_at, *r[:2])):
        own = users[row.user_id]
        own.append(row)
        own.sort(key=lambda r: (r.ts_s, null_first_key([r.request_id]), *r[:2]))
        # Logins long before the new one cannot matter once a home login on a known device follows.
        at = own.index(row)
        first = max((i for i in range(at) if own[i].home and own[i].known), default=0)
        verdicts, _ = judge_in_order([r.asDict() for r in own[first:at + 1]])
        found[row.topic_partition, row.topic_offset] = verdicts[-1][1]
    return found


def test_accepted_times_by_arrival_stay_few():
    accepted = corrections.AcceptedByArrival(600)
    for i in range(20_000):
        accepted.judge(i, KIND_BOTH if i % 3 else KIND_EITHER, (i, 0, i))
    assert len(accepted._last) < 2_000
    assert accepted.judge(20_000, KIND_EITHER, (5, 0, 0)) == (False, True)
    assert accepted.judge(20_598, KIND_BOTH, (20_598, 0, 0)) == (True, True)
