"""Plain-Python statements of the rules, used as test oracles on small inputs."""

import json
import re

KIND_NEITHER, KIND_EITHER, KIND_BOTH = 0, 1, 2
_INTEGER_TEXT = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")


def integer_text(text):
    if not isinstance(text, str):
        return None
    m = _INTEGER_TEXT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def decode_value(value):
    """(request_id, user_id, ts_s, ip, device, is_last, malformed) of one message value."""
    bad = (None, None, None, None, None, None, True)
    if value is None:
        return bad
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return bad
    if not isinstance(obj, dict):
        return bad
    user, ip, dev, ts = obj.get("UserID"), obj.get("currentIP"), obj.get("DeviceType"), obj.get("Timestamp")
    if not (isinstance(user, str) and isinstance(ip, str) and isinstance(dev, str)):
        return bad
    if isinstance(ts, bool):
        return bad
    ts_s = ts if isinstance(ts, int) and -(2 ** 63) <= ts < 2 ** 63 else integer_text(ts)
    if ts_s is None:
        return bad
    rid = obj.get("RequestID") if isinstance(obj.get("RequestID"), str) else None
    return rid, user, ts_s, ip, dev, obj.get("isLast") == "True", False


def kind(home, known):
    if home and known:
        return KIND_BOTH
    return KIND_EITHER if (home or known) else KIND_NEITHER


def alert(active, home, known):
    if active:
        if home and known:
            return "No"
        return "NewDeviceSignIn" if home else "SignInAlert"
    return "No" if (home or known) else "NewDeviceSignIn/SignInAlert"


def judge_in_order(rows, ttl_s=600, initial=None):
    """rows: dicts with user_id, ts_s, home, known, in judging order. Returns {id(row): (active, alert)}."""
    last = dict(initial or {})
    out = []
    for r in rows:
        L = last.get(r["user_id"])
        active = L is not None and L > r["ts_s"] - ttl_s
        a = alert(active, r["home"], r["known"])
        if a == "No":
            last[r["user_id"]] = r["ts_s"]
        out.append((active, a))
    return out, last


def null_first_key(values):
    """Sort key with None before any value."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def replay_sessions(rows, ttl_s=600):
    """rows: (user, ts, kind) in judging order -> list of (active, accepted, opener)."""
    last, opener, out = {}, {}, []
    for u, t, k in rows:
        L = last.get(u)
        active = L is not None and L > t - ttl_s
        accepted = k == KIND_BOTH or (k == KIND_EITHER and not active)
        if accepted:
            if not active:
                opener[u] = t
            last[u] = t
        out.append((active, accepted, opener.get(u) if (active or accepted) else None))
    return out
