"""The payload rules stated in plain Python, one record at a time: the
brute-force check for the Spark decoder."""

import datetime as dt
import json
import re

ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
)
INTS = {"duration_seconds", "rating"}
STRINGS = {"user_id", "movie_id", "action", "country", "device", "platform"}
FIELDS = ["user_id", "movie_id", "action", "timestamp", "duration_seconds", "country", "device", "platform", "rating", "watchlist_added"]


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micro = int((frac or "").ljust(6, "0")[:6] or 0)
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micro)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    return local - offset


def decode(value: bytes | None):
    """Ten decoded fields (timestamps as naive UTC datetimes)."""
    empty = dict.fromkeys(FIELDS)
    if value is None:
        return empty
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in INTS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out[f] = v if ok else None
        elif f == "watchlist_added":
            out[f] = v if isinstance(v, bool) else None
        elif f == "timestamp":
            out[f] = parse_ts(v)
        else:
            if v is None or isinstance(v, str):
                out[f] = v
            elif isinstance(v, bool):
                out[f] = "true" if v else "false"
            elif isinstance(v, (int, float)):
                out[f] = json.dumps(v)
            else:
                out[f] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return out
