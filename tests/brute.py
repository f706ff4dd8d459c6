"""Plain-Python statements of what the jobs compute, row by row.

The tests run these over small inputs (and the shared test tables) and
compare them with the Spark jobs.  They follow the written rules directly and
make no attempt to be fast.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

PLAIN_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
EVENT_TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
FIELDS = ["meter_id", "timestamp", "global_active_power", "voltage", "sub_metering_1", "sub_metering_2", "sub_metering_3"]
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def strip(s):
    return None if s is None else s.strip(WS)


def plain_number(text):
    if text is None:
        return None
    t = strip(text)
    if not PLAIN_NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def any_date(text):
    if text is None:
        return None
    t = strip(text)
    try:
        if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", t):
            y, m, d = map(int, t.split("-"))
            return dt.date(y, m, d)
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
            d, m, y = map(int, t.split("/"))
            return dt.date(y, m, d)
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{2}", t):
            d, m, y = map(int, t.split("/"))
            return dt.date(1900 + y if y >= 69 else 2000 + y, m, d)
    except ValueError:
        return None
    return None


def legacy_date(text):
    if text is None:
        return None
    try:
        if re.search(r"\d{4}$", text):
            if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
                d, m, y = map(int, text.split("/"))
                return dt.date(y, m, d)
            return None
        if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{2}", text):
            d, m, y = map(int, text.split("/"))
            return dt.date(1900 + y if y >= 70 else 2000 + y, m, d)
    except ValueError:
        return None
    return None


def hms(text):
    if text is None:
        return None
    t = strip(text)
    m = re.fullmatch(r"(\d{1,2}):(\d{1,2}):(\d{1,2})", t)
    if not m:
        return None
    h, mi, s = map(int, m.groups())
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.timedelta(hours=h, minutes=mi, seconds=s)


def _integral(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() else None
    if isinstance(v, str):
        t = strip(v)
        if re.fullmatch(r"[+-]?\d+(\.0+)?", t):
            return int(re.match(r"[+-]?\d+", t).group(0))
    return None


def _measure(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return f if math.isfinite(f) else None
    if isinstance(v, str):
        return plain_number(v)
    return None


def _event_ts(v):
    if not isinstance(v, str):
        return None
    m = EVENT_TS.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups()[:6])
    frac = m.group(7)
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None


def decode(value):
    """(reason, fields) for one payload; reason is None when valid."""
    if value is None:
        return "malformed", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    typed = {
        "meter_id": _integral(obj["meter_id"]),
        "timestamp": _event_ts(obj["timestamp"]),
        **{f: _measure(obj[f]) for f in FIELDS[2:]},
    }
    if any(v is None for v in typed.values()):
        return "invalid_value", None
    return None, typed


def apply_registry(meters, requests, base, now):
    """Sequential registry replay: (outcomes by seq, final meters by id).

    New meters are numbered on from ``base``; later requests can name them.
    """
    current = {m["meter_id"]: (m["name"], m["created_at"]) for m in meters}
    created = 0
    outcomes = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        name = strip(r["name"])
        blank = not name
        mid = r["meter_id"]
        held = {v[0]: k for k, v in current.items()}
        if r["action"] == "create":
            if blank:
                st = "name_required"
            elif len(name) > 100:
                st = "too_long"
            elif name in held:
                st = "name_taken"
            else:
                created += 1
                current[base + created] = (name, now)
                st = "created"
        elif r["action"] == "rename":
            if mid not in current:
                st = "not_found"
            elif blank:
                st = "name_required"
            elif len(name) > 100:
                st = "too_long"
            elif held.get(name, mid) != mid:
                st = "name_taken"
            else:
                current[mid] = (name, current[mid][1])
                st = "renamed"
        elif r["action"] == "retire":
            if mid not in current:
                st = "not_found"
            else:
                del current[mid]
                st = "retired"
        else:
            st = "rejected"
        outcomes[r["seq"]] = st
    return outcomes, current


CONSUMPTION_FIELDS = ["date", "time", "global_active_power", "global_reactive_power", "voltage",
                      "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"]


def apply_changes(consumption, changes):
    """Sequential insert / update / delete replay: final rows by id and status by seq."""
    table = {r["id"]: dict(r) for r in consumption}
    last = max(table) if table else 0
    status = {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        op = c["op"]
        if op == "insert":
            d = any_date(c["date"])
            if d is None or c["time"] is None:
                status[c["seq"]] = "rejected"
                continue
            row = {f: c[f] for f in CONSUMPTION_FIELDS}
            row["date"] = d
            last += 1
            row["id"] = last
            table[row["id"]] = row
            status[c["seq"]] = "applied"
        elif op == "update":
            i = c["id"]
            if i not in table:
                status[c["seq"]] = "not_found"
                continue
            fields = c["set_fields"]
            if not fields or any(f not in CONSUMPTION_FIELDS for f in fields):
                status[c["seq"]] = "rejected"
                continue
            if "date" in fields and any_date(c["date"]) is None:
                status[c["seq"]] = "rejected"
                continue
            if "time" in fields and c["time"] is None:
                status[c["seq"]] = "rejected"
                continue
            for f in fields:
                table[i][f] = any_date(c["date"]) if f == "date" else c[f]
            status[c["seq"]] = "applied"
        elif op == "delete":
            i = c["id"]
            if i not in table:
                status[c["seq"]] = "not_found"
                continue
            del table[i]
            status[c["seq"]] = "applied"
    return table, status


def patch_only(consumption, changes):
    """Updates alone, each checked against the table as given: final rows by id."""
    table = {r["id"]: dict(r) for r in consumption}
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["op"] != "update" or c["id"] not in table:
            continue
        fields = c["set_fields"]
        if not fields or any(f not in CONSUMPTION_FIELDS for f in fields):
            continue
        if "date" in fields and any_date(c["date"]) is None:
            continue
        if "time" in fields and c["time"] is None:
            continue
        for f in fields:
            table[c["id"]][f] = any_date(c["date"]) if f == "date" else c[f]
    return table


def iso_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def backfill(consumption, requests):
    """Rows (seq, meter_id, timestamp, five measures) of every accepted replay request."""
    out = []
    by_date = {}
    for r in consumption:
        by_date.setdefault(r["date"], []).append(r)
    for q in requests:
        start = iso_date(q["start_date"]) if q["start_date"] is not None else dt.date(2007, 1, 1)
        if start is None:
            continue
        end = iso_date(q["end_date"]) if q["end_date"] is not None else start + dt.timedelta(days=10)
        if end is None or start > end:
            continue
        day = start
        while day <= end:
            for r in by_date.get(day, []):
                t = hms(r["time"])
                if t is None:
                    continue
                out.append((q["seq"], q["meter_id"], dt.datetime.combine(day, dt.time()) + t,
                            *[0.0 if r[m] is None else r[m] for m in
                              ["global_active_power", "voltage", "sub_metering_1", "sub_metering_2", "sub_metering_3"]]))
            day += dt.timedelta(days=1)
    return out


def late(rows, group_keys, order_key):
    """(row, behind seconds) for rows behind the newest earlier row of their group."""
    newest = {}
    out = []
    for r in sorted(rows, key=lambda r: r[order_key]):
        g = tuple(r[k] for k in group_keys)
        prev = newest.get(g)
        if prev is not None and prev > r["timestamp"]:
            out.append((r, int((prev - r["timestamp"]).total_seconds() // 1)))
        if prev is None or r["timestamp"] > prev:
            newest[g] = r["timestamp"]
    return out
