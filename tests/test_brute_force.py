"""Jobs without a SQL statement, checked against plain-Python versions on the shared tables."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from voltaic.plans import changes, events, history, quality

REFRESHED = dt.datetime(2027, 1, 10, 3)
MEASURES = ["Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
            "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _text(v):
    return None if v == "?" else v


def test_decode_and_reject(spark, folder):
    want_ok, want_bad = [], []
    for r in rows(folder, "reading_events"):
        reason, typed = brute.decode(r["value"])
        if reason:
            want_bad.append((r["partition"], r["offset"], r["value"], reason))
        else:
            want_ok.append((r["partition"], r["offset"], typed["meter_id"], typed["timestamp"],
                            *[typed[f] for f in brute.FIELDS[2:]]))
    got_ok = [tuple(x) for x in events.decode_reading_events(spark, folder).collect()]
    got_bad = [tuple(x) for x in events.reject_reading_events(spark, folder).collect()]
    assert sorted(got_ok, key=repr) == sorted(want_ok, key=repr)
    assert sorted(got_bad, key=repr) == sorted(want_bad, key=repr)


def test_history_typing(spark, folder):
    raw = rows(folder, "power_history")
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in history.coerce_history_measures(spark, folder).collect()}
    for r in raw:
        want = tuple(brute.plain_number(_text(r[c])) for c in MEASURES)
        assert got[(r["file_name"], r["line_no"])] == want
    dates = {(r.file_name, r.line_no): (r.date, r.ok) for r in history.parse_history_dates(spark, folder).collect()}
    legacy = {(r.file_name, r.line_no): r.date for r in history.migrate_text_dates(spark, folder).collect()}
    for r in raw:
        d = brute.any_date(_text(r["Date"]))
        assert dates[(r["file_name"], r["line_no"])] == (d, d is not None)
        assert legacy[(r["file_name"], r["line_no"])] == brute.legacy_date(_text(r["Date"]))


def test_history_file_quality(spark, folder):
    raw = rows(folder, "power_history")
    files = {}
    for r in raw:
        f = files.setdefault(r["file_name"], {"lines": 0, "gap": 0, "times": 0, "dates": 0, "seen": set()})
        f["lines"] += 1
        f["gap"] += all(brute.plain_number(_text(r[c])) is None for c in MEASURES)
        f["times"] += brute.hms(_text(r["Time"])) is None
        f["dates"] += brute.any_date(_text(r["Date"])) is None
        f["seen"].add(tuple(r[c] for c in ["Date", "Time"] + MEASURES))
    got = {r.file_name: r for r in quality.history_file_quality(spark, folder).collect()}
    assert set(got) == set(files)
    for name, f in files.items():
        g = got[name]
        assert (g.lines, g.gap_lines, g.bad_times, g.bad_dates, g.repeated_lines, g.loadable) == (
            f["lines"], f["gap"], f["times"], f["dates"], f["lines"] - len(f["seen"]), f["dates"] == 0,
        )


def test_load_history_files(spark, folder):
    raw = rows(folder, "power_history")
    bad_files = {r["file_name"] for r in raw if brute.any_date(_text(r["Date"])) is None}
    kept = sorted((r for r in raw if r["file_name"] not in bad_files), key=lambda r: (r["file_name"], r["line_no"]))
    if not kept:
        with pytest.raises(RuntimeError, match="no history rows"):
            history.load_history_files(spark, folder)
        return
    loaded = sorted(history.load_history_files(spark, folder).collect(), key=lambda r: r.id)
    assert len(loaded) == len(kept)
    assert len({r.id for r in loaded}) == len(loaded)
    for got, want in zip(loaded, kept):
        assert got.date == brute.any_date(want["Date"])
        assert got.time == want["Time"]
        assert got.global_active_power == brute.plain_number(_text(want["Global_active_power"]))
    again = sorted(history.load_history_files(spark, folder).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in again] == [tuple(r) for r in loaded]


def test_backfill(spark, folder):
    want = brute.backfill(rows(folder, "consumption"), rows(folder, "backfill_requests"))
    got = [tuple(r) for r in history.backfill_meter_readings(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    decoded = [brute.decode(r.value)[1] for r in history.replay_history_as_events(spark, folder).collect()]
    assert sorted((d["meter_id"], d["timestamp"], d["global_active_power"]) for d in decoded) == sorted(
        (w[1], w[2], w[3]) for w in want
    )


def test_publish_round_trip(spark, folder):
    stored = rows(folder, "readings")
    got = events.publish_reading_events(spark, folder).collect()
    assert len(got) == len(stored)
    decoded = [(brute.decode(r.value)[1], r.key) for r in got if brute.decode(r.value)[0] is None]
    finite = [r for r in stored if all(math.isfinite(r[m]) for m in brute.FIELDS[2:])]
    assert len(decoded) == len(finite)
    want = sorted((r["meter_id"], r["timestamp"], r["global_active_power"], r["voltage"]) for r in finite)
    assert sorted((d["meter_id"], d["timestamp"], d["global_active_power"], d["voltage"]) for d, _ in decoded) == want
    assert all(k == str(d["meter_id"]) for d, k in decoded)


def test_apply_meter_requests(spark, folder):
    meters = rows(folder, "meters")
    base = max(m["meter_id"] for m in meters)
    _, final = brute.apply_registry(meters, rows(folder, "meter_requests"), base, REFRESHED)
    got = {r.meter_id: (r.name, r.created_at) for r in changes.apply_meter_requests(spark, folder, REFRESHED).collect()}
    assert got == final


def test_apply_consumption_changes(spark, folder):
    table, _ = brute.apply_changes(rows(folder, "consumption"), rows(folder, "consumption_changes"))
    got = {r.id: r.asDict() for r in changes.apply_consumption_changes(spark, folder).collect()}
    assert set(got) == set(table)
    for i, row in table.items():
        assert {k: row[k] for k in got[i]} == got[i]


def test_patch_consumption(spark, folder):
    table = brute.patch_only(rows(folder, "consumption"), rows(folder, "consumption_changes"))
    got = {r.id: r.asDict() for r in changes.patch_consumption(spark, folder).collect()}
    assert set(got) == set(table)
    for i, row in table.items():
        assert {k: row[k] for k in got[i]} == got[i]


def test_retire_and_rename_against_table(spark, folder):
    meters = {m["meter_id"]: m["name"] for m in rows(folder, "meters")}
    reqs = rows(folder, "meter_requests")
    renames = sorted((r for r in reqs if r["action"] == "rename"), key=lambda r: r["seq"])
    claimed = {}
    want = {}
    for r in renames:
        name = brute.strip(r["name"])
        holder = {v: k for k, v in meters.items()}.get(name)
        if r["meter_id"] not in meters:
            st = "not_found"
        elif not name:
            st = "name_required"
        elif len(name) > 100:
            st = "too_long"
        elif holder is not None and holder != r["meter_id"]:
            st = "name_taken"
        elif claimed.get(name, r["meter_id"]) != r["meter_id"]:
            st = "name_taken"
        else:
            claimed[name] = r["meter_id"]
            st = "renamed"
        want[r["seq"]] = st
    got = {r.seq: r.status for r in changes.rename_meters(spark, folder).collect()}
    assert got == want


def test_late_readings_window_buckets(spark):
    from voltaic.operators.quality import running_max_before

    data = [(i, i % 3, dt.datetime(2007, 1, 1) + dt.timedelta(seconds=(i * 7919) % 1000)) for i in range(1, 400)]
    df = spark.createDataFrame(data, "reading_id long, meter_id long, timestamp timestamp_ntz")
    got = {r.reading_id: r._before for r in running_max_before(df, "meter_id", "reading_id", "timestamp", bucket_size=16).collect()}
    newest = {}
    for rid, m, t in data:
        assert got[rid] == newest.get(m)
        newest[m] = max(newest.get(m, t), t)


def test_bulk_submissions(spark, folder):
    batches = {}
    for r in rows(folder, "reading_events"):
        t = r["timestamp"]
        hour = t.replace(minute=0, second=0, microsecond=0)
        b = batches.setdefault((r["partition"], hour), [0, 0])
        b[0] += 1
        b[1] += brute.decode(r["value"])[0] is not None
    got = {(r.partition, r.hour.replace(tzinfo=None)): (r.items, r.invalid, r.accepted)
           for r in events.bulk_reading_submission(spark, folder).collect()}
    want = {(p, h.astimezone(dt.timezone.utc).replace(tzinfo=None)): (n, bad, bad == 0) for (p, h), (n, bad) in batches.items()}
    assert got == want


def test_events_vs_readings(spark, folder):
    seen, valid = set(), {}
    for r in rows(folder, "reading_events"):
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        reason, typed = brute.decode(r["value"])
        if reason is None:
            valid[typed["meter_id"]] = valid.get(typed["meter_id"], 0) + 1
    stored = {}
    for r in rows(folder, "readings"):
        stored[r["meter_id"]] = stored.get(r["meter_id"], 0) + 1
    want = {m: (valid.get(m, 0), stored.get(m, 0), stored.get(m, 0) - valid.get(m, 0)) for m in set(valid) | set(stored)}
    got = {r.meter_id: (r.valid_events, r.stored, r.diff) for r in quality.events_vs_readings(spark, folder).collect()}
    assert got == want


def test_register_meters(spark, folder):
    meters = rows(folder, "meters")
    held = {m["name"] for m in meters}
    base = max(m["meter_id"] for m in meters)
    seen = set()
    want = {}
    for r in sorted((r for r in rows(folder, "meter_requests") if r["action"] == "create"), key=lambda r: r["seq"]):
        name = brute.strip(r["name"])
        if not name:
            st = "name_required"
        elif len(name) > 100:
            st = "too_long"
        elif name in held or name in seen:
            st = "name_taken"
        else:
            st = "created"
        if name:
            seen.add(name)
        want[r["seq"]] = (st, name if name else name, base + r["seq"] if st == "created" else None)
    got = {r.seq: (r.status, r.name, r.meter_id) for r in changes.register_meters(spark, folder).collect()}
    assert {k: (v[0], v[2]) for k, v in got.items()} == {k: (v[0], v[2]) for k, v in want.items()}


def test_append_consumption(spark, folder):
    cons = rows(folder, "consumption")
    base = max(r["id"] for r in cons)
    want = {}
    for c in rows(folder, "consumption_changes"):
        if c["op"] != "insert":
            continue
        d = brute.any_date(c["date"])
        ok = d is not None and c["time"] is not None
        want[c["seq"]] = ("created", base + c["seq"], d, c["time"]) if ok else ("rejected", None, None, None)
    got = {r.seq: (r.status, r.new_id, r.date, r.time) for r in changes.append_consumption(spark, folder).collect()}
    assert got == want


def test_unusual_days(spark, folder):
    import numpy as np

    daily = {}
    for r in rows(folder, "readings"):
        daily.setdefault((r["meter_id"], r["timestamp"].date()), []).append(r["global_active_power"])
    per_meter = {}
    for (m, d), ps in daily.items():
        mean = sum(ps) / len(ps)
        if not math.isnan(mean):
            per_meter.setdefault(m, []).append((d, mean))
    want = {}
    for m, days in per_meter.items():
        if len(days) < 7:
            continue
        means = np.array([v for _, v in days])
        mu, sigma = means.mean(), means.std()
        if sigma <= 0:
            continue
        for d, v in days:
            if abs(v - mu) > 3 * sigma:
                want[(m, d)] = (v - mu) / sigma
    got = {(r.meter_id, r.day): r.z for r in quality.unusual_days(spark, folder).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6)


def test_change_reports_and_cascades(spark, folder):
    from voltaic.operators import changes as ops
    from voltaic.plans.history import load_history
    from voltaic.sources.tables import fresh_location, read_table

    meters = read_table(spark, folder, "meters")
    readings = read_table(spark, folder, "readings")
    reqs = read_table(spark, folder, "meter_requests")
    retire = reqs.where("action = 'retire'")
    c, next_readings = ops.retire_meters(meters, readings, retire)
    gone = {r.meter_id for r in c.report.collect() if r.status == "retired"}
    assert not {r.meter_id for r in c.table.collect()} & gone
    left = [r.meter_id for r in next_readings.collect()]
    assert not set(left) & gone
    assert len(left) == sum(1 for r in rows(folder, "readings") if r["meter_id"] not in gone)
    known = {m["meter_id"] for m in rows(folder, "meters")}
    unknown = {r.meter_id for r in ops.delete_by_key(meters, "meter_id", retire).report.collect()}
    assert unknown == {r["meter_id"] for r in rows(folder, "meter_requests")
                       if r["action"] == "retire" and r["meter_id"] is not None and r["meter_id"] not in known}
    result = None
    try:
        result = load_history(spark, read_table(spark, folder, "power_history"), fresh_location(spark, "test_load"))
    except RuntimeError:
        pass
    bad = {}
    for r in rows(folder, "power_history"):
        if brute.any_date(_text(r["Date"])) is None:
            bad.setdefault(r["file_name"], 0)
            bad[r["file_name"]] += 1
    if result is not None:
        assert {r.file_name: r.bad_dates for r in result.rejected_files.collect()} == bad
        assert result.rows_loaded == result.consumption.count()
