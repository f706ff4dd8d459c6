"""Jobs that keep stored readings, rollup and topic in step, on small made-up rows."""

import datetime as dt
import json

import pytest

from voltaic.operators import analytics, upkeep
from voltaic.plans.history import load_csv_folder
from voltaic.schemas import HISTORY_HEADER, READING_EVENTS, READINGS, STORED_POSITIONS
from voltaic.sources.tables import fresh_location

NOW = dt.datetime(2026, 5, 1, 12)


def at(day, hour, minute=0):
    return dt.datetime(2007, 3, day, hour, minute)


def reading(i, meter, ts, power, sub=0.0):
    return (i, meter, ts, power, 230.0, sub, 0.0, 0.0)


def record(offset, meter, ts, power, topic="t"):
    value = {"meter_id": meter, "timestamp": ts.isoformat(), "global_active_power": power, "voltage": 230.0}
    return (topic, 0, offset, str(meter), json.dumps(value | {f"sub_metering_{k}": 0.0 for k in (1, 2, 3)}), NOW)


def test_copies_and_the_days_they_touch(spark):
    nan = float("nan")
    rows = [reading(4, 1, at(1, 8), 1.0), reading(2, 1, at(1, 8), 1.0), reading(9, 1, at(1, 8), 1.0), reading(5, 1, at(1, 8), 2.0)]
    rows += [reading(6, 2, at(2, 8), nan, -0.0), reading(7, 2, at(2, 8), nan, 0.0)]
    table = spark.createDataFrame(rows, READINGS)
    copies = upkeep.later_copies(table)
    assert sorted(map(tuple, copies.collect())) == [(4, 1, at(1, 8).date()), (7, 2, at(2, 8).date()), (9, 1, at(1, 8).date())]
    assert upkeep.later_copies(table.join(copies, "reading_id", "left_anti")).count() == 0


def test_storage_faults_and_their_repair(spark):
    bad = ("t", 0, 4, None, "{", NOW)
    events = spark.createDataFrame([*(record(k, 1, at(1, k), 1.0) for k in range(4)), bad, bad], READING_EVENTS)
    stored = spark.createDataFrame([(10, "t", 0, 0), (11, "t", 0, 1), (12, "t", 0, 1), (13, "t", 0, 4), (14, "t", 0, 9), (15, "t", 0, 3)], STORED_POSITIONS)
    faults = upkeep.storage_faults(events, stored)
    assert {(r.offset, r.stored, r.problem) for r in faults.collect()} == {(1, 2, "repeated"), (2, 0, "lost"), (4, 1, "invalid"), (9, 1, "unknown")}
    assert [(r.offset, r.timestamp) for r in upkeep.readings_to_add(events, faults).collect()] == [(2, at(1, 2))]
    assert {r.reading_id for r in upkeep.ids_to_delete(stored, faults).collect()} == {12, 13}


def test_fleet_peak_counts_each_meter_once(spark):
    rows = [reading(1, 1, at(1, 8), 1.0), reading(2, 1, at(1, 8, 5), 3.0), reading(3, 2, at(1, 8), 1.5), reading(4, 1, at(1, 7), 3.5)]
    rows += [reading(5, 2, at(1, 9), float("nan")), reading(6, 1, at(2, 9), float("inf")), reading(7, 3, at(3, 5), 0.0)]
    got = [tuple(r) for r in analytics.fleet_peak_demand(spark.createDataFrame(rows, READINGS)).orderBy("day").collect()]
    assert got == [(at(1, 0).date(), 7, 3.5, 1), (at(3, 0).date(), 5, 0.0, 1)]


def test_overlapping_ranges_are_answered_apart(spark):
    rows = [reading(1, 1, at(1, 8), 1.0, 2.0), reading(2, 1, at(2, 9), 4.0, 3.0), reading(3, 1, at(3, 8), 9.0, 5.0), reading(4, 2, at(1, 1), 7.0)]
    ranges = [(1, 1, at(1, 0).date(), at(2, 0).date()), (2, 1, at(2, 0).date(), at(9, 0).date()), (3, 5, at(1, 0).date(), at(9, 0).date())]
    answers, days = analytics.analyse_ranges(
        spark.createDataFrame(rows, READINGS), spark.createDataFrame(ranges, "seq long, meter_id long, start date, end date")
    )
    got = {r.seq: (r.days, r.peak_hour, r.peak_avg, r.kitchen) for r in answers.collect()}
    assert got == {1: (2, 9, 4.0, 5.0), 2: (2, 8, 9.0, 8.0)}
    assert {(r.seq, r.day.day, r.avg_power) for r in days.collect()} == {(1, 1, 1.0), (1, 2, 4.0), (2, 2, 4.0), (2, 3, 9.0)}


def test_csv_folder_with_mixed_headers(spark, tmp_path):
    values = dict(zip(HISTORY_HEADER, ["3/2/07", " 7:05:00", "0.75", "", '"1,5"', "?", ".5", "2.", "4"]))

    def write(name, columns, **changed):
        cells = values | {"INDEX": "1"} | changed
        (tmp_path / name).write_text("\n".join([",".join(columns), ",".join(cells[c] for c in columns)]) + "\n")

    write("a.csv", HISTORY_HEADER)
    write("b.csv", ["INDEX", *reversed(HISTORY_HEADER)])
    write("bad-date.csv", HISTORY_HEADER, Date="30/2/07")
    write("short.csv", HISTORY_HEADER[:-1])
    result = load_csv_folder(spark, str(tmp_path), fresh_location(spark, "test-csv"))
    rows = result.consumption.collect()
    want = (dt.date(2007, 2, 3), " 7:05:00", 0.75, None, None, None, 0.5, 2.0, 4.0)
    assert [tuple(r)[1:] for r in rows] == [want, want] and len({r.id for r in rows}) == 2
    refused = {r.file_name.rsplit("/", 1)[1]: (r.missing_columns, r.bad_value) for r in result.rejected_files.collect()}
    assert refused == {"bad-date.csv": ([], "30/2/07"), "short.csv": (["Sub_metering_3"], None)}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_csv_folder(spark, f"{tmp_path}/none", fresh_location(spark, "test-csv"))
