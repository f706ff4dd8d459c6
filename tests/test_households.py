"""Household reports and erasure, on small made-up rows."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from voltaic.operators import households
from voltaic.plans.households import erase_meters
from voltaic.schemas import READINGS, TABLES

NAN = float("nan")


def at(day, hour, minute=0, second=0):
    return dt.datetime(2007, 3, day, hour, minute, second)


def table(spark, rows):
    """Readings from (meter, timestamp, power, voltage, three sub-meters), numbered from 1."""
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows, 1)], READINGS)


def test_estimates_come_from_the_hour_then_from_the_meter(spark):
    zeros = (0.0, 0.0, 0.0, 0.0, -0.0)
    rows = [(1, at(1, 8), 1.0, 230.0, 1.0, 0.0, 0.0), (1, at(2, 8), 2.0, 232.0, 2.0, 0.0, 0.0), (1, at(2, 9), 6.0, 240.0, 3.0, 3.0, 0.0)]
    rows += [(1, at(3, 8, 59), *zeros), (1, at(3, 10), *zeros), (1, at(3, 8), NAN, 230.0, 9.0, 9.0, 9.0), (2, at(3, 8), *zeros)]
    got = {r.reading_id: tuple(r)[3:] for r in households.estimate_missing_readings(table(spark, rows)).collect()}
    assert len(got) == 7
    assert got[4] == (1.5, 231.0, 1.5, 0.0, 0.0, True)
    assert got[5] == (3.0, 234.0, 2.0, 1.0, 0.0, True)
    assert got[6][1:] == (230.0, 9.0, 9.0, 9.0, False)
    assert got[7] == (0.0, 0.0, 0.0, 0.0, 0.0, False)


def test_a_minute_counts_once_in_the_monthly_statement(spark):
    rows = [(1, at(1, 8), 6.0, 230.0, 20.0, 0.0, 0.0), (1, at(1, 8), 6.0, 230.0, 20.0, 0.0, 0.0), (1, at(1, 8, 0, 30), 12.0, 230.0, 40.0, 0.0, 8.0)]
    rows += [(1, at(1, 9), 3.0, 230.0, 100.0, 0.0, 0.0), (1, at(1, 10), 3.0, NAN, 1.0, 1.0, 1.0), (2, at(1, 8), 0.0, 0.0, 0.0, 0.0, 0.0)]
    meters = spark.createDataFrame([(2, "b", at(1, 0))], TABLES["meters"])
    got = [tuple(r) for r in households.monthly_energy_statement(table(spark, rows), meters).collect()]
    month, name, minutes, *energy = got[0][1:]
    assert len(got) == 1 and (month, name, minutes) == (dt.date(2007, 3, 1), None, 2)
    assert [round(e, 12) for e in energy] == [0.2, 0.13, 0.0, 0.004, 0.066]


def test_voltage_intervals_weigh_alike(spark):
    high = [(1, at(5, 0, 1, second), 1.0, 260.0, 0.0, 0.0, 0.0) for second in range(40)]
    fine = [(1, at(5, 1 + k // 6, k % 6 * 10), 1.0, 207.0 if k % 2 else 253.0, 0.0, 0.0, 0.0) for k in range(19)]
    sunday = [(1, at(4, 23, 59), 1.0, 206.0, 0.0, 0.0, 0.0), (1, at(4, 23), 0.0, 0.0, 0.0, 0.0, 0.0), (1, at(4, 22), 1.0, NAN, 0.0, 0.0, 0.0)]
    got = households.voltage_quality(table(spark, high + fine + sunday)).orderBy("week").collect()
    assert [tuple(r)[1:] for r in got] == [
        (dt.date(2007, 2, 26), 1, 0, 206.0, 206.0, False),
        (dt.date(2007, 3, 5), 20, 19, 207.0, 260.0, True),
    ]


def test_runs_pass_midnight_and_end_with_silence(spark):
    def on(day, hour, minute, wh):
        return (1, at(day, hour, minute), 1.0, 230.0, wh, NAN, 0.0)

    rows = [on(1, 23, 0, 1.0), on(1, 23, 59, 2.0), on(1, 23, 59, 2.0), on(1, 23, 59, 0.0), on(2, 0, 59, 3.0)]  # silence of exactly an hour
    rows += [on(2, 2, 0, 4.0), on(2, 2, 1, 0.0), on(2, 2, 2, 5.0), on(2, 2, 3, 0.0)]
    rows += [on(d, h, 30, 1.0) for d in (3, 4, 5) for h in range(24)]  # three whole days
    rows += [on(6, 0, 30, 0.0), on(6, 1, 0, 7.0)]
    got = households.appliance_runs(table(spark, rows)).orderBy("run_start").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("kitchen", at(1, 23), at(2, 0, 59), 3, 6.0),
        ("kitchen", at(2, 2), at(2, 2), 1, 4.0),
        ("kitchen", at(2, 2, 2), at(2, 2, 2), 1, 5.0),
        ("kitchen", at(3, 0, 30), at(5, 23, 30), 72, 72.0),
        ("kitchen", at(6, 1), at(6, 1), 1, 7.0),
    ]


def test_tasks_stay_small_as_readings_grow(spark, monkeypatch):
    monkeypatch.setattr(households, "TASK_ROWS", 10)
    rows = [(k % 7, at(1 + k % 9, k % 24, k % 60), 1.0, 230.0, float(k % 3), 1.0, 0.0) for k in range(600)]
    runs = households.appliance_runs(table(spark, rows))
    sizes = [r["count"] for r in runs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 30 and max(sizes) < sum(sizes) / 5
    months = households.monthly_energy_statement(table(spark, rows), spark.createDataFrame([], TABLES["meters"]))
    assert re.search(r"hashpartitioning\(meter_id#\d+L, _day#\d+, 61\)", months._jdf.queryExecution().toString())


def test_erased_meters_leave_nothing_to_replay(spark, tmp_path):
    def payload(meter):
        return json.dumps({"meter_id": meter, "timestamp": "2007-03-01T08:00:00", "global_active_power": 1, "voltage": 230} | {f"sub_metering_{k}": 0 for k in (1, 2, 3)})

    now = dt.datetime(2026, 5, 1, 12)
    events = [("t", 0, 0, "1", payload(1), now), ("t", 0, 0, "1", payload(1), now), ("t", 0, 1, "2", payload(1), now), ("t", 0, 2, "1", "{", now)]
    events += [("t", 0, 3, "01", payload(3), now), ("t", 0, 4, None, payload("2"), now), ("t", 1, 0, "3", None, now)]
    day = at(1, 0).date()
    rows = {
        "meter_requests": [(1, "retire", 1, None), (2, "retire", 2, None), (3, "retire", 1, None), (4, "retire", None, None), (5, "rename", 3, "x"), (6, "retire", 9, None)],
        "meters": [(1, "a", now), (3, "c", now)],
        "readings": [(k, meter, at(1, 8), 1.0, 230.0, 0.0, 0.0, 0.0) for k, meter in enumerate((1, 1, 2, 3))],
        "reading_events": events,
        "stored_positions": [(0, "t", 0, 0), (1, "t", 0, 1), (2, "t", 0, 3), (3, "t", 1, 1)],
        "daily_rollup": [(1, day, 1.0, 1.0, 0.0, 0.0, 0.0, 1, now), (3, day, 1.0, 1.0, 0.0, 0.0, 0.0, 1, now)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    root = f"{spark.sparkContext.getCheckpointDir()}/voltaic/erase_meters-"
    before = {name: set(versions(spark, root + name)) for name in rows}
    got = sorted(tuple(r) for r in erase_meters(spark, str(tmp_path)).collect())
    assert got == [(1, True, 2, 4, 2, 1), (2, False, 1, 2, 1, 0), (9, False, 0, 0, 0, 0)]
    left = {name: spark.read.parquet((set(versions(spark, root + name)) - before[name]).pop()) for name in rows if name != "meter_requests"}
    assert {r.offset for r in left["reading_events"].where("partition = 0").collect()} == {3}
    assert {name: df.count() for name, df in left.items()} == {"meters": 1, "readings": 1, "reading_events": 2, "stored_positions": 2, "daily_rollup": 1}


def versions(spark, folder):
    """The folders in which the versions of a table lie."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]
