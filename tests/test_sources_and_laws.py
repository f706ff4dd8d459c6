"""Raw CSV sources, layout-independent results, paging and validation of submitted rows."""

import datetime as dt
import os
import random

import pytest

from voltaic.operators import analytics, cleaning, events, selection
from voltaic.plans import analysis, events as event_jobs
from voltaic.sources.history import conform_columns, read_history_csv
from voltaic.sources.tables import fresh_location, read_table


def test_csv_history_reads_by_header(spark, tmp_path):
    # Made-up minute lines for the test; the second file puts columns in another order with an index column.
    a = tmp_path / "site-a.csv"
    a.write_text(
        "Date,Time,Global_active_power,Global_reactive_power,Voltage,Global_intensity,Sub_metering_1,Sub_metering_2,Sub_metering_3\n"
        "9/3/07,04:17:00,0.816,0.074,236.52,3.4,2.0,0.0,5.0\n"
        "9/3/07,04:18:00,?,0.068,237.91,3.6,2.0,0.0,6.0\n"
        "14/5/2007,19:42:00,3.275,0.312,233.06,14.2,0.0,38.0,11.0\n"
    )
    b = tmp_path / "site-b.csv"
    b.write_text(
        "Index,Time,Date,Voltage,Global_active_power,Global_reactive_power,Global_intensity,Sub_metering_3,Sub_metering_2,Sub_metering_1,extra\n"
        "0,00:02:00,2007-01-01,241.0,0.5,0.1,2.0,3.0,2.0,1.0,x\n"
    )
    raw = read_history_csv(spark, str(a))
    typed = cleaning.typed_history(conform_columns(raw, keep=["file_name", "line_no"]))
    got = sorted((r.date, r.time, r.global_active_power) for r in typed.collect())
    assert got == [(dt.date(2007, 3, 9), "04:17:00", 0.816), (dt.date(2007, 3, 9), "04:18:00", None),
                   (dt.date(2007, 5, 14), "19:42:00", 3.275)]
    other = conform_columns(read_history_csv(spark, str(b)), keep=["file_name", "line_no"]).first()
    assert (other.Date, other.Time, other.Global_active_power, other.Sub_metering_1) == ("2007-01-01", "00:02:00", "0.5", "1.0")
    with pytest.raises(Exception):
        read_history_csv(spark, str(tmp_path / "missing.csv")).collect()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, folder):
    base = sorted(map(tuple, analysis.daily_average_power(spark, folder).collect()), key=repr)
    roll = sorted(map(tuple, analytics.daily_rollup(read_table(spark, folder, "readings"), None).collect()), key=repr)
    bulk = sorted(map(tuple, event_jobs.bulk_reading_submission(spark, folder).collect()), key=repr)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shuffled = read_table(spark, folder, "readings").repartition(5)
        again = sorted(map(tuple, analytics.daily_averages(shuffled).collect()), key=repr)
        roll2 = sorted(map(tuple, analytics.daily_rollup(shuffled, None).collect()), key=repr)
        bulk2 = sorted(map(tuple, event_jobs.bulk_reading_submission(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert repr(again) == repr(base)
    assert repr(roll2) == repr(roll)
    assert [b[2:] for b in bulk2] == [b[2:] for b in bulk] and len(bulk2) == len(bulk)


def test_pages_cover_the_table_once(spark, folder):
    cons = read_table(spark, folder, "consumption")
    n = cons.count()
    seen = []
    offset = 0
    while offset < n:
        seen += [r.id for r in selection.page(cons, ["id"], limit=1000, offset=offset).collect()]
        offset += 1000
    assert sorted(seen) == seen and len(seen) == n == len(set(seen))


@pytest.mark.parametrize("sorted_rows", [10, 400, 10_000])
def test_late_pages_are_found_by_counts(spark, sorted_rows):
    rng = random.Random(4)
    # Made up for the test: nulls, a value that half of the rows share, and others spread unevenly.
    keys = [None] * 60 + [50] * 1500 + [int(rng.paretovariate(0.4)) for _ in range(1500)]
    rows = [(key, k) for k, key in enumerate(keys)]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "key long, id long").repartition(4).cache()
    for offset in (0, 30, 55, 700, 2000, 2990, 3055, 3060, 9000):
        got = selection.page(table, ["key", "id"], 20, offset, sorted_rows).collect()
        assert [tuple(r) for r in got] == ordered[offset : offset + 20], offset
    inside, before = selection.enclose(table, "id", 2501, 2520, 50)
    assert inside.count() <= 50 and before <= 2500


def test_late_pages_by_time(spark):
    start = dt.datetime(2007, 3, 11, 1)
    rows = [(k, start + dt.timedelta(minutes=k // 3, microseconds=k % 3 // 2)) for k in range(3000)]
    table = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz").repartition(4)
    got = selection.page(table, ["timestamp", "id"], 7, 2000, 20).collect()
    assert [tuple(r) for r in got] == rows[2000:2007]


def test_validate_submitted_rows(spark):
    rows = [
        ("1", "2007-01-01T00:00:00", "1.5", "240", "0", "1", "17"),
        ("1.5", "2007-01-01T00:00:00", "1.5", "240", "0", "1", "17"),
        ("2", "2007-01-01T00:01:00", "NaN", "240", "0", "1", "17"),
        ("3", None, "1.0", "240", "0", "1", "17"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in events.DECODED))
    valid, rejected = events.validate_readings(df)
    assert [(r.meter_id, r.timestamp, r.global_active_power) for r in valid.collect()] == [
        (1, dt.datetime(2007, 1, 1), 1.5)
    ]
    assert sorted(r.reason for r in rejected.collect()) == ["invalid_value", "invalid_value", "missing_field"]
    with pytest.raises(ValueError):
        events.validate_readings(df, mode="fail")
    ok, _ = events.validate_readings(df.limit(1), mode="fail")
    assert ok.count() == 1


def test_layout_round_trip_law(spark, folder):
    from voltaic.plans.selection import store_readings_by_day

    back = store_readings_by_day(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    src = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "readings")
    assert repr(sorted(map(tuple, back.drop("day").collect()))) == repr(sorted(map(tuple, src.collect())))
    assert fresh_location(spark, "x") != fresh_location(spark, "x")


def test_csv_files_load_end_to_end(spark, tmp_path):
    from voltaic.plans.history import load_history
    from voltaic.sources.topic import publish_to_files

    header = "Date,Time,Global_active_power,Global_reactive_power,Voltage,Global_intensity,Sub_metering_1,Sub_metering_2,Sub_metering_3\n"
    # Made-up minute lines for the test; site-b holds an impossible date and is refused whole.
    (tmp_path / "site-a.csv").write_text(header + "9/3/07,04:17:00,0.816,0.074,236.52,3.4,2.0,0.0,5.0\n"
                                         "9/3/07,04:18:00,?,?,?,?,?,?,?\n" "2/1/2007,00:00:00,2.5,0.31,236.9,10.7,4.0,0.0,6.0\n")
    (tmp_path / "site-b.csv").write_text(header + "31/2/07,05:10:00,0.9,0.05,235.5,3.8,0.0,2.0,6.0\n")
    raw = read_history_csv(spark, str(tmp_path))
    dest = fresh_location(spark, "test_csv_load")
    first = load_history(spark, raw, dest)
    assert first.rows_loaded == 3
    rows = sorted(first.consumption.collect(), key=lambda r: r.id)
    assert [(r.date, r.time, r.global_active_power) for r in rows] == [
        (dt.date(2007, 3, 9), "04:17:00", 0.816), (dt.date(2007, 3, 9), "04:18:00", None), (dt.date(2007, 1, 2), "00:00:00", 2.5)
    ]
    assert [(r.file_name.rsplit("/", 1)[-1], r.bad_value) for r in first.rejected_files.collect()] == [("site-b.csv", "31/2/07")]
    again = load_history(spark, read_history_csv(spark, str(tmp_path)), dest)
    assert sorted(map(tuple, again.consumption.collect())) == sorted(map(tuple, rows))
    events_dir = fresh_location(spark, "test_publish_files")
    from voltaic.operators.events import encode_readings
    from voltaic.schemas import READINGS
    readings = spark.createDataFrame([(1, 3, dt.datetime(2007, 1, 1), 1.0, 240.0, 0.0, 1.0, 17.0)], READINGS)
    assert publish_to_files(encode_readings(readings), events_dir) == 1
    assert spark.read.parquet(events_dir).first().key == "3"


def test_time_literals_ignore_the_session_time_zone(spark):
    from voltaic.schemas import READINGS

    r = spark.createDataFrame(
        [(1, 7, dt.datetime(2007, 2, 28, 23, 59, 59, 999999), 1.0, 240.0, 0.0, 0.0, 0.0),
         (2, 7, dt.datetime(2007, 3, 1, 0, 0, 0), 1.0, 240.0, 0.0, 0.0, 0.0),
         (3, 7, dt.datetime(2007, 2, 1, 0, 0, 0), 1.0, 240.0, 0.0, 0.0, 0.0)],
        READINGS,
    )
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted(x.reading_id for x in selection.filter_readings(r, [7], "2007-02-01", "2007-02-28").collect())
        stamp = analytics.daily_rollup(r, dt.datetime(2027, 1, 10, 3, 0)).first().computed_at
        gap = spark.createDataFrame(
            [(9, 7, dt.datetime(2007, 3, 11, 2, 30, 0, 5), 1.0, 240.0, 0.0, 0.0, 0.0)], READINGS
        )
        text = events.encode_readings(gap).first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert got == [1, 3]
    assert stamp == dt.datetime(2027, 1, 10, 3, 0)
    assert '"timestamp":"2007-03-11T02:30:00.000005"' in text


def test_windowed_publishing_sends_every_event_once_in_order(spark, monkeypatch):
    from voltaic.sources import topic

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    readings = read_table(spark, folder, "readings")
    landed = []

    def fake_send(events, servers, name, **options):
        # Stands in for the Kafka sink: keeps each window's events in task order.
        rows = [tuple(r) for r in events.collect()]
        landed.append(rows)
        return len(rows)

    monkeypatch.setattr(topic, "publish_to_kafka", fake_send)
    sent = topic.publish_readings_to_kafka(readings, "broker:9092", "meter-readings", window_hours=24 * 14)
    assert sent == readings.count() == sum(len(w) for w in landed)
    assert len(landed) > 1
    import json

    last_seen = {}
    for window in landed:
        for key, value in window:
            ts = json.loads(value)["timestamp"]
            assert ts >= last_seen.get(key, ""), (key, ts)
            last_seen[key] = ts
