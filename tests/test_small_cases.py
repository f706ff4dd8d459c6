"""Worked examples on small rows built here, including odd ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltaic.functions.dates import parse_any_date, parse_date_param
from voltaic.operators import analytics, backfill, changes, cleaning, quality, selection
from voltaic.schemas import CONSUMPTION, CONSUMPTION_CHANGES, METERS, READINGS
from voltaic.sources.history import conform_columns

T0 = dt.datetime(2027, 1, 10, 3, 0)


def readings(spark, rows):
    """rows: (reading_id, meter_id, timestamp, power, voltage, s1, s2, s3)."""
    return spark.createDataFrame(rows, READINGS)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def evening(spark):
    return readings(
        spark,
        [
            (11, 4, ts("2007-04-03 06:30:00"), 0.25, 231.0, 0.0, 7.0, 1.5),
            (12, 4, ts("2007-04-03 17:10:00"), 1.5, 232.5, 4.0, 0.0, 1.5),
            (13, 4, ts("2007-04-03 17:40:00"), 2.0, 232.0, 4.5, 0.5, 0.0),
            (14, 4, ts("2007-04-09 06:45:00"), 0.75, 230.0, 0.0, 0.0, 9.0),
        ],
    )


def test_daily_peak_and_energy_worked_by_hand(evening):
    daily = {r.day: r.avg_power for r in analytics.daily_averages(evening).collect()}
    assert daily == {dt.date(2007, 4, 3): 1.25, dt.date(2007, 4, 9): 0.75}
    peak = analytics.peak_hour(evening).collect()
    assert [(r.meter_id, r.peak_hour, r.avg_power) for r in peak] == [(4, 17, 1.75)]
    energy = analytics.category_totals(evening).first()
    assert (energy.kitchen, energy.laundry, energy.water_heater_ac) == (8.5, 7.5, 12.0)
    first = {r.day: r for r in analytics.daily_rollup(evening, T0).collect()}[dt.date(2007, 4, 3)]
    assert (first.avg_power, first.peak_power, first.kitchen_wh, first.laundry_wh, first.water_heater_ac_wh) == (
        1.25, 2.0, 8.5, 7.5, 3.0,
    )
    assert first.samples == 3


def test_values_below_a_millionth_count(spark):
    r = readings(
        spark,
        [
            (1, 1, ts("2007-02-01 08:00:00"), 1.0000001, 240.0, 4e-7, 0.0, 0.0),
            (2, 1, ts("2007-02-01 09:00:00"), 1.0000004, 240.0, 4e-7, 0.0, 0.0),
            (3, 2, ts("2007-02-01 09:00:00"), 2e12, 240.0, 1.0, 0.0, 0.0),
            (4, 2, ts("2007-02-01 10:00:00"), 1.0, 240.0, 1.0, 0.0, 0.0),
        ],
    )
    assert {x.meter_id: x.peak_hour for x in analytics.peak_hour(r).collect()} == {1: 9, 2: 9}
    roll = {x.meter_id: x for x in analytics.daily_rollup(r, T0).collect()}
    assert roll[1].kitchen_wh == pytest.approx(8e-7) and roll[2].avg_power == pytest.approx(1e12 + 0.5)


def test_gaps_and_lags_ignore_the_session_time_zone(spark):
    # Clocks in New York skip the hour from 02:00 on this day.
    times = ["00:30:00", "02:29:00", "04:00:00"]
    rows = [(3 - k, 1, ts(f"2007-03-11 {t}"), 1.0, 240.0, 0.0, 0.0, 0.0) for k, t in enumerate(times)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            gaps = quality.reading_gaps(readings(spark, rows)).select("gap_minutes").collect()
            assert sorted(g.gap_minutes for g in gaps) == [91, 119]
            late = quality.late_readings(readings(spark, rows)).select("lag_seconds").collect()
            assert sorted(x.lag_seconds for x in late) == [5460, 12600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rounding_is_half_up_on_exact_means(spark):
    r = readings(
        spark,
        [
            (1, 1, ts("2007-01-01 00:00:00"), 0.0625, 240.0, 0.0, 0.0, 0.0),
            (2, 1, ts("2007-01-01 00:01:00"), 0.0, 240.0, 0.0, 0.0, 0.0),
            (3, 2, ts("2007-01-01 00:00:00"), 1.00005, 240.0, 0.00005, 0.0, 0.0),
        ],
    )
    got = {x.meter_id: x.avg_power for x in analytics.daily_averages(r).collect()}
    assert got == {1: 0.0313, 2: 1.0001}
    cat = {x.meter_id: x.kitchen for x in analytics.category_totals(r).collect()}
    assert cat[2] == 0.0001


def test_peak_hour_tie_goes_to_earliest_hour_seen(spark):
    r = readings(
        spark,
        [
            (1, 1, ts("2007-01-01 20:00:00"), 2.0, 240.0, 0.0, 0.0, 0.0),
            (2, 1, ts("2007-01-02 08:00:00"), 2.0, 240.0, 0.0, 0.0, 0.0),
        ],
    )
    assert analytics.peak_hour(r).first().peak_hour == 20
    pooled = readings(
        spark,
        [
            (1, 1, ts("2007-01-01 08:00:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (2, 1, ts("2007-01-01 08:01:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (3, 1, ts("2007-01-01 08:02:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (4, 1, ts("2007-01-02 08:00:00"), 5.0, 240.0, 0.0, 0.0, 0.0),
            (5, 1, ts("2007-01-02 09:00:00"), 2.5, 240.0, 0.0, 0.0, 0.0),
        ],
    )
    assert analytics.peak_hour(pooled).first().peak_hour == 9


def test_nan_propagates_and_nan_hours_are_ignored(spark):
    r = readings(
        spark,
        [
            (1, 1, ts("2007-01-01 08:00:00"), float("nan"), 240.0, 0.0, 0.0, 0.0),
            (2, 1, ts("2007-01-01 09:00:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (3, 2, ts("2007-01-01 09:00:00"), float("nan"), 240.0, 0.0, 0.0, 0.0),
        ],
    )
    daily = {x.meter_id: x.avg_power for x in analytics.daily_averages(r).collect()}
    assert math.isnan(daily[1]) and math.isnan(daily[2])
    peaks = {x.meter_id: x.peak_hour for x in analytics.peak_hour(r).collect()}
    assert peaks == {1: 9}
    roll = {x.meter_id: x for x in analytics.daily_rollup(r, T0).collect()}
    assert math.isnan(roll[1].peak_power) and roll[1].samples == 2


def test_date_forms(spark):
    texts = ["1/1/68", "1/1/69", "2007-1-5", "31/2/07", " 5/1/2007\t", "n/a", "", None, "5/1/07", "2007-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_any_date(F.col("t")).alias("d")).collect()]
    assert got == [
        dt.date(2068, 1, 1), dt.date(1969, 1, 1), dt.date(2007, 1, 5), None, dt.date(2007, 1, 5),
        None, None, None, dt.date(2007, 1, 5), None,
    ]
    assert parse_date_param("1/3/07") == dt.date(2007, 3, 1)
    with pytest.raises(ValueError):
        parse_date_param("not-a-date")


def test_legacy_migration_round_trip(spark):
    df = spark.createDataFrame(
        [("5/1/2007",), ("1/1/70",), ("1/1/69",), ("2007-01-05",), (" 5/1/2007",), ("31/2/2007",)], "Date string"
    ).select(F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"), "Date")
    got = [r.date for r in cleaning.migrate_text_dates(df).collect()]
    assert got == [dt.date(2007, 1, 5), dt.date(1970, 1, 1), dt.date(2069, 1, 1), None, None, None]
    cons = spark.createDataFrame([(1, dt.date(2007, 1, 5), "00:00:00") + (None,) * 7], CONSUMPTION)
    text = cleaning.legacy_date_text(cons).first().date_text
    assert text == "5/1/2007"


def test_time_rule(spark):
    rows = [(i, dt.date(2007, 1, 2), t) + (None,) * 7 for i, t in enumerate(["0:1:0", "00:01", "24:00:00", "23:59:60", " 23:59:59 ", None])]
    df = spark.createDataFrame(rows, CONSUMPTION)
    got = {r.id: r.timestamp for r in cleaning.history_timestamps(df).collect()}
    assert got == {0: dt.datetime(2007, 1, 2, 0, 1, 0), 4: dt.datetime(2007, 1, 2, 23, 59, 59)}


def test_conform_columns_by_name(spark):
    header = ["Date", "Time", "Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
              "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
    shuffled = ["Index"] + list(reversed(header)) + ["extra"]
    df = spark.createDataFrame([tuple(str(i) for i in range(len(shuffled)))], ", ".join(f"`{c}` string" for c in shuffled))
    assert conform_columns(df).columns == header
    with pytest.raises(ValueError, match="Voltage"):
        conform_columns(df.drop("Voltage"))


def test_registry_batches(spark):
    meters = spark.createDataFrame(
        [(1, "Meter A", dt.datetime(2026, 1, 1)), (2, "Meter B", dt.datetime(2026, 1, 1))], METERS
    )
    creates = spark.createDataFrame(
        [(1, "create", None, "Meter C"), (2, "create", None, "\tMeter C"), (3, "create", None, "meter a"),
         (4, "create", None, "  "), (5, "create", None, "x" * 101), (6, "create", None, "Meter A")],
        "seq long, action string, meter_id long, name string",
    )
    got = {r.seq: (r.status, r.meter_id) for r in changes.register_meters(meters, creates, T0).report.collect()}
    assert got == {1: ("created", 3), 2: ("name_taken", None), 3: ("created", 5), 4: ("name_required", None),
                   5: ("too_long", None), 6: ("name_taken", None)}
    renames = spark.createDataFrame(
        [(1, "rename", 1, "Meter A2"), (2, "rename", 99, "Z"), (3, "rename", 2, " "), (4, "rename", 2, "Meter A"),
         (5, "rename", 1, "Meter A")],
        "seq long, action string, meter_id long, name string",
    )
    c = changes.rename_meters(meters, renames)
    got = {r.seq: r.status for r in c.report.collect()}
    assert got == {1: "renamed", 2: "not_found", 3: "name_required", 4: "name_taken", 5: "renamed"}
    assert {r.meter_id: r.name for r in c.table.collect()} == {1: "Meter A", 2: "Meter B"}


def test_consumption_patch_and_append(spark):
    cons = spark.createDataFrame(
        [(1, dt.date(2007, 1, 1), "00:00:00", 1.0, 0.2, 231.5, 3.5, 2.0, 0.0, 9.0),
         (2, dt.date(2007, 1, 1), "00:01:00", 2.0, 0.2, 231.5, 3.5, 2.0, 0.0, 9.0)],
        CONSUMPTION,
    )
    none7 = (None,) * 7
    reqs = spark.createDataFrame(
        [
            (1, "update", 1, ["voltage"], None, None) + none7,
            (2, "update", 1, ["date"], None, None) + none7,
            (3, "update", 2, ["global_active_power"], None, None, 9.99) + (None,) * 6,
            (4, "update", 2, ["global_active_power"], None, None, 8.88) + (None,) * 6,
            (5, "update", 999999, ["voltage"], None, None) + none7,
            (6, "update", 2, ["id"], None, None) + none7,
            (7, "insert", None, None, "1/1/07", "00:02:00", 1.23, 0.2, 231.5, 3.5, 2.0, 0.0, 9.0),
            (8, "insert", None, None, None, "00:03:00") + none7,
            (9, "delete", 1, None, None, None) + none7,
            (10, "update", 1, ["voltage"], None, None, None, None, 230.0, None, None, None, None),
        ],
        CONSUMPTION_CHANGES,
    )
    p = changes.patch_consumption(cons, reqs.where("op = 'update'"))
    rows = {r.id: r for r in p.table.collect()}
    assert rows[1].voltage == 230.0 and rows[1].global_active_power == 1.0
    assert rows[2].global_active_power == 8.88
    status = {r.seq: r.status for r in p.report.collect()}
    assert status == {1: "updated", 2: "rejected", 3: "updated", 4: "updated", 5: "not_found", 6: "rejected", 10: "updated"}
    a = changes.append_consumption(cons, reqs.where("op = 'insert'"))
    rep = {r.seq: (r.status, r.new_id, r.date) for r in a.report.collect()}
    assert rep == {7: ("created", 9, dt.date(2007, 1, 1)), 8: ("rejected", None, None)}
    assert a.table.count() == 3
    s = changes.apply_consumption_changes(cons, reqs)
    final = {r.id: r for r in s.table.collect()}
    assert set(final) == {2, 3}
    outcome = {r.seq: r.status for r in s.report.collect()}
    assert outcome[9] == "applied" and outcome[10] == "not_found" and outcome[1] == "applied"


def test_reading_removals_credit_lowest_seq(spark):
    r = readings(
        spark,
        [(i, 5 if i < 3 else 6, ts("2007-01-01 00:00:00") + dt.timedelta(minutes=i), 1.0, 240.0, 0.0, 0.0, 0.0) for i in range(1, 5)],
    )
    removals = spark.createDataFrame(
        [(1, 1, None), (2, None, 5), (3, 2, None), (4, 999, None), (5, None, 77), (6, 3, 6), (7, None, None)],
        "seq long, reading_id long, meter_id long",
    )
    c = changes.apply_reading_removals(r, removals)
    got = {x.seq: (x.removed, x.outcome) for x in c.report.collect()}
    assert got == {1: (1, "deleted"), 2: (1, "deleted"), 3: (0, "not_found"), 4: (0, "not_found"),
                   5: (0, "deleted"), 6: (0, "rejected"), 7: (0, "rejected")}
    assert sorted(x.reading_id for x in c.table.collect()) == [3, 4]
    purge = changes.purge_meter_readings(r, spark.createDataFrame([(5,), (77,)], "meter_id long"))
    assert {x.meter_id: x.deleted for x in purge.report.collect()} == {5: 2, 77: 0}


def test_filter_readings_end_day_is_whole(spark):
    r = readings(
        spark,
        [(1, 7, dt.datetime(2007, 2, 28, 23, 59, 59, 999999), 1.0, 240.0, 0.0, 0.0, 0.0),
         (2, 7, dt.datetime(2007, 3, 1, 0, 0, 0), 1.0, 240.0, 0.0, 0.0, 0.0)],
    )
    got = [x.reading_id for x in selection.filter_readings(r, [7], "2007-02-01", "2007-02-28").collect()]
    assert got == [1]
    assert selection.filter_readings(r, None, "2007-03-02", "2007-03-01").count() == 0
    with pytest.raises(ValueError):
        selection.page(r, ["timestamp"], limit=0)
    with pytest.raises(ValueError):
        selection.page(r, ["timestamp"], limit=100001)


def test_backfill_defaults_and_zero_fill(spark):
    cons = spark.createDataFrame(
        [(1, dt.date(2007, 1, 1), "00:00:00", None, 0.3, 229.8, 6.5, 4.0, 0.0, 11.0),
         (2, dt.date(2007, 1, 11), "23:59:00", 2.0, 0.2, 231.5, 3.5, 2.0, 0.0, 9.0),
         (3, dt.date(2007, 1, 12), "00:00:00", 2.0, 0.2, 231.5, 3.5, 2.0, 0.0, 9.0),
         (4, dt.date(2007, 1, 2), "bad", 2.0, 0.2, 231.5, 3.5, 2.0, 0.0, 9.0)],
        CONSUMPTION,
    )
    reqs = spark.createDataFrame(
        [(1, 3, None, None), (2, 4, "2007-01-05", "2007-01-01"), (3, 5, "2007-02-30", None), (4, 6, "2007-01-12", "2007-01-12")],
        "seq long, meter_id long, start_date string, end_date string",
    )
    c = backfill.backfill_readings(cons, reqs)
    rows = sorted((r.seq, r.timestamp, r.global_active_power) for r in c.table.collect())
    assert rows == [(1, dt.datetime(2007, 1, 1), 0.0), (1, dt.datetime(2007, 1, 11, 23, 59), 2.0),
                    (4, dt.datetime(2007, 1, 12), 2.0)]
    report = {r.seq: (r.reason, r.rows) for r in c.report.collect()}
    assert report == {1: (None, 2), 2: ("start_after_end", None), 3: ("bad_start_date", None), 4: (None, 1)}


def test_gaps_and_late_readings(spark):
    r = readings(
        spark,
        [
            (1, 1, ts("2007-01-01 00:00:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (2, 1, ts("2007-01-01 01:00:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (3, 1, ts("2007-01-01 02:00:01"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (4, 1, ts("2007-01-01 01:30:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
            (5, 1, ts("2007-01-01 02:00:01"), 1.0, 240.0, 0.0, 0.0, 0.0),
        ],
    )
    gaps = [(g.gap_start, g.gap_end, g.gap_minutes) for g in quality.reading_gaps(r).collect()]
    assert gaps == []
    r2 = readings(spark, [(1, 1, ts("2007-01-01 00:00:00"), 1.0, 240.0, 0.0, 0.0, 0.0),
                          (2, 1, ts("2007-01-01 01:00:01"), 1.0, 240.0, 0.0, 0.0, 0.0)])
    assert [g.gap_minutes for g in quality.reading_gaps(r2).collect()] == [60]
    late = {x.reading_id: x.lag_seconds for x in quality.late_readings(r).collect()}
    assert late == {4: 1801}
    dup = quality.duplicate_readings(r).collect()
    assert [(d.copies, d.identical, d.first_id, d.last_id) for d in dup] == [(2, True, 3, 5)]


def test_huge_values_fall_back_to_double_sums(spark):
    r = readings(
        spark,
        [
            (1, 1, ts("2007-01-01 00:00:00"), 5e15, 240.0, 4e18, 0.0, 0.0),
            (2, 1, ts("2007-01-01 00:01:00"), 5e15, 240.0, 4e18, 0.0, 0.0),
            (3, 2, ts("2007-01-01 00:00:00"), 9e11, 240.0, 9e11, 0.0, 0.0),
            (4, 2, ts("2007-01-01 00:01:00"), 9e11, 240.0, 9e11, 0.0, 0.0),
        ] + [(10 + i, 2, ts("2007-01-01 00:02:00"), 9e11, 240.0, 9e11, 0.0, 0.0) for i in range(20)],
    )
    daily = {x.meter_id: x.avg_power for x in analytics.daily_averages(r).collect()}
    assert daily == {1: 5e15, 2: 9e11}
    cat = {x.meter_id: x.kitchen for x in analytics.category_totals(r).collect()}
    assert cat[1] == 8e18 and cat[2] == pytest.approx(22 * 9e11)


def test_replay_defaults_and_zero_filled_gaps_pull_averages_down(spark):
    from pyspark.sql import functions as F

    # Minute history for the first half of 2007, every minute present.
    minutes = (
        spark.range(0, 181 * 1440)
        .select(
            (F.col("id") + 1).alias("id"),
            F.date_add(F.lit(dt.date(2007, 1, 1)), (F.col("id") / 1440).cast("int")).alias("date"),
            F.format_string("%02d:%02d:00", ((F.col("id") % 1440) / 60).cast("int"), (F.col("id") % 60).cast("int")).alias("time"),
        )
        .select("id", "date", "time", *[F.lit(1.0).alias(m) for m in
                ["global_active_power", "global_reactive_power", "voltage", "global_intensity",
                 "sub_metering_1", "sub_metering_2", "sub_metering_3"]])
    )
    reqs = spark.createDataFrame([(1, 3, None, None), (2, 4, "2007-01-01", "2007-06-30")],
                                 "seq long, meter_id long, start_date string, end_date string")
    report = {r.seq: r.rows for r in backfill.backfill_readings(minutes, reqs).report.collect()}
    assert report == {1: 15840, 2: 260640}
    last = backfill.backfill_readings(minutes, reqs.where("seq = 1")).table.agg(F.max("timestamp")).first()[0]
    assert last == dt.datetime(2007, 1, 11, 23, 59)
    cons = spark.createDataFrame(
        [(1, dt.date(2007, 1, 1), "00:00:00", 1.5, 0.3, 229.8, 6.5, 4.0, 0.0, 11.0),
         (2, dt.date(2007, 1, 1), "00:01:00", None, None, None, None, None, None, None)],
        CONSUMPTION,
    )
    replayed = backfill.backfill_readings(cons, reqs.where("seq = 1")).table
    with_ids = replayed.withColumn("reading_id", F.monotonically_increasing_id()).select(*READINGS.fieldNames())
    assert analytics.daily_averages(with_ids).first().avg_power == 0.75


def test_consumption_duplicates_treat_signed_zero_and_nan_as_equal(spark):
    d = dt.date(2007, 1, 1)
    rows = [
        (1, d, "00:00:00", 0.0, None, 240.0, float("nan"), 0.0, 1.0, 17.0),
        (2, d, "00:00:00", -0.0, None, 240.0, float("nan"), 0.0, 1.0, 17.0),
        (3, d, "00:00:00", 0.5, None, 240.0, float("nan"), 0.0, 1.0, 17.0),
    ]
    got = [(r.copies, r.first_id, r.last_id) for r in quality.consumption_duplicates(spark.createDataFrame(rows, CONSUMPTION)).collect()]
    assert got == [(2, 1, 2)]
