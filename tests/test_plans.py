"""Physical plans: filters reach the scan, partitions are pruned, no Python UDF on hot paths."""

import os

import pytest

from voltaic.plans import analysis, events, history, quality, selection
from voltaic.sources.layout import read_readings_by_day, write_readings_by_day
from voltaic.sources.tables import fresh_location, read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filters_reach_the_scan(spark, folder):
    p = plan(selection.readings_in_range(spark, folder))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in p
    assert "LessThan(timestamp" in p
    p = plan(selection.consumption_in_range(spark, folder))
    assert "GreaterThanOrEqual(date" in p and "LessThanOrEqual(date" in p


def test_scans_read_only_needed_columns(spark, folder):
    p = plan(analysis.daily_average_power(spark, folder))
    assert "ReadSchema: struct<meter_id:bigint,timestamp:timestamp_ntz,global_active_power:double>" in p


@pytest.mark.parametrize(
    "job",
    [analysis.daily_average_power, analysis.peak_hour, analysis.category_energy,
     events.decode_reading_events, quality.late_readings, history.coerce_history_measures],
)
def test_no_python_in_hot_paths(spark, folder, job):
    p = plan(job(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_day_layout_prunes_partitions(spark, folder):
    path = fresh_location(spark, "test_layout")
    write_readings_by_day(read_table(spark, folder, "readings"), path)
    stored = read_readings_by_day(spark, path)
    one_day = stored.where("day = DATE '2007-02-01' AND meter_id = 7")
    p = plan(one_day)
    assert "PartitionFilters: [isnotnull(day" in p and "PushedFilters: [IsNotNull(meter_id), EqualTo(meter_id,7)]" in p
    src = read_table(spark, folder, "readings").where("to_date(timestamp) = DATE '2007-02-01' AND meter_id = 7")
    assert sorted(map(tuple, one_day.drop("day").collect())) == sorted(map(tuple, src.collect()))
    assert stored.count() == read_table(spark, folder, "readings").count()


def test_duplicate_reading_ids_are_refused(spark, folder):
    readings = read_table(spark, folder, "readings")
    with pytest.raises(ValueError, match="not unique"):
        write_readings_by_day(readings.unionByName(readings.limit(1)), fresh_location(spark, "test_layout_dup"))


def test_meter_report_reads_the_readings_once(spark, folder):
    assert plan(analysis.meter_range_report(spark, folder)).count("readings.parquet") == 1
