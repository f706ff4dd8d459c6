"""Analysis jobs over the stored readings and rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import analytics
from voltaic.operators.selection import filter_readings
from voltaic.sources.tables import read_table

REPORT_START = "2007-03-01"
REPORT_END = "2007-03-31"


def daily_average_power(spark: SparkSession, tables_dir: str, meters=None, start=None, end=None) -> DataFrame:
    """Mean active power per meter and day, four decimals."""
    return analytics.daily_averages(filter_readings(read_table(spark, tables_dir, "readings"), meters, start, end))


def hourly_power_profile(spark: SparkSession, tables_dir: str, meters=None, start=None, end=None) -> DataFrame:
    """Pooled mean power per meter and hour of day, with counts."""
    return analytics.hourly_profile(filter_readings(read_table(spark, tables_dir, "readings"), meters, start, end))


def fleet_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day the hour in which all meters together draw the most power."""
    return analytics.fleet_peak_demand(read_table(spark, tables_dir, "readings"))


def peak_hour(spark: SparkSession, tables_dir: str, meters=None, start=None, end=None) -> DataFrame:
    """Each meter's hour of day with the highest mean power."""
    return analytics.peak_hour(filter_readings(read_table(spark, tables_dir, "readings"), meters, start, end))


def category_energy(spark: SparkSession, tables_dir: str, meters=None, start=None, end=None) -> DataFrame:
    """Per meter energy of kitchen, laundry and water heater / AC."""
    return analytics.category_totals(filter_readings(read_table(spark, tables_dir, "readings"), meters, start, end))


def meter_range_report(
    spark: SparkSession, tables_dir: str, meters=None, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    """The dashboard report for every meter, or those given, over March 2007 or other days."""
    readings = filter_readings(read_table(spark, tables_dir, "readings"), meters, start, end)
    return analytics.meter_range_report(readings)


def top_meters_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_meters_by_readings(read_table(spark, tables_dir, "readings"))


def approx_meters_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_meters_per_day(read_table(spark, tables_dir, "readings"))


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_power_quantiles(read_table(spark, tables_dir, "readings"))


def rollup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.audit_rollup(read_table(spark, tables_dir, "daily_rollup"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.audit_load(read_table(spark, tables_dir, "consumption"))


# Exact half-up rounding of a mean of non-negative values to four decimals,
# in integer millionths, with NaN propagating.  NaN is recognised by its text
# throughout these statements: on a Parquet view DuckDB can fold isnan() to
# false from the file statistics.
_MEAN_4DP = """CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'nan'::DOUBLE ELSE
  CAST((2 * sum(TRY_CAST(round({c} * 1000000) AS HUGEINT)) + 100 * count(*)) // (200 * count(*)) AS DOUBLE) / 10000
END"""
_SUM_4DP = """CASE WHEN bool_or((CAST({c} AS VARCHAR) IN ('nan', '-nan'))) THEN 'nan'::DOUBLE ELSE
  CAST((2 * sum(TRY_CAST(round({c} * 1000000) AS HUGEINT)) + 100) // 200 AS DOUBLE) / 10000
END"""

DAILY_AVERAGE_POWER_SQL = f"""
SELECT meter_id, CAST("timestamp" AS DATE) AS day, {_MEAN_4DP.format(c="global_active_power")} AS avg_power
FROM readings GROUP BY 1, 2
"""

HOURLY_POWER_PROFILE_SQL = """
SELECT meter_id, CAST(hour("timestamp") AS INTEGER) AS hour, avg(global_active_power) AS mean_power,
       count(*) AS readings, min("timestamp") AS first_seen
FROM readings GROUP BY 1, 2
"""

PEAK_HOUR_SQL = f"""
WITH h AS (
  SELECT meter_id, CAST(hour("timestamp") AS INTEGER) AS hour,
         avg(global_active_power) AS m, min("timestamp") AS first_seen,
         {_MEAN_4DP.format(c="global_active_power")} AS m4
  FROM readings GROUP BY 1, 2
)
SELECT meter_id, hour AS peak_hour, m4 AS avg_power FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY m DESC, first_seen) AS rn
  FROM h WHERE NOT (CAST(m AS VARCHAR) IN ('nan', '-nan'))
) WHERE rn = 1
"""

CATEGORY_ENERGY_SQL = f"""
SELECT meter_id, {_SUM_4DP.format(c="sub_metering_1")} AS kitchen,
       {_SUM_4DP.format(c="sub_metering_2")} AS laundry,
       {_SUM_4DP.format(c="sub_metering_3")} AS water_heater_ac
FROM readings GROUP BY 1
"""

ROLLUP_AUDIT_SQL = """
SELECT count(*) AS aggregate_rows, count(DISTINCT meter_id) AS meters FROM daily_rollup
"""

LOAD_AUDIT_SQL = """
SELECT count(*) AS records, min(id) AS first_id, arg_min(date, id) AS first_date FROM consumption
"""

TOP_METERS_BY_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, meter_id) AS INTEGER) AS rank, meter_id, n AS readings,
       n / (SELECT count(*) FROM readings) AS share
FROM (SELECT meter_id, count(*) AS n FROM readings GROUP BY 1 ORDER BY n DESC, meter_id LIMIT 10)
"""

METER_RANGE_REPORT_SQL = f"""
WITH r AS (
  SELECT * FROM readings
  WHERE "timestamp" >= TIMESTAMP '2007-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2007-04-01 00:00:00'
), d AS (
  SELECT meter_id, CAST("timestamp" AS DATE) AS day, avg(global_active_power) AS m FROM r GROUP BY 1, 2
), best AS (
  SELECT meter_id, day AS best_day FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY m DESC, day) AS rn FROM d WHERE NOT (CAST(m AS VARCHAR) IN ('nan', '-nan'))
  ) WHERE rn = 1
), h AS (
  SELECT meter_id, CAST(hour("timestamp") AS INTEGER) AS hour, avg(global_active_power) AS m,
         min("timestamp") AS first_seen, {_MEAN_4DP.format(c="global_active_power")} AS m4
  FROM r GROUP BY 1, 2
), peak AS (
  SELECT meter_id, hour AS peak_hour, m4 AS peak_avg FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY m DESC, first_seen) AS rn
    FROM h WHERE NOT (CAST(m AS VARCHAR) IN ('nan', '-nan'))
  ) WHERE rn = 1
), e AS (
  SELECT meter_id, count(DISTINCT CAST("timestamp" AS DATE)) AS days,
         {_SUM_4DP.format(c="sub_metering_1")} AS kitchen,
         {_SUM_4DP.format(c="sub_metering_2")} AS laundry,
         {_SUM_4DP.format(c="sub_metering_3")} AS water_heater_ac
  FROM r GROUP BY 1
)
SELECT e.meter_id, days, best_day, peak_hour, peak_avg, kitchen, laundry, water_heater_ac
FROM e LEFT JOIN best USING (meter_id) LEFT JOIN peak USING (meter_id)
"""


def meter_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load factor (mean over peak power) for every meter."""
    return analytics.meter_load_factor(read_table(spark, tables_dir, "readings"))


def appliance_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appliance-group energy and shares per meter and hour of day."""
    return analytics.appliance_share_by_hour(read_table(spark, tables_dir, "readings"))


METER_LOAD_FACTOR_SQL = """
SELECT meter_id, day, avg_power, peak_power,
       CASE WHEN peak_power > 0 AND NOT (CAST(peak_power AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(peak_power AS VARCHAR) IN ('inf', '-inf')) AND NOT (CAST(avg_power AS VARCHAR) IN ('nan', '-nan'))
            THEN avg_power / peak_power END AS load_factor
FROM (
  SELECT meter_id, CAST("timestamp" AS DATE) AS day, avg(global_active_power) AS avg_power,
         max(global_active_power) AS peak_power
  FROM readings GROUP BY 1, 2
)
"""

APPLIANCE_SHARE_BY_HOUR_SQL = """
SELECT meter_id, hour, kitchen_wh, laundry_wh, water_heater_ac_wh,
          CASE WHEN t <> 0 THEN kitchen_wh / t END AS kitchen_share,
          CASE WHEN t <> 0 THEN laundry_wh / t END AS laundry_share,
          CASE WHEN t <> 0 THEN water_heater_ac_wh / t END AS water_heater_ac_share
FROM (
  SELECT meter_id, CAST(hour("timestamp") AS INTEGER) AS hour, sum(sub_metering_1) AS kitchen_wh,
         sum(sub_metering_2) AS laundry_wh, sum(sub_metering_3) AS water_heater_ac_wh,
         sum(sub_metering_1) + sum(sub_metering_2) + sum(sub_metering_3) AS t
  FROM readings GROUP BY 1, 2
)
"""


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean power per meter and day of week."""
    return analytics.weekday_profile(read_table(spark, tables_dir, "readings"))


def meter_baseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night-time (00:00-05:00) 10th-percentile power per meter."""
    return analytics.meter_baseload(read_table(spark, tables_dir, "readings"))


WEEKDAY_PROFILE_SQL = """
SELECT meter_id, CAST(dayofweek("timestamp") + 1 AS INTEGER) AS weekday, avg(global_active_power) AS mean_power,
       count(*) AS readings
FROM readings GROUP BY 1, 2
"""
