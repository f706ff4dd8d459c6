"""Data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import cleaning, quality
from voltaic.plans.history import _HEADER, _WS_SQL, _any_date_sql, _plain_number_sql
from voltaic.sources.history import conform_columns
from voltaic.sources.tables import read_table


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(read_table(spark, tables_dir, "readings"))


def unregistered_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unregistered_meter_readings(
        read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "meters")
    )


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_readings(read_table(spark, tables_dir, "readings"))


def meter_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.meter_day_coverage(read_table(spark, tables_dir, "readings"))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reading_gaps(read_table(spark, tables_dir, "readings"))


def event_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_redeliveries(read_table(spark, tables_dir, "reading_events"))


def events_vs_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.events_vs_readings(
        read_table(spark, tables_dir, "reading_events"), read_table(spark, tables_dir, "readings")
    )


def consumption_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.consumption_duplicates(read_table(spark, tables_dir, "consumption"))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unusual_days(read_table(spark, tables_dir, "readings"))


def history_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file counts, with repeats judged on the text exactly as uploaded."""
    raw = conform_columns(read_table(spark, tables_dir, "power_history"), keep=["file_name", "line_no"])
    return cleaning.history_file_quality(raw)


DUPLICATE_READINGS_SQL = """
SELECT meter_id, "timestamp", count(*) AS copies,
  (count(DISTINCT (global_active_power, voltage, sub_metering_1, sub_metering_2, sub_metering_3)) = 1) AS identical,
  min(reading_id) AS first_id, max(reading_id) AS last_id
FROM readings GROUP BY 1, 2 HAVING count(*) >= 2
"""

UNREGISTERED_METER_READINGS_SQL = """
SELECT meter_id, count(*) AS readings, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM readings WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY 1
"""

LATE_READINGS_SQL = """
SELECT reading_id, meter_id, "timestamp", CAST(floor(epoch_us(prev - "timestamp") / 1000000) AS BIGINT) AS lag_seconds
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY meter_id ORDER BY reading_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM readings
) WHERE prev > "timestamp"
"""

METER_DAY_COVERAGE_SQL = """
SELECT meter_id, CAST("timestamp" AS DATE) AS day,
  count(DISTINCT date_trunc('minute', "timestamp")) AS minutes_covered, count(*) AS rows,
  count(*) FILTER (WHERE global_active_power = 0 AND voltage = 0 AND sub_metering_1 = 0
                   AND sub_metering_2 = 0 AND sub_metering_3 = 0) AS zero_rows,
  1440 - count(DISTINCT date_trunc('minute', "timestamp")) AS missing_minutes
FROM readings GROUP BY 1, 2
"""

READING_GAPS_SQL = """
SELECT meter_id, gap_start, gap_end, CAST(floor(epoch_us(gap_end - gap_start) / 60000000) AS BIGINT) AS gap_minutes
FROM (
  SELECT meter_id, lag(t) OVER (PARTITION BY meter_id ORDER BY t) AS gap_start, t AS gap_end
  FROM (SELECT DISTINCT meter_id, "timestamp" AS t FROM readings)
) WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 3600000000
"""

EVENT_REDELIVERIES_SQL = """
SELECT key, value, count(DISTINCT (partition, "offset")) AS offsets, count(*) AS landed, min("offset") AS first_offset
FROM reading_events GROUP BY 1, 2 HAVING count(*) > 1
"""

CONSUMPTION_DUPLICATES_SQL = """
SELECT date, time, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM consumption
GROUP BY date, time, global_active_power, global_reactive_power, voltage, global_intensity,
         sub_metering_1, sub_metering_2, sub_metering_3
HAVING count(*) >= 2
"""

_TIME = "trim(\"Time\", " + _WS_SQL + ")"
_ALL_MISSING = " AND ".join(f"({_plain_number_sql(chr(34) + c + chr(34))}) IS NULL" for c in _HEADER[2:])

HISTORY_FILE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE {_ALL_MISSING}) AS gap_lines,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match({_TIME}, '\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
        AND TRY_CAST(split_part({_TIME}, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part({_TIME}, ':', 2) AS INT) <= 59
        AND TRY_CAST(split_part({_TIME}, ':', 3) AS INT) <= 59, false)) AS bad_times,
  count(*) FILTER (WHERE ({_any_date_sql(chr(34) + "Date" + chr(34))}) IS NULL) AS bad_dates,
  count(*) - count(DISTINCT ({", ".join(chr(34) + c + chr(34) for c in _HEADER)})) AS repeated_lines,
  count(*) FILTER (WHERE ({_any_date_sql(chr(34) + "Date" + chr(34))}) IS NULL) = 0 AS loadable
FROM power_history GROUP BY file_name
"""

# NaN is recognised by its text (see the analysis statements).
UNUSUAL_DAYS_SQL = """
WITH d AS (
  SELECT meter_id, CAST("timestamp" AS DATE) AS day, avg(global_active_power) AS m FROM readings GROUP BY 1, 2
), f AS (SELECT * FROM d WHERE NOT (CAST(m AS VARCHAR) IN ('nan', '-nan'))),
s AS (
  SELECT meter_id, avg(m) AS mu, stddev_pop(m) AS sigma FROM f GROUP BY 1
  HAVING count(*) >= 7 AND stddev_pop(m) > 0
)
SELECT f.meter_id, day, m AS daily_mean, (m - mu) / sigma AS z
FROM f JOIN s USING (meter_id) WHERE abs(m - mu) > 3 * sigma
"""
