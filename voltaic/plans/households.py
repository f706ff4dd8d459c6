"""Jobs for single households: reports on their use and supply, and their erasure."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import erasure, households
from voltaic.operators.positions import POSITION
from voltaic.schemas import READING_MEASURES
from voltaic.sources.tables import cut_lineage, fresh_location, read_table, write_report, write_table

log = logging.getLogger(__name__)


def estimate_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings, with the zeros that stand for missing history replaced by estimates.

    Writes the completed readings to a new location and reports how many were
    estimated for each meter.
    """
    completed = cut_lineage(spark, households.estimate_missing_readings(read_table(spark, tables_dir, "readings")), "completed-readings")
    counts = completed.where("estimated").groupBy("meter_id").agg(F.count(F.lit(1)).alias("estimated"))
    write_report(spark, counts, "estimate_missing_readings")
    return completed


def monthly_energy_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each household used each month, in kWh, by appliance group."""
    return households.monthly_energy_statement(read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "meters"))


def voltage_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each meter's supply kept to the permitted voltage, week by week."""
    return households.voltage_quality(read_table(spark, tables_dir, "readings"))


def appliance_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each household's appliance groups ran, to find use that could move to quieter hours."""
    return households.appliance_runs(read_table(spark, tables_dir, "readings"))


def erase_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase every meter with a retire request, registered or not, from all tables and the topic's records.

    Writes the next version of the five tables, a meter's readings before the
    meter itself, and returns how many rows each meter lost.
    """
    requests = read_table(spark, tables_dir, "meter_requests").where("action = 'retire' and meter_id is not null")
    leaving = cut_lineage(spark, requests.select("meter_id").distinct(), "leaving-meters")
    names = ("readings", "reading_events", "stored_positions", "daily_rollup", "meters")
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    erased = cut_lineage(spark, erasure.events_of_meters(tables["reading_events"], leaving), "erased-events")
    for name, table in tables.items():
        gone, key = (erased, POSITION) if name in ("reading_events", "stored_positions") else (leaving, ["meter_id"])
        path = fresh_location(spark, f"erase_meters-{name}")
        write_table(table.join(gone, key, "left_anti").select(*table.columns), path)
        log.info("next version of %s: %s", name, path)
    report = erasure.erasure_report(
        leaving, tables["meters"], tables["readings"], erased, tables["stored_positions"], tables["daily_rollup"]
    )
    write_report(spark, report, "erase_meters")
    return report


_KNOWN = " AND ".join(f"CAST({m} AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')" for m in READING_MEASURES)
_GAP = " AND ".join(f"{m} = 0" for m in READING_MEASURES)

ESTIMATE_MISSING_READINGS_SQL = f"""
WITH marked AS (SELECT *, hour("timestamp") AS h, {_GAP} AS gap FROM readings),
known AS (SELECT * FROM marked WHERE {_KNOWN} AND NOT gap),
by_hour AS (SELECT meter_id, h, {", ".join(f"avg({m}) AS {m}" for m in READING_MEASURES)} FROM known GROUP BY 1, 2),
overall AS (SELECT meter_id, {", ".join(f"avg({m}) AS {m}" for m in READING_MEASURES)} FROM known GROUP BY 1)
SELECT r.reading_id, r.meter_id, r."timestamp",
       {", ".join(f"CASE WHEN gap THEN coalesce(b.{m}, o.{m}, r.{m}) ELSE r.{m} END AS {m}" for m in READING_MEASURES)},
       gap AND o.meter_id IS NOT NULL AS estimated
FROM marked r LEFT JOIN by_hour b ON b.meter_id = r.meter_id AND b.h = r.h LEFT JOIN overall o ON o.meter_id = r.meter_id
"""

MONTHLY_ENERGY_STATEMENT_SQL = f"""
WITH once AS (SELECT DISTINCT meter_id, "timestamp", {", ".join(READING_MEASURES)} FROM readings WHERE {_KNOWN} AND NOT ({_GAP})),
minutes AS (
  SELECT meter_id, date_trunc('minute', "timestamp") AS minute, avg(global_active_power) AS kw,
         avg(sub_metering_1) AS s1, avg(sub_metering_2) AS s2, avg(sub_metering_3) AS s3
  FROM once GROUP BY 1, 2
), months AS (
  SELECT meter_id, CAST(date_trunc('month', minute) AS DATE) AS month, count(*) AS minutes, sum(kw) / 60 AS energy_kwh,
         sum(s1) / 1000 AS kitchen_kwh, sum(s2) / 1000 AS laundry_kwh, sum(s3) / 1000 AS water_heater_ac_kwh
  FROM minutes GROUP BY 1, 2
)
SELECT meter_id, month, name, minutes, energy_kwh, kitchen_kwh, laundry_kwh, water_heater_ac_kwh,
       energy_kwh - kitchen_kwh - laundry_kwh - water_heater_ac_kwh AS other_kwh
FROM months LEFT JOIN meters USING (meter_id)
"""

VOLTAGE_QUALITY_SQL = f"""
WITH intervals AS (
  SELECT meter_id, time_bucket(INTERVAL 10 MINUTE, "timestamp") AS start, avg(voltage) AS v
  FROM readings WHERE CAST(voltage AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND NOT ({_GAP}) GROUP BY 1, 2
)
SELECT meter_id, CAST(date_trunc('week', start) AS DATE) AS week, count(*) AS intervals,
       count(*) FILTER (WHERE v BETWEEN 207 AND 253) AS within, min(v) AS lowest, max(v) AS highest,
       count(*) FILTER (WHERE v BETWEEN 207 AND 253) * 100 >= count(*) * 95 AS ok
FROM intervals GROUP BY 1, 2
"""

APPLIANCE_RUNS_SQL = """
WITH parts AS (
  SELECT meter_id, 'kitchen' AS appliance, "timestamp" AS t, sub_metering_1 AS wh FROM readings
  UNION ALL SELECT meter_id, 'laundry', "timestamp", sub_metering_2 FROM readings
  UNION ALL SELECT meter_id, 'water_heater_ac', "timestamp", sub_metering_3 FROM readings
), steps AS (
  SELECT meter_id, appliance, t, max(wh) AS wh FROM parts
  WHERE CAST(wh AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') GROUP BY 1, 2, 3
), marked AS (
  SELECT *, coalesce(lag(wh) OVER w > 0 AND t - lag(t) OVER w <= INTERVAL 1 HOUR, false) AS goes_on
  FROM steps WINDOW w AS (PARTITION BY meter_id, appliance ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY meter_id, appliance ORDER BY t) AS run FROM marked
)
SELECT meter_id, appliance, min(t) AS run_start, max(t) AS run_end, count(*) AS samples, sum(wh) AS energy_wh
FROM numbered WHERE wh > 0 GROUP BY meter_id, appliance, run
"""
