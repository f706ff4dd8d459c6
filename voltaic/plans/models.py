"""Model jobs: load-profile clusters, sub-meter regression, next-day forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from voltaic.operators import analytics, modeling, rollup
from voltaic.plans.common import refresh_time
from voltaic.sources.tables import cut_lineage, read_table, write_report


def load_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.load_profile_clusters(spark, read_table(spark, tables_dir, "readings"))


def submeter_power_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.submeter_power_fit(read_table(spark, tables_dir, "readings"))


def daily_energy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast from the refreshed rollup: fresh days from readings, older days as stored."""
    readings = read_table(spark, tables_dir, "readings")
    daily = rollup.refresh_daily(read_table(spark, tables_dir, "daily_rollup"), readings, refresh_time())
    return modeling.daily_energy_forecast(daily)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of all past meter-days; reports the mean absolute error beside that of the plain guess."""
    daily = analytics.daily_rollup(read_table(spark, tables_dir, "readings"), refresh_time())
    tested = cut_lineage(spark, modeling.forecast_backtest(daily), "forecast-backtest")
    errors = [F.avg(F.abs(F.col(c) - F.col("actual_power"))).alias(f"{c}_error") for c in ("forecast_power", "last_power")]
    write_report(spark, tested.agg(*errors), "forecast_backtest")
    return tested


# The forecast over the refreshed rollup (fresh days from readings, other
# stored days as they are): mean power over all days of a meter, weighted by
# their readings and halved for every 14 days of age, for the day after the last one.
DAILY_ENERGY_FORECAST_SQL = """
WITH fresh AS (
  SELECT meter_id, CAST("timestamp" AS DATE) AS day, avg(global_active_power) AS avg_power, count(*) AS samples
  FROM readings GROUP BY 1, 2
), merged AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT DISTINCT meter_id, day, avg_power, samples FROM daily_rollup o
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.meter_id = o.meter_id AND f.day = o.day)
), ranked AS (
  SELECT *, samples * power(2, date_diff('day', max(day) OVER (PARTITION BY meter_id), day) / 14.0) AS weight
  FROM merged
  WHERE NOT (CAST(avg_power AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')) AND samples > 0
)
SELECT meter_id, max(day) + 1 AS forecast_day, sum(avg_power * weight) / sum(weight) AS avg_power,
       sum(avg_power * weight) / sum(weight) * 24.0 AS energy_kwh, count(*) AS basis_days
FROM ranked GROUP BY meter_id
"""
