"""Jobs over raw and loaded minute history: scanning, typing, loading, replaying."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.ids import ids_in_line_order
from voltaic.operators import backfill, cleaning, events, rollup
from voltaic.operators.changes import Change
from voltaic.plans.common import refresh_time
from voltaic.plans.rollup import ROLLUP_OVER_SQL as _ROLLUP_OVER
from voltaic.plans.rollup import write_rollup
from voltaic.functions.text import WHITE_SPACE
from voltaic.schemas import CONSUMPTION_COLUMNS, HISTORY_HEADER, READING_COLUMNS
from voltaic.sources.history import conform_columns, file_headers, read_history_csv
from voltaic.sources.history import scan_history_text as _scan
from voltaic.sources.tables import cut_lineage, fresh_location, read_parquet, read_table, write_report, write_table
from voltaic.sources.topic import publish_to_files


log = logging.getLogger(__name__)


def scan_history_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan(read_table(spark, tables_dir, "power_history"))


def coerce_history_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_measures(scan_history_text(spark, tables_dir))


def parse_history_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_history_dates(scan_history_text(spark, tables_dir))


def migrate_text_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy date migration over the raw Date text; unconvertible values are reported."""
    history = scan_history_text(spark, tables_dir)
    write_report(spark, cleaning.unconverted_dates(history), "migrate_text_dates")
    return cleaning.migrate_text_dates(history)


def legacy_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.legacy_date_text(read_table(spark, tables_dir, "consumption"))


def history_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.history_timestamps(read_table(spark, tables_dir, "consumption"))


@dataclass
class LoadResult:
    consumption: DataFrame
    rejected_files: DataFrame
    rows_loaded: int


def load_history(spark: SparkSession, history: DataFrame, dest: str) -> LoadResult:
    """Full reload of the consumption table at ``dest`` from raw history rows.

    ``history`` is the raw text as uploaded: ``?`` and junk measures become
    null, the time is kept as given.  Required columns are checked before
    anything is written; files holding an unreadable date are rejected whole
    and reported with one bad value (the small rejected-file list is
    materialised once, so the dates are not parsed again for every use of
    it); ids follow (file, line) order, leaving gaps where rejected files
    would have been, so a second run writes the same rows.  Fails when
    nothing loads.
    """
    conformed = conform_columns(history, keep=["file_name", "line_no"])
    typed = cleaning.typed_history(conformed)
    bad = cut_lineage(spark, cleaning.rejected_files(typed), "rejected_files")
    good = typed.join(bad.select("file_name"), "file_name", "left_anti")
    positions = conformed.select("file_name", "line_no")
    table = ids_in_line_order(good, "file_name", "line_no", positions=positions).select(*CONSUMPTION_COLUMNS)
    write_table(table, dest)
    loaded = read_parquet(spark, dest, "consumption")
    n = loaded.count()
    if n == 0:
        raise RuntimeError("no history rows were loaded")
    return LoadResult(loaded, bad, n)


def load_csv_folder(spark: SparkSession, path: str, dest: str) -> LoadResult:
    """Full reload of the consumption table at ``dest`` from a folder of uploaded CSV files.

    Every file is read by its own header.  One that lacks a column or holds an
    unreadable date is rejected whole, and listed with the missing columns or
    a bad value; all are checked before the table is written.  Fails when the
    path doesn't exist or nothing loads.
    """
    headers = cut_lineage(spark, file_headers(spark, path), "csv-headers")
    typed = cleaning.typed_history(read_history_csv(spark, path, headers))
    missing = F.array_except(F.array(*map(F.lit, HISTORY_HEADER)), F.col("columns")).alias("missing_columns")
    checked = headers.select("file_name", missing).join(cleaning.rejected_files(typed), "file_name", "left")
    bad = cut_lineage(spark, checked.where("size(missing_columns) > 0 or bad_dates > 0"), "rejected-files")
    good = typed.join(bad, "file_name", "left_anti").withColumn("id", F.col("line_no") + 1)
    write_table(good.withColumn("time", F.coalesce("time", F.lit(""))).select(*CONSUMPTION_COLUMNS), dest)
    loaded = read_parquet(spark, dest, "consumption")
    n = loaded.count()
    if n == 0:
        raise RuntimeError("no history rows were loaded")
    write_report(spark, bad, "load_csv_folder")
    log.info("%d history rows loaded", n)
    return LoadResult(loaded, bad, n)


def load_history_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of consumption from the raw minute files, written to a new location."""
    history = read_table(spark, tables_dir, "power_history")
    loaded = load_history(spark, history, fresh_location(spark, "consumption"))
    write_report(spark, loaded.rejected_files, "load_history_files")
    log.info("%d history rows loaded", loaded.rows_loaded)
    return loaded.consumption


def backfill_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = backfill.backfill_readings(
        read_table(spark, tables_dir, "consumption"), read_table(spark, tables_dir, "backfill_requests")
    )
    write_report(spark, c.report, "backfill_meter_readings")
    return c.table


def replay_history_as_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed history as keyed events, each meter's events in time order, landed in a new folder."""
    c = backfill.backfill_readings(
        read_table(spark, tables_dir, "consumption"), read_table(spark, tables_dir, "backfill_requests")
    )
    write_report(spark, c.report, "replay_history_as_events")
    encoded = events.encode_readings(c.table)
    sent = publish_to_files(encoded, fresh_location(spark, "replayed_events"))
    log.info("%d events replayed", sent)
    return encoded


def append_readings(spark: SparkSession, readings: DataFrame, new_rows: DataFrame, label: str) -> DataFrame:
    """Write ``new_rows`` with fresh unique reading ids and return old ∪ new.

    New ids start above the current maximum; within the batch they come from
    ``monotonically_increasing_id``, which is unique without a global sort.
    The batch is written once, so its ids are fixed from then on.
    """
    base = F.coalesce(readings.select(F.max("reading_id")).scalar(), F.lit(0))
    batch = new_rows.withColumn("reading_id", base + 1 + F.monotonically_increasing_id()).select(*READING_COLUMNS)
    path = fresh_location(spark, label)
    write_table(batch, path)
    return readings.select(*READING_COLUMNS).unionByName(read_parquet(spark, path, "readings"))


@dataclass
class HistoryRefresh:
    """What the end-to-end history job produced and refused."""

    rollup: DataFrame
    rejected_files: DataFrame
    rejected_requests: DataFrame
    rows_loaded: int


def refresh_from_history(
    spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None
) -> HistoryRefresh:
    """Load raw files, replay requested ranges onto meters, append them as readings, refresh the rollup.

    Each step writes its table to a new location before the next one reads
    it: the loaded history, the replayed readings (with new unique ids) and
    the refreshed rollup.
    """
    loaded = load_history(spark, read_table(spark, tables_dir, "power_history"), fresh_location(spark, "consumption"))
    replay: Change = backfill.backfill_readings(loaded.consumption, read_table(spark, tables_dir, "backfill_requests"))
    combined = append_readings(
        spark, read_table(spark, tables_dir, "readings"), replay.table.drop("seq"), "replayed_readings"
    )
    refreshed = rollup.refresh_daily(read_table(spark, tables_dir, "daily_rollup"), combined, refresh_time(computed_at))
    written = write_rollup(spark, refreshed, "history_to_rollup")
    refused = replay.report.where(F.col("reason").isNotNull())
    write_report(spark, loaded.rejected_files, "history_to_rollup-files")
    write_report(spark, refused, "history_to_rollup-requests")
    log.info("%d history rows loaded", loaded.rows_loaded)
    return HistoryRefresh(written, loaded.rejected_files, refused, loaded.rows_loaded)


def history_to_rollup(
    spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None
) -> DataFrame:
    """The refreshed rollup after loading, replaying and appending history."""
    return refresh_from_history(spark, tables_dir, computed_at).rollup


HISTORY_TIMESTAMPS_SQL = """
SELECT id, CAST(date AS TIMESTAMP) + to_seconds(
         CAST(split_part(trim(time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(time), ':', 2) AS BIGINT) * 60
         + CAST(split_part(trim(time), ':', 3) AS BIGINT)) AS "timestamp"
FROM consumption
WHERE regexp_full_match(trim(time), '\\d{1,2}:\\d{1,2}:\\d{1,2}')
  AND CAST(split_part(trim(time), ':', 1) AS INT) <= 23
  AND CAST(split_part(trim(time), ':', 2) AS INT) <= 59
  AND CAST(split_part(trim(time), ':', 3) AS INT) <= 59
"""

LEGACY_DATE_TEXT_SQL = """
SELECT id, CAST(day(date) AS VARCHAR) || '/' || CAST(month(date) AS VARCHAR) || '/' || lpad(CAST(year(date) AS VARCHAR), 4, '0') AS date_text
FROM consumption
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# The white-space set of voltaic.functions.text, as a DuckDB string literal.
_WS_SQL = _sql_text(WHITE_SPACE)


def _any_date_sql(col: str) -> str:
    t = f"trim({col}, {_WS_SQL})"
    yy = f"CAST(regexp_extract({t}, '(\\d{{2}})$', 1) AS INTEGER)"
    return f"""CASE
  WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)
  WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN CAST(try_strptime(
      regexp_extract({t}, '^(\\d{{1,2}}/\\d{{1,2}}/)', 1) || CAST(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END AS VARCHAR),
      '%d/%m/%Y') AS DATE)
END"""


def _plain_number_sql(col: str) -> str:
    t = f"trim({col}, {_WS_SQL})"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') AND isfinite({v}) THEN {v} END"""


_RAW_DATE = "CASE WHEN \"Date\" = '?' THEN NULL ELSE \"Date\" END"

PARSE_HISTORY_DATES_SQL = f"""
SELECT file_name, line_no, d AS date, d IS NOT NULL AS ok
FROM (SELECT file_name, line_no, {_any_date_sql(_RAW_DATE)} AS d FROM power_history)
"""

COERCE_HISTORY_MEASURES_SQL = "SELECT file_name, line_no, " + ", ".join(
    f"{_plain_number_sql(c)} AS {c.lower()}"
    for c in ["Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
              "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
) + " FROM power_history"

_HMS = "trim(c.time, " + _WS_SQL + ")"

BACKFILL_METER_READINGS_SQL = f"""
WITH req AS (
  SELECT seq, meter_id,
         CASE WHEN start_date IS NULL THEN DATE '2007-01-01'
              WHEN regexp_full_match(start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(start_date AS DATE) END AS s,
         end_date
  FROM backfill_requests
), req2 AS (
  SELECT seq, meter_id, s,
         CASE WHEN end_date IS NULL THEN s + INTERVAL 10 DAY
              WHEN regexp_full_match(end_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(end_date AS DATE) END AS e
  FROM req
)
SELECT r.seq, r.meter_id,
       CAST(c.date AS TIMESTAMP) + to_seconds(
         CAST(split_part({_HMS}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({_HMS}, ':', 2) AS BIGINT) * 60
         + CAST(split_part({_HMS}, ':', 3) AS BIGINT)) AS "timestamp",
       coalesce(c.global_active_power, 0.0) AS global_active_power, coalesce(c.voltage, 0.0) AS voltage,
       coalesce(c.sub_metering_1, 0.0) AS sub_metering_1, coalesce(c.sub_metering_2, 0.0) AS sub_metering_2,
       coalesce(c.sub_metering_3, 0.0) AS sub_metering_3
FROM req2 r JOIN consumption c ON c.date BETWEEN r.s AND CAST(r.e AS DATE)
WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.s <= r.e
  AND regexp_full_match({_HMS}, '\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}')
  AND CAST(split_part({_HMS}, ':', 1) AS INT) <= 23
  AND CAST(split_part({_HMS}, ':', 2) AS INT) <= 59
  AND CAST(split_part({_HMS}, ':', 3) AS INT) <= 59
"""

_HEADER = ["Date", "Time", "Global_active_power", "Global_reactive_power", "Voltage", "Global_intensity",
           "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]

SCAN_HISTORY_TEXT_SQL = "SELECT file_name, line_no, " + ", ".join(
    f"CASE WHEN \"{c}\" = '?' THEN NULL ELSE \"{c}\" END AS \"{c}\"" for c in _HEADER
) + " FROM power_history"


def _legacy_date_sql(col: str) -> str:
    yy = f"CAST(regexp_extract({col}, '(\\d{{2}})$', 1) AS INTEGER)"
    return f"""CASE
  WHEN regexp_matches({col}, '\\d{{4}}$') THEN
    CASE WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END
  WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN CAST(try_strptime(
      regexp_extract({col}, '^(\\d{{1,2}}/\\d{{1,2}}/)', 1) || CAST(CASE WHEN {yy} >= 70 THEN 1900 + {yy} ELSE 2000 + {yy} END AS VARCHAR),
      '%d/%m/%Y') AS DATE)
END"""


MIGRATE_TEXT_DATES_SQL = f"""
SELECT file_name, line_no, {_legacy_date_sql(_RAW_DATE)} AS date FROM power_history
"""


def _history_to_rollup_sql() -> str:
    measures = ["Global_active_power", "Voltage", "Sub_metering_1", "Sub_metering_2", "Sub_metering_3"]
    names = ["global_active_power", "voltage", "sub_metering_1", "sub_metering_2", "sub_metering_3"]
    raw_date = '"Date"'
    loaded_cols = ", ".join(f"{_plain_number_sql(chr(34) + m + chr(34))} AS {n}" for m, n in zip(measures, names))
    backfill = BACKFILL_METER_READINGS_SQL.replace("FROM req2 r JOIN consumption c", "FROM req2 r JOIN loaded c")
    return f"""
WITH parsed AS (
  SELECT file_name, {_any_date_sql(raw_date)} AS date, "Time" AS time, {loaded_cols} FROM power_history
), loaded AS (
  SELECT * FROM parsed WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE date IS NULL)
), replayed AS ({backfill}
), combined AS (
  SELECT meter_id, "timestamp", {", ".join(names)} FROM readings
  UNION ALL
  SELECT meter_id, "timestamp", {", ".join(names)} FROM replayed
), fresh AS ({_ROLLUP_OVER.format(source="combined")})
SELECT * FROM fresh
UNION ALL
SELECT DISTINCT * FROM daily_rollup o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.meter_id = o.meter_id AND f.day = o.day)
"""


HISTORY_TO_ROLLUP_SQL = _history_to_rollup_sql()
