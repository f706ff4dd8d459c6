"""Jobs applying the stored change requests to history, readings and the registry.

Each job writes the next version of the tables it changes to a new location
under the checkpoint root (the inputs are never overwritten) and returns the
result the request batch is judged by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.text import WHITE_SPACE
from voltaic.operators import changes, registry
from voltaic.plans.history import _any_date_sql
from voltaic.plans.common import refresh_time
from voltaic.sources.tables import fresh_location, read_parquet, read_table, write_report, write_table


def _write(spark: SparkSession, df: DataFrame, label: str, name: str) -> DataFrame:
    path = fresh_location(spark, label)
    write_table(df, path)
    return read_parquet(spark, path, name)


def _ops(spark, tables_dir, op):
    return read_table(spark, tables_dir, "consumption_changes").where(F.col("op") == op)


def _actions(spark, tables_dir, action):
    return read_table(spark, tables_dir, "meter_requests").where(F.col("action") == action)


def append_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the insert requests; writes the grown table, returns an outcome per request."""
    c = changes.append_consumption(read_table(spark, tables_dir, "consumption"), _ops(spark, tables_dir, "insert"))
    _write(spark, c.table, "append_consumption", "consumption")
    return c.report


def patch_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the update requests field by field; returns (and writes) the patched table."""
    c = changes.patch_consumption(read_table(spark, tables_dir, "consumption"), _ops(spark, tables_dir, "update"))
    write_report(spark, c.report, "patch_consumption")
    return _write(spark, c.table, "patch_consumption", "consumption")


def delete_consumption_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = changes.delete_by_key(read_table(spark, tables_dir, "consumption"), "id", _ops(spark, tables_dir, "delete"))
    write_report(spark, c.report, "delete_consumption_rows")
    return _write(spark, c.table, "delete_consumption_rows", "consumption")


def apply_consumption_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = changes.apply_consumption_changes(
        read_table(spark, tables_dir, "consumption"), read_table(spark, tables_dir, "consumption_changes")
    )
    write_report(spark, c.report, "apply_consumption_changes")
    return _write(spark, c.table, "apply_consumption_changes", "consumption")


def delete_readings_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = changes.delete_by_key(
        read_table(spark, tables_dir, "readings"), "reading_id", read_table(spark, tables_dir, "reading_removals")
    )
    write_report(spark, c.report, "delete_readings_by_id")
    return _write(spark, c.table, "delete_readings_by_id", "readings")


def purge_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete all readings of the meters named in removal requests; count per meter."""
    c = changes.purge_meter_readings(
        read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "reading_removals")
    )
    _write(spark, c.table, "purge_meter_readings", "readings")
    return c.report


def truncate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings")
    c = changes.truncate_readings(readings)
    _write(spark, c.table, "truncate_readings", "readings")
    return c.report


def apply_reading_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = changes.apply_reading_removals(
        read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "reading_removals")
    )
    _write(spark, c.table, "apply_reading_removals", "readings")
    return c.report


def delete_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = changes.delete_by_key(read_table(spark, tables_dir, "meters"), "meter_id", _actions(spark, tables_dir, "retire"))
    write_report(spark, c.report, "delete_meters")
    return _write(spark, c.table, "delete_meters", "meters")


def register_meters(spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None) -> DataFrame:
    c = changes.register_meters(
        read_table(spark, tables_dir, "meters"), _actions(spark, tables_dir, "create"), refresh_time(computed_at)
    )
    _write(spark, c.table, "register_meters", "meters")
    return c.report


def rename_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = changes.rename_meters(read_table(spark, tables_dir, "meters"), _actions(spark, tables_dir, "rename"))
    _write(spark, c.table, "rename_meters", "meters")
    return c.report


def retire_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascade: the retired meters' readings are written first, then the registry."""
    c, next_readings = changes.retire_meters(
        read_table(spark, tables_dir, "meters"),
        read_table(spark, tables_dir, "readings"),
        _actions(spark, tables_dir, "retire"),
    )
    _write(spark, next_readings, "retire_meters", "readings")
    _write(spark, c.table, "retire_meters", "meters")
    return c.report


DELETE_CONSUMPTION_ROWS_SQL = """
SELECT * FROM consumption WHERE id NOT IN (SELECT id FROM consumption_changes WHERE op = 'delete' AND id IS NOT NULL)
"""

DELETE_READINGS_BY_ID_SQL = """
SELECT * FROM readings WHERE reading_id NOT IN (SELECT reading_id FROM reading_removals WHERE reading_id IS NOT NULL)
"""

PURGE_METER_READINGS_SQL = """
SELECT m.meter_id, count(r.meter_id) AS deleted
FROM (SELECT DISTINCT meter_id FROM reading_removals WHERE meter_id IS NOT NULL) m
LEFT JOIN readings r USING (meter_id) GROUP BY 1
"""

TRUNCATE_READINGS_SQL = "SELECT count(*) AS deleted FROM readings"

DELETE_METERS_SQL = """
SELECT * FROM meters WHERE meter_id NOT IN (SELECT meter_id FROM meter_requests WHERE action = 'retire' AND meter_id IS NOT NULL)
"""

RETIRE_METERS_SQL = """
WITH r AS (SELECT seq, meter_id FROM meter_requests WHERE action = 'retire'),
known AS (SELECT DISTINCT meter_id FROM meters),
first AS (SELECT meter_id, min(seq) AS s FROM r GROUP BY 1),
n AS (SELECT meter_id, count(*) AS c FROM readings GROUP BY 1)
SELECT r.seq, r.meter_id,
       CASE WHEN k.meter_id IS NOT NULL THEN 'retired' ELSE 'not_found' END AS status,
       CASE WHEN k.meter_id IS NOT NULL AND r.seq = f.s THEN coalesce(n.c, 0) ELSE 0 END AS readings_deleted
FROM r LEFT JOIN known k USING (meter_id) LEFT JOIN first f USING (meter_id) LEFT JOIN n USING (meter_id)
"""

APPLY_READING_REMOVALS_SQL = """
WITH rq AS (SELECT * FROM reading_removals),
by_id AS (SELECT reading_id, min(seq) AS s FROM rq WHERE reading_id IS NOT NULL AND meter_id IS NULL GROUP BY 1),
by_m AS (SELECT meter_id, min(seq) AS s FROM rq WHERE meter_id IS NOT NULL AND reading_id IS NULL GROUP BY 1),
cred AS (
  SELECT least(i.s, m.s) AS s, count(*) AS c FROM readings r
  LEFT JOIN by_id i ON i.reading_id = r.reading_id LEFT JOIN by_m m ON m.meter_id = r.meter_id
  WHERE i.s IS NOT NULL OR m.s IS NOT NULL GROUP BY 1
)
SELECT rq.seq,
  CASE WHEN (rq.reading_id IS NULL) = (rq.meter_id IS NULL) THEN 0 ELSE coalesce(c.c, 0) END AS removed,
  CASE WHEN (rq.reading_id IS NULL) = (rq.meter_id IS NULL) THEN 'rejected'
       WHEN coalesce(c.c, 0) > 0 THEN 'deleted'
       WHEN rq.reading_id IS NOT NULL THEN 'not_found' ELSE 'deleted' END AS outcome
FROM rq LEFT JOIN cred c ON c.s = rq.seq
"""


def apply_meter_requests(spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None) -> DataFrame:
    """Apply the whole request batch in order; writes next readings, then next meters."""
    c, next_readings = registry.apply_meter_requests(
        spark,
        read_table(spark, tables_dir, "meters"),
        read_table(spark, tables_dir, "meter_requests"),
        read_table(spark, tables_dir, "readings"),
        refresh_time(computed_at),
    )
    write_report(spark, c.report, "apply_meter_requests")
    _write(spark, next_readings, "apply_meter_requests", "readings")
    return _write(spark, c.table, "apply_meter_requests", "meters")


def _ws_sql() -> str:
    return "'" + WHITE_SPACE.replace("'", "''") + "'"


REGISTER_METERS_SQL = f"""
WITH c AS (SELECT seq, trim(name, {_ws_sql()}) AS name FROM meter_requests WHERE action = 'create'),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS pos FROM c),
s AS (
  SELECT seq, name,
    CASE WHEN name IS NULL OR length(name) = 0 THEN 'name_required'
         WHEN length(name) > 100 THEN 'too_long'
         WHEN name IN (SELECT name FROM meters) OR pos > 1 THEN 'name_taken'
         ELSE 'created' END AS status
  FROM r
)
SELECT seq, status, name,
  CASE WHEN status = 'created' THEN coalesce((SELECT max(meter_id) FROM meters), 0) + seq END AS meter_id,
  CASE WHEN status = 'created' THEN TIMESTAMP '2027-01-10 03:00:00' END AS created_at
FROM s
"""

RENAME_METERS_SQL = f"""
WITH r AS (SELECT seq, meter_id, trim(name, {_ws_sql()}) AS name FROM meter_requests WHERE action = 'rename'),
j AS (
  SELECT r.*, m.meter_id IS NOT NULL AS known, h.meter_id AS holder
  FROM r LEFT JOIN meters m ON m.meter_id = r.meter_id LEFT JOIN meters h ON h.name = r.name
),
p AS (
  SELECT *, CASE WHEN NOT known THEN 'not_found'
                 WHEN name IS NULL OR length(name) = 0 THEN 'name_required'
                 WHEN length(name) > 100 THEN 'too_long'
                 WHEN holder IS NOT NULL AND holder <> meter_id THEN 'name_taken' END AS pre
  FROM j
),
c AS (SELECT name, arg_min(meter_id, seq) AS claimant FROM p WHERE pre IS NULL GROUP BY name)
SELECT seq, meter_id,
       coalesce(pre, CASE WHEN claimant <> meter_id THEN 'name_taken' ELSE 'renamed' END) AS status, name
FROM p LEFT JOIN c USING (name)
"""

APPEND_CONSUMPTION_SQL = f"""
SELECT seq, CASE WHEN ok THEN 'created' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN coalesce((SELECT max(id) FROM consumption), 0) + seq END AS new_id,
       CASE WHEN ok THEN d END AS date, CASE WHEN ok THEN time END AS time,
       {", ".join(f"CASE WHEN ok THEN {m} END AS {m}" for m in ["global_active_power", "global_reactive_power", "voltage", "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"])}
FROM (
  SELECT *, d IS NOT NULL AND time IS NOT NULL AS ok
  FROM (SELECT *, {_any_date_sql("date")} AS d FROM consumption_changes WHERE op = 'insert')
)
"""

_FIELDS = ["date", "time", "global_active_power", "global_reactive_power", "voltage", "global_intensity",
           "sub_metering_1", "sub_metering_2", "sub_metering_3"]
_ALLOWED = ", ".join(f"'{f}'" for f in _FIELDS)

PATCH_CONSUMPTION_SQL = f"""
WITH u AS (
  SELECT seq, id, set_fields, {_any_date_sql("date")} AS date, time,
         {", ".join(_FIELDS[2:])}
  FROM consumption_changes WHERE op = 'update'
), v AS (
  SELECT u.* FROM u WHERE id IN (SELECT id FROM consumption)
    AND set_fields IS NOT NULL AND len(set_fields) > 0
    AND len(list_filter(set_fields, lambda x: x IS NULL OR x NOT IN ({_ALLOWED}))) = 0
    AND NOT (list_contains(set_fields, 'date') AND date IS NULL)
    AND NOT (list_contains(set_fields, 'time') AND time IS NULL)
), p AS (
  SELECT id,
    {", ".join(f"max(seq) FILTER (WHERE list_contains(set_fields, '{f}')) AS {f}_seq, "
               f"arg_max_null({f}, seq) FILTER (WHERE list_contains(set_fields, '{f}')) AS {f}_new" for f in _FIELDS)}
  FROM v GROUP BY id
)
SELECT c.id, {", ".join(f"CASE WHEN p.{f}_seq IS NOT NULL THEN p.{f}_new ELSE c.{f} END AS {f}" for f in _FIELDS)}
FROM consumption c LEFT JOIN p USING (id)
"""

APPLY_CONSUMPTION_CHANGES_SQL = f"""
WITH ins AS (
  SELECT seq, {_any_date_sql("date")} AS date, time, {", ".join(_FIELDS[2:])}
  FROM consumption_changes WHERE op = 'insert'
), base AS (
  SELECT id, {", ".join(_FIELDS)}, -1 AS since FROM consumption
  UNION ALL
  SELECT coalesce((SELECT max(id) FROM consumption), 0) + row_number() OVER (ORDER BY seq), {", ".join(_FIELDS)}, seq
  FROM ins WHERE date IS NOT NULL AND time IS NOT NULL
), del AS (
  SELECT id, min(seq) AS dseq FROM consumption_changes JOIN base USING (id)
  WHERE op = 'delete' AND since < seq GROUP BY id
), u AS (
  SELECT seq, id, set_fields, {_any_date_sql("date")} AS date, time,
         {", ".join(_FIELDS[2:])}
  FROM consumption_changes WHERE op = 'update'
), v AS (
  SELECT u.* FROM u JOIN (SELECT id, since FROM base) USING (id) LEFT JOIN del USING (id)
  WHERE since < u.seq AND (del.dseq IS NULL OR u.seq < del.dseq)
    AND set_fields IS NOT NULL AND len(set_fields) > 0
    AND len(list_filter(set_fields, lambda x: x IS NULL OR x NOT IN ({_ALLOWED}))) = 0
    AND NOT (list_contains(set_fields, 'date') AND date IS NULL)
    AND NOT (list_contains(set_fields, 'time') AND time IS NULL)
), p AS (
  SELECT id,
    {", ".join(f"max(seq) FILTER (WHERE list_contains(set_fields, '{f}')) AS {f}_seq, "
               f"arg_max_null({f}, seq) FILTER (WHERE list_contains(set_fields, '{f}')) AS {f}_new" for f in _FIELDS)}
  FROM v GROUP BY id
)
SELECT c.id, {", ".join(f"CASE WHEN p.{f}_seq IS NOT NULL THEN p.{f}_new ELSE c.{f} END AS {f}" for f in _FIELDS)}
FROM base c LEFT JOIN p USING (id)
WHERE c.id NOT IN (SELECT id FROM del)
"""
