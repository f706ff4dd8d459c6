"""Read jobs: ranges, lookups, pages and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import selection
from voltaic.operators.paging import page_index
from voltaic.sources.layout import read_readings_by_day, write_readings_by_day
from voltaic.sources.tables import fresh_location, read_table

HOT_METER = 7


def consumption_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows dated 1 to 15 March 2007, bounds given in two different forms."""
    return selection.filter_consumption(read_table(spark, tables_dir, "consumption"), "1/3/07", "2007-03-15")


def readings_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February 2007 readings of every registered meter and of meter 7."""
    meters = read_table(spark, tables_dir, "meters").select("meter_id")
    wanted = meters.unionByName(spark.range(1).select(F.lit(HOT_METER).cast("long").alias("meter_id")))
    return selection.filter_readings(
        read_table(spark, tables_dir, "readings"), meter_ids=wanted, start="2007-02-01", end="2007-02-28"
    )


def lookup_consumption_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.lookup(
        read_table(spark, tables_dir, "consumption"),
        "id",
        read_table(spark, tables_dir, "consumption_changes"),
        ["date", "time", "global_active_power"],
    )


def lookup_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.lookup(
        read_table(spark, tables_dir, "readings"),
        "reading_id",
        read_table(spark, tables_dir, "reading_removals"),
        ["meter_id", "timestamp"],
    )


def lookup_meter_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.lookup(
        read_table(spark, tables_dir, "meters"),
        "meter_id",
        read_table(spark, tables_dir, "meter_requests"),
        ["name", "created_at"],
    )


def consumption_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.page(read_table(spark, tables_dir, "consumption"), ["id"], limit=1000, offset=500)


def readings_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = selection.filter_readings(read_table(spark, tables_dir, "readings"), meter_ids=[HOT_METER])
    return selection.page(readings, ["timestamp", "reading_id"], limit=1000, offset=2000)


def readings_page_index(spark: SparkSession, tables_dir: str, page_rows: int = 1000) -> DataFrame:
    """Where every page of the whole readings table begins and ends; ``paging.fetch_page`` reads one."""
    return page_index(spark, read_table(spark, tables_dir, "readings"), page_rows)


def meter_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.list_meters(read_table(spark, tables_dir, "meters"))


CONSUMPTION_IN_RANGE_SQL = """
SELECT * FROM consumption WHERE date BETWEEN DATE '2007-03-01' AND DATE '2007-03-15'
"""

READINGS_IN_RANGE_SQL = """
SELECT * FROM readings
WHERE (meter_id IN (SELECT meter_id FROM meters) OR meter_id = 7)
  AND "timestamp" >= TIMESTAMP '2007-02-01 00:00:00' AND "timestamp" < TIMESTAMP '2007-03-01 00:00:00'
"""

LOOKUP_CONSUMPTION_IDS_SQL = """
SELECT k.id, c.id IS NOT NULL AS found, c.date, c.time, c.global_active_power
FROM (SELECT DISTINCT id FROM consumption_changes WHERE id IS NOT NULL) k LEFT JOIN consumption c USING (id)
"""

LOOKUP_READING_IDS_SQL = """
SELECT k.reading_id, r.reading_id IS NOT NULL AS found, r.meter_id, r."timestamp"
FROM (SELECT DISTINCT reading_id FROM reading_removals WHERE reading_id IS NOT NULL) k LEFT JOIN readings r USING (reading_id)
"""

LOOKUP_METER_IDS_SQL = """
SELECT k.meter_id, m.meter_id IS NOT NULL AS found, m.name, m.created_at
FROM (SELECT DISTINCT meter_id FROM meter_requests WHERE meter_id IS NOT NULL) k LEFT JOIN meters m USING (meter_id)
"""

CONSUMPTION_PAGE_SQL = "SELECT * FROM consumption ORDER BY id LIMIT 1000 OFFSET 500"

READINGS_PAGE_SQL = """
SELECT * FROM readings WHERE meter_id = 7 ORDER BY "timestamp", reading_id LIMIT 1000 OFFSET 2000
"""

METER_LISTING_SQL = "SELECT * FROM meters ORDER BY meter_id"


def store_readings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write readings partitioned by day (checked first) and read them back."""
    path = fresh_location(spark, "readings_by_day")
    write_readings_by_day(read_table(spark, tables_dir, "readings"), path)
    return read_readings_by_day(spark, path)

STORE_READINGS_BY_DAY_SQL = 'SELECT *, CAST("timestamp" AS DATE) AS day FROM readings'
