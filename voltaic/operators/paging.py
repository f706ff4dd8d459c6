"""Positions and pages in an order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import wall_clock
from voltaic.operators.selection import MAX_PAGE
from voltaic.sources.tables import cut_lineage

#: Rows in a task are numbered in the low bits of a growing id.
ROW_BITS = 33


def numbered(spark: SparkSession, df: DataFrame, order_by: list[str]) -> DataFrame:
    """``df`` with each row's ``position`` from 1 on in ``order_by`` order, which must tell all rows apart.

    The rows are dealt over tasks by ranges of the order and sorted there.  They
    are written once with their places in the task; adding the row counts of the
    tasks before gives the positions.
    """
    dealt = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_place", F.monotonically_increasing_id())
    placed = cut_lineage(spark, dealt, "numbered-rows").withColumn("_task", F.shiftright("_place", ROW_BITS))
    counts = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return placed.join(starts, "_task").select(*df.columns, position.alias("position"))


def page_index(spark: SparkSession, readings: DataFrame, page_rows: int = 1000) -> DataFrame:
    """Where each page of ``readings``, in order of time and id, begins and ends.

    Returns (``page``, ``first_time``, ``first_id``, ``last_time``, ``last_id``,
    ``readings``); pages are numbered from 1 and all full except perhaps the last.
    """
    if not 1 <= int(page_rows) <= MAX_PAGE:
        raise ValueError(f"page_rows must be between 1 and {MAX_PAGE}")
    rows = numbered(spark, readings.select("timestamp", "reading_id"), ["timestamp", "reading_id"])
    key = F.struct("timestamp", "reading_id")
    pages = rows.groupBy((F.floor((F.col("position") - 1) / page_rows) + 1).alias("page")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("readings")
    )
    return pages.select(
        "page",
        F.col("first.timestamp").alias("first_time"),
        F.col("first.reading_id").alias("first_id"),
        F.col("last.timestamp").alias("last_time"),
        F.col("last.reading_id").alias("last_id"),
        "readings",
    )


def fetch_page(readings: DataFrame, index: DataFrame, page: int) -> DataFrame:
    """The readings of one page of ``index``, in order; empty if there is no such page.

    Only readings between the page's first and last time are read and sorted.
    """
    bounds = index.where(F.col("page") == page).first()
    if bounds is None:
        return readings.limit(0)
    time, reading_id = F.col("timestamp"), F.col("reading_id")
    first, last = wall_clock(bounds["first_time"]), wall_clock(bounds["last_time"])
    begun = (time > first) | (reading_id >= bounds["first_id"])
    not_over = (time < last) | (reading_id <= bounds["last_id"])
    return readings.where(time.between(first, last) & begun & not_over).orderBy("timestamp", "reading_id")
