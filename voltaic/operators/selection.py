"""Selections, lookups and pages over the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from voltaic.functions.dates import parse_date_param, wall_clock

MAX_PAGE = 100_000
#: A page is sorted out of about this many rows, however long the table.
SORTED_ROWS = 1_000_000
#: Ranks of the values that enclose a page are right to one part in so many.
RANK_ACCURACY = 10_000


def _meter_filter(df: DataFrame, meter_ids) -> DataFrame:
    if meter_ids is None:
        return df
    if isinstance(meter_ids, DataFrame):
        keys = meter_ids.select(F.col(meter_ids.columns[0]).cast("long").alias("meter_id")).distinct()
        return df.join(keys, "meter_id", "left_semi").select(*df.columns)
    ids = [int(m) for m in meter_ids]
    return df.where(F.col("meter_id").isin(ids))


def filter_readings(
    readings: DataFrame,
    meter_ids: Iterable[int] | DataFrame | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Readings of the chosen meters from ``start`` 00:00 up to the end of day ``end``.

    Either bound may be absent; an inverted range gives no rows.  The bounds
    are half-open timestamps, so ``23:59:59.999999`` on the end day is in and
    the next midnight is out, and Parquet row groups are skipped on
    ``timestamp`` statistics.  A ``day`` partition column, when present, is
    filtered too, which prunes whole partitions.
    """
    df = _meter_filter(readings, meter_ids)
    lo = parse_date_param(start) if start is not None else None
    hi = parse_date_param(end) if end is not None else None
    if lo is not None and hi is not None and lo > hi:
        return df.where(F.lit(False))
    if lo is not None:
        df = df.where(F.col("timestamp") >= wall_clock(dt.datetime.combine(lo, dt.time())))
        if "day" in df.columns:
            df = df.where(F.col("day") >= F.lit(lo))
    if hi is not None:
        nxt = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
        df = df.where(F.col("timestamp") < wall_clock(nxt))
        if "day" in df.columns:
            df = df.where(F.col("day") <= F.lit(hi))
    return df


def filter_consumption(consumption: DataFrame, start=None, end=None) -> DataFrame:
    """Consumption rows with ``start <= date <= end``, bounds in any date form.

    Both bounds or neither; a bound that is not a date, or an inverted range,
    raises ``ValueError``.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is None:
        return consumption
    lo, hi = parse_date_param(start), parse_date_param(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    return consumption.where(F.col("date").between(F.lit(lo), F.lit(hi)))


def query_daily(
    daily: DataFrame,
    meter_ids: Iterable[int] | DataFrame | None = None,
    start=None,
    end=None,
    with_refresh_time: bool = False,
) -> DataFrame:
    """Rollup rows by optional meters and inclusive day range, in meter and day order."""
    df = _meter_filter(daily, meter_ids)
    if start is not None:
        df = df.where(F.col("day") >= F.lit(parse_date_param(start)))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(parse_date_param(end)))
    if not with_refresh_time:
        df = df.drop("computed_at")
    return df.orderBy("meter_id", "day")


def lookup(table: DataFrame, key: str, keys: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct non-null key: ``found`` and the named columns, null when absent."""
    wanted = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    found = table.select(key, *columns).withColumn("found", F.lit(True))
    return wanted.join(found, key, "left").select(
        key, F.coalesce(F.col("found"), F.lit(False)).alias("found"), *columns
    )


def missing_keys(table: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The distinct requested keys that the table does not hold."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return wanted.join(table.select(key), key, "left_anti")


def enclose(df: DataFrame, name: str, first: int, last: int, sorted_rows: int) -> tuple[DataFrame, int]:
    """The rows of ``df`` in a range of column ``name`` that holds places ``first`` to ``last`` of its order.

    Also returns how many rows come before the range.  The range is narrowed
    until it has at most ``sorted_rows`` rows or hardly gets shorter, as when many
    rows share one value.  Each step reads only this column: to count its rows,
    to find values around the two places, and to count what lies below them.
    """
    column, before = F.col(name), 0
    while True:
        rows, filled = df.agg(F.count(F.lit(1)), F.count(column)).first()
        if rows <= sorted_rows or not filled:
            return df, before
        # Nulls come first in the order.
        places, slack = (first - before - rows + filled, last - before - rows + filled), 2 / RANK_ACCURACY
        ranks = F.array(F.lit(min(1.0, max(0.0, places[0] / filled - slack))), F.lit(min(1.0, max(0.0, places[1] / filled + slack))))
        values = df.agg(F.percentile_approx(column, ranks, RANK_ACCURACY)).first()[0]
        low, high = (wall_clock(value) if isinstance(value, dt.datetime) else F.lit(value) for value in values)
        up_to = (column <= high) | column.isNull()
        skipped, reached = df.agg(F.count_if((column < low) | column.isNull()), F.count_if(up_to)).first()
        if before + skipped < first:
            df = df.where(column >= low)
        else:
            skipped = 0
        if before + reached >= last:
            df = df.where(up_to)
        else:
            reached = rows
        before += skipped
        if 2 * (reached - skipped) > rows:
            return df, before


def page(df: DataFrame, order_by: list[str], limit: int = 1000, offset: int = 0, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order_by`` order.

    ``limit`` must be 1..100000 and ``offset`` at least 0.  A late page costs
    about as much as the first: counts of the rows below some values of the first
    column (a whole number, date or timestamp) tell in which range the page lies,
    and only that range is sorted.
    """
    if not 1 <= int(limit) <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")
    if int(offset) < 0:
        raise ValueError("offset must be at least 0")
    before = 0
    if isinstance(df.schema[order_by[0]].dataType, (IntegralType, DateType, TimestampNTZType)):
        df, before = enclose(df, order_by[0], int(offset) + 1, int(offset) + int(limit), sorted_rows)
    return df.orderBy(*order_by).offset(int(offset) - before).limit(int(limit))


def list_meters(meters: DataFrame) -> DataFrame:
    """All registered meters by ascending id."""
    return meters.orderBy("meter_id")
