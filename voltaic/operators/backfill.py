"""Replaying stored minute history onto meters as readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.dates import combine_date_time, strict_iso_date
from voltaic.operators.changes import Change
from voltaic.schemas import READING_MEASURES

DEFAULT_START = "2007-01-01"
DEFAULT_SPAN_DAYS = 10
#: Parts into which the history of one date is split, so that no date is a single task.
DATE_PARTS = 32


def checked_requests(requests: DataFrame) -> DataFrame:
    """Replay requests with resolved ``start``/``end`` and a ``reason`` when refused.

    A missing start is 2007-01-01 and a missing end is start + 10 days, both
    ends inclusive.  Dates must be real ``yyyy-mm-dd`` dates and start may not
    follow end.
    """
    s = strict_iso_date(F.col("start_date"))
    start = F.coalesce(s, F.when(F.col("start_date").isNull(), F.lit(DEFAULT_START).cast("date")))
    e = strict_iso_date(F.col("end_date"))
    end = F.when(F.col("end_date").isNull(), F.date_add(start, DEFAULT_SPAN_DAYS)).otherwise(e)
    reason = (
        F.when(start.isNull(), F.lit("bad_start_date"))
        .when(end.isNull(), F.lit("bad_end_date"))
        .when(start > end, F.lit("start_after_end"))
    )
    return requests.select("seq", "meter_id", start.alias("start"), end.alias("end"), reason.alias("reason"))


def backfill_readings(consumption: DataFrame, requests: DataFrame) -> Change:
    """Stamp history in each accepted request's date range onto its meter.

    The request ranges are expanded to one row per day and part of a day's
    history, and equi-joined with the history on both, so the join is a plain
    hash join whichever side is small (no range join, no cap on the range), and
    a date with much history is spread over many tasks.  Rows with a bad time are
    skipped, missing measures become 0.0.  The report has, per request, the
    rows produced or the reason it was refused.
    """
    checked = checked_requests(requests)
    accepted = checked.where(F.col("reason").isNull())
    days = accepted.select("seq", "meter_id", F.explode(F.sequence("start", "end")).alias("date"))
    days = days.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(DATE_PARTS - 1))))
    part = F.pmod(F.hash("time", "global_active_power", "voltage"), F.lit(DATE_PARTS))
    history = consumption.select("date", "time", *READING_MEASURES, part.alias("_part"))
    rows = (
        history.join(days, ["date", "_part"])
        .withColumn("timestamp", combine_date_time(F.col("date"), F.col("time")))
        .where(F.col("timestamp").isNotNull())
        .select(
            "seq",
            "meter_id",
            "timestamp",
            *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in READING_MEASURES],
        )
    )
    produced = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("rows"))
    report = checked.join(produced, "seq", "left").select(
        "seq",
        "meter_id",
        "start",
        "end",
        "reason",
        F.when(F.col("reason").isNull(), F.coalesce(F.col("rows"), F.lit(0))).cast("long").alias("rows"),
    )
    return Change(rows, report)
