"""Keeping stored readings and their rollup in step with the readings topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.events import only_valid, with_decoded_event
from voltaic.operators.analytics import daily_rollup, day_of
from voltaic.operators.positions import POSITION
from voltaic.operators.rollup import KEYS, distinct_keys, upsert_daily
from voltaic.operators.selection import filter_readings
from voltaic.schemas import READING_MEASURES


def later_copies(readings: DataFrame) -> DataFrame:
    """(``reading_id``, ``meter_id``, ``day``) of every reading that repeats one with a smaller id.

    Copies agree in meter, timestamp and all five measures; NaN equals NaN and
    0.0 equals -0.0.  Tasks combine copies before any row is shuffled, and only
    what was found twice is looked up again.
    """
    same = ["meter_id", "timestamp", *READING_MEASURES]
    found = readings.groupBy(*same).agg(F.min("reading_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
    repeated = found.where("_copies > 1").drop("_copies")
    return readings.join(repeated, same).where("reading_id > _first").select("reading_id", "meter_id", day_of().alias("day"))


def refresh_days(daily: DataFrame, readings: DataFrame, touched: DataFrame, computed_at: dt.datetime) -> DataFrame:
    """Recompute the rollup of the meter-days in ``touched``; all other rows stay as they are.

    The readings are cut to the days between the first and the last one touched,
    which the scan can use to skip data.
    """
    touched = touched.select(*KEYS).distinct()
    first, last = touched.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return distinct_keys(daily)
    near = filter_readings(readings, start=first, end=last).withColumn("day", day_of())
    return upsert_daily(daily, daily_rollup(near.join(touched, KEYS, "left_semi").drop("day"), computed_at))


def decoded_records(events: DataFrame) -> DataFrame:
    """One typed row for each topic position, with the ``reason`` why it is invalid or null.

    Identical landed copies of a record give one row.
    """
    decoded = with_decoded_event(events.drop("timestamp").dropDuplicates(POSITION))
    return decoded.select(*POSITION, "_e.*")


def storage_faults(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The positions that aren't stored as they should be.

    ``stored`` has the position and ``reading_id`` of every stored reading.
    ``problem`` is ``lost`` for a valid record that isn't stored, ``repeated``
    for one stored more than once, ``invalid`` for an invalid record that is
    stored and ``unknown`` for a stored position that never landed.  ``first_id``
    is the smallest of its reading ids.
    """
    records = with_decoded_event(events.drop("timestamp").dropDuplicates(POSITION))
    records = records.select(*POSITION, F.col("_e.reason").isNull().alias("valid"))
    counts = stored.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("stored"), F.min("reading_id").alias("first_id"))
    both = records.join(counts, POSITION, "full_outer").withColumn("stored", F.coalesce("stored", F.lit(0).cast("long")))
    problem = (
        F.when(F.col("valid").isNull(), "unknown")
        .when(F.col("valid") & (F.col("stored") == 0), "lost")
        .when(F.col("valid") & (F.col("stored") > 1), "repeated")
        .when(~F.col("valid") & (F.col("stored") > 0), "invalid")
    )
    return both.select(*POSITION, "stored", problem.alias("problem"), "first_id").where("problem is not null")


def readings_to_add(events: DataFrame, faults: DataFrame) -> DataFrame:
    """The lost records as readings, with their positions; ids are given when they are stored."""
    lost = events.join(faults.where("problem = 'lost'"), POSITION, "left_semi").dropDuplicates(POSITION)
    return only_valid(with_decoded_event(lost.drop("timestamp")), POSITION)


def ids_to_delete(stored: DataFrame, faults: DataFrame) -> DataFrame:
    """The ids of all readings of invalid records, and of all but the first of repeated ones."""
    wrong = faults.where("problem in ('invalid', 'repeated')").select(*POSITION, "problem", "first_id")
    return stored.join(wrong, POSITION).where("problem = 'invalid' or reading_id > first_id").select("reading_id")
