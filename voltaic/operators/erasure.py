"""Erasing households that leave from every table, so that no replay of the topic brings them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.events import with_decoded_event
from voltaic.operators.positions import POSITION


def events_of_meters(events: DataFrame, leaving: DataFrame) -> DataFrame:
    """(topic position, ``meter_id``) of each landed record that belongs to a meter in ``leaving``.

    A record belongs to the meter that its key names and to the one in its
    payload if that is valid.  These can be two; the record is then listed for
    both.  Records that landed twice are listed twice.
    """
    key = F.col("key").try_cast("long")
    named = F.when(key.cast("string") == F.col("key"), key)
    valid = F.when(F.col("_e.reason").isNull(), F.col("_e.meter_id"))
    owners = F.array_distinct(F.array_compact(F.array(named, valid)))
    owned = with_decoded_event(events).select(*POSITION, F.explode(owners).alias("meter_id"))
    return owned.join(leaving, "meter_id", "left_semi").select(*POSITION, "meter_id")


def erasure_report(
    leaving: DataFrame, meters: DataFrame, readings: DataFrame, erased_events: DataFrame, stored: DataFrame, daily: DataFrame
) -> DataFrame:
    """Per meter in ``leaving``: whether it was registered, and how many rows of each table were its own."""
    positions = stored.join(erased_events.distinct(), POSITION)
    report = leaving.join(meters.select("meter_id", F.lit(True).alias("registered")).distinct(), "meter_id", "left")
    for name, rows in {"readings": readings, "events": erased_events, "positions": positions, "rollup_days": daily}.items():
        own = rows.join(leaving, "meter_id", "left_semi").groupBy("meter_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(own, "meter_id", "left")
    return report.na.fill(False, ["registered"]).na.fill(0)
