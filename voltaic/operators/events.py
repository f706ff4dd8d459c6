"""Reading events: decoding landed topic records and encoding readings as events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.events import only_invalid, only_valid, with_decoded_event
from voltaic.functions.numbers import is_finite
from voltaic.schemas import READING_MEASURES

DECODED = ["meter_id", "timestamp"] + READING_MEASURES


def with_decoded(events: DataFrame) -> DataFrame:
    """Landed records with the decoded payload in struct column ``_e``."""
    return with_decoded_event(events)


def decode_reading_events(events: DataFrame) -> DataFrame:
    """Valid records as typed readings, one row per landed row."""
    return only_valid(with_decoded(events), ["partition", "offset"])


def reject_reading_events(events: DataFrame) -> DataFrame:
    """Invalid records with the raw payload and the reason, for quarantine."""
    return only_invalid(with_decoded(events), ["partition", "offset", "value"])


def utc_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour in UTC, whatever the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def bulk_submissions(events: DataFrame) -> DataFrame:
    """All-or-nothing batches of (partition, publish hour): refused whole if one item is invalid."""
    d = with_decoded(events)
    g = d.groupBy("partition", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("items"), F.count(F.col("_e.reason")).alias("invalid")
    )
    return g.withColumn("accepted", F.col("invalid") == 0)


def event_timestamp_text(ts: Column) -> Column:
    """``yyyy-mm-ddTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not zero.

    Cut from the timestamp's own text, so no time zone is involved (a
    formatter would shift wall-clock times that fall in a daylight-saving gap
    of the session zone).
    """
    text = ts.cast("string")  # zone-less: "yyyy-MM-dd HH:mm:ss[.fraction without trailing zeros]"
    base = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    frac = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.when(F.length(text) <= 19, base).otherwise(F.concat(base, F.lit("."), frac))


def encode_columns(readings: DataFrame) -> list[Column]:
    """``key`` (meter id as text) and ``value`` (the JSON event) for each reading.

    ``value`` holds ``meter_id``, the timestamp text and the five measures;
    non-finite measures are written as null.
    """
    value = F.to_json(
        F.struct(
            F.col("meter_id"),
            event_timestamp_text(F.col("timestamp")).alias("timestamp"),
            *[F.when(is_finite(F.col(m)), F.col(m)).alias(m) for m in READING_MEASURES],
        ),
        {"ignoreNullFields": "false"},
    )
    return [F.col("meter_id").cast("string").alias("key"), value.alias("value")]


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as keyed JSON events, ordered by meter, then timestamp and reading id.

    The order is a global sort: Spark range-partitions on (meter, timestamp,
    reading id), so a meter holding a large share of the readings is spread
    over many tasks, and partitions follow one another in order.  For a sink
    that needs one writer per key at a time, see
    :func:`voltaic.sources.topic.publish_readings_to_kafka`.
    """
    order = ["meter_id", "timestamp"] + (["reading_id"] if "reading_id" in readings.columns else [])
    return readings.orderBy(*order).select(*encode_columns(readings))


def validate_readings(submitted: DataFrame, mode: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Split submitted readings (any column types) into valid rows and rejects.

    The seven fields are checked with the same rules as topic payloads: the
    row is rendered as one JSON object and decoded, so text such as ``"1"``
    or ``"1.5"`` is accepted exactly where an event would be.  Returns
    ``(valid, rejected)``; with ``mode="fail"`` a batch holding any invalid
    row raises instead (all-or-nothing submission).
    """
    fields = [c for c in DECODED if c in submitted.columns]
    missing = [c for c in DECODED if c not in submitted.columns]
    extra = [c for c in submitted.columns if c not in DECODED]
    payload = F.to_json(F.struct(*[F.col(c) for c in fields]))
    decoded = with_decoded_event(submitted.withColumn("_payload", payload), value="_payload")
    if missing:
        decoded = decoded.withColumn("_e", F.col("_e").withField("reason", F.lit("missing_field")))
    valid = only_valid(decoded, extra)
    rejected = only_invalid(decoded, submitted.columns)
    if mode == "fail":
        bad = rejected.limit(1).count()
        if bad:
            raise ValueError("the batch holds invalid readings; nothing was accepted")
    elif mode != "drop":
        raise ValueError("mode must be 'drop' or 'fail'")
    return valid, rejected
