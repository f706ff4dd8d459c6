"""Typing and cleaning of raw history and loaded consumption rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.dates import (
    combine_date_time,
    legacy_date_text as _legacy_text,
    migrate_legacy_date,
    parse_any_date,
    time_of_day_ok,
)
from voltaic.functions.numbers import with_plain_numbers
from voltaic.schemas import HISTORY_HEADER, HISTORY_MEASURES


def coerce_measures(history: DataFrame) -> DataFrame:
    """The seven measure texts as finite doubles; anything else becomes null.

    Rows are never dropped.  Output names are lower-case.
    """
    return with_plain_numbers(history, {c.lower(): c for c in HISTORY_MEASURES}, ["file_name", "line_no"])


def parse_history_dates(history: DataFrame) -> DataFrame:
    """Date text in any accepted form to a date, with ``ok`` false when unreadable."""
    d = parse_any_date(F.col("Date"))
    return history.select("file_name", "line_no", d.alias("date"), d.isNotNull().alias("ok"))


def migrate_text_dates(history: DataFrame, column: str = "Date") -> DataFrame:
    """Rewrite a legacy text date column as dates; null where it cannot be read."""
    return history.select("file_name", "line_no", migrate_legacy_date(F.col(column)).alias("date"))


def unconverted_dates(history: DataFrame, column: str = "Date") -> DataFrame:
    """The distinct non-null texts that the migration cannot convert, with counts."""
    return (
        history.where(F.col(column).isNotNull() & migrate_legacy_date(F.col(column)).isNull())
        .groupBy(F.col(column).alias("value"))
        .count()
    )


def legacy_date_text(consumption: DataFrame) -> DataFrame:
    """Consumption dates written back as unpadded ``d/m/yyyy`` text."""
    return consumption.select("id", _legacy_text(F.col("date")).alias("date_text"))


def with_timestamp(consumption: DataFrame) -> DataFrame:
    """Combine date and H:M:S time into ``timestamp``; rows with a bad time are dropped."""
    return consumption.withColumn("timestamp", combine_date_time(F.col("date"), F.col("time"))).where(
        F.col("timestamp").isNotNull()
    )


def history_timestamps(consumption: DataFrame) -> DataFrame:
    return with_timestamp(consumption).select("id", "timestamp")


def history_file_quality(history: DataFrame) -> DataFrame:
    """Per raw file: lines, all-missing lines, bad times, bad dates and repeats.

    ``history`` is the raw text (``?`` or null both count as missing).

    One pass aggregates the per-file counts; repeated lines come from a second
    aggregation over (file, nine header values), which Spark combines map-side
    before shuffling.
    """
    keep = ["file_name", "Date", "Time"]
    typed = with_plain_numbers(history, {f"_m{i}": c for i, c in enumerate(HISTORY_MEASURES)}, keep)
    all_missing = F.lit(True)
    for i in range(len(HISTORY_MEASURES)):
        all_missing = all_missing & F.col(f"_m{i}").isNull()
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(all_missing, 1)).alias("gap_lines"),
        F.count(F.when(~time_of_day_ok(F.col("Time")), 1)).alias("bad_times"),
        F.count(F.when(parse_any_date(F.col("Date")).isNull(), 1)).alias("bad_dates"),
    )
    distinct_lines = (
        history.select("file_name", *HISTORY_HEADER)
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    return (
        per_file.join(distinct_lines, "file_name")
        .select(
            "file_name",
            "lines",
            "gap_lines",
            "bad_times",
            "bad_dates",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
            (F.col("bad_dates") == 0).alias("loadable"),
        )
    )


def typed_history(history: DataFrame) -> DataFrame:
    """Raw rows typed for loading: parsed date, raw time, numeric measures."""
    keep = ["file_name", "line_no", "_date", "_date_text", "_time"]
    staged = history.select(
        "file_name",
        "line_no",
        parse_any_date(F.col("Date")).alias("_date"),
        F.col("Date").alias("_date_text"),
        F.col("Time").alias("_time"),
        *HISTORY_MEASURES,
    )
    typed = with_plain_numbers(staged, {f"_{c.lower()}": c for c in HISTORY_MEASURES}, keep)
    return typed.select(
        "file_name",
        "line_no",
        F.col("_date").alias("date"),
        F.col("_date_text").alias("date_text"),
        F.col("_time").alias("time"),
        *[F.col(f"_{c.lower()}").alias(c.lower()) for c in HISTORY_MEASURES],
    )


def rejected_files(typed: DataFrame) -> DataFrame:
    """Files holding at least one unreadable date, with one offending value."""
    return (
        typed.where(F.col("date").isNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_dates"), F.min(F.coalesce("date_text", F.lit("<null>"))).alias("bad_value"))
    )
