"""Data-quality reports over readings, history and landed events.

Reports that need an order within a meter (late arrivals, silences) never
form one window over all of a meter's rows: a meter may hold a large share of
the table.  They work on bounded buckets instead (reading-id ranges, clock
hours), so the per-meter step runs over bucket summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import whole_units_between
from voltaic.functions.events import only_valid, with_decoded_event
from voltaic.operators.analytics import daily_partials, day_of, mean_of
from voltaic.schemas import MEASURES, READING_MEASURES

ID_BUCKET = 1 << 20  # reading ids per bucket when scanning arrival order


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """(meter, timestamp) pairs stored more than once, and whether the copies agree.

    Repeated pairs are found on the two key columns alone (combined map-side),
    and only the readings of those pairs are gathered with their measures.
    """
    keys = ["meter_id", "timestamp"]
    repeated = readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(*keys)
    same = F.lit(True)
    for m in READING_MEASURES:
        same = same & F.min(m).eqNullSafe(F.max(m))
    return (
        readings.join(repeated, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            same.alias("identical"),
            F.min("reading_id").alias("first_id"),
            F.max("reading_id").alias("last_id"),
        )
    )


def unregistered_meter_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter missing from the registry: readings and first/last timestamp.

    Readings are aggregated per meter first, so only one row per meter meets
    the registry in the anti join.
    """
    per_meter = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def running_max_before(
    df: DataFrame, group, order: str, value: str, bucket_size: int = ID_BUCKET
) -> DataFrame:
    """Add ``_before``: the max of ``value`` over rows of the same group with smaller ``order``.

    ``group`` is a column name or a list of them.  Rows are cut into buckets
    of ``order // bucket_size``.  Each bucket's max is computed once, a prefix
    max runs over the bucket summaries of a group, and a window over a single
    bucket finishes the job; no window ever holds more than one bucket of raw
    rows.
    """
    keys = [group] if isinstance(group, str) else list(group)
    inner_w = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    prefix_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summaries = (
        b.groupBy(*keys, "_bucket")
        .agg(F.max(value).alias("_bmax"))
        .select(*keys, "_bucket", F.max("_bmax").over(prefix_w).alias("_prefix"))
    )
    return (
        b.withColumn("_inner", F.max(value).over(inner_w))
        .join(summaries, [*keys, "_bucket"], "left")
        .withColumn("_before", F.greatest("_inner", "_prefix"))
        .drop("_bucket", "_inner", "_prefix")
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Readings stored after a later-timed reading of the same meter (arrival = reading_id)."""
    r = running_max_before(readings.select("reading_id", "meter_id", "timestamp"), "meter_id", "reading_id", "timestamp")
    return r.where(F.col("_before") > F.col("timestamp")).select(
        "reading_id",
        "meter_id",
        "timestamp",
        whole_units_between("SECOND", "timestamp", "_before").alias("lag_seconds"),
    )


MINUTES_PER_DAY = 1440


def meter_day_coverage(readings: DataFrame) -> DataFrame:
    """Per meter and day: minutes with a reading, rows, all-zero rows, missing minutes.

    Covered minutes are an exact bitmap of the day's 1440 minutes in 23
    64-bit words merged with ``bit_or``: the first aggregation combines map-side
    to at most 23 rows per (meter, day) before its shuffle, instead of
    shuffling every (meter, minute).
    """
    zero = F.lit(True)
    for m in READING_MEASURES:
        zero = zero & (F.col(m) == 0.0)
    minute = F.hour("timestamp") * 60 + F.minute("timestamp")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), minute % 64)
    words = readings.groupBy("meter_id", day_of().alias("day"), (minute / 64).cast("int").alias("_word")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(zero, 1)).alias("_zero"), F.bit_or(bit).alias("_bits")
    )
    g = words.groupBy("meter_id", "day").agg(
        F.sum(F.bit_count("_bits")).cast("long").alias("minutes_covered"),
        F.sum("_rows").alias("rows"),
        F.sum("_zero").alias("zero_rows"),
    )
    return g.withColumn("missing_minutes", (F.lit(MINUTES_PER_DAY) - F.col("minutes_covered")).cast("long"))


def reading_gaps(readings: DataFrame, min_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``min_seconds`` between consecutive distinct timestamps of a meter.

    Timestamps in one clock hour are less than an hour apart, so a silence
    longer than an hour can only open after the last reading of one non-empty
    hour and close at the first of the next.  Only per-(meter, hour) first
    and last timestamps are ordered per meter.
    """
    if min_seconds < 3600:
        raise ValueError("silences shorter than an hour need a finer bucket")
    hours = readings.groupBy("meter_id", F.to_date("timestamp"), F.hour("timestamp")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    w = Window.partitionBy("meter_id").orderBy("_first")
    return (
        hours.withColumn("gap_start", F.lag("_last").over(w))
        .where(F.col("gap_start").isNotNull())
        .select("meter_id", "gap_start", F.col("_first").alias("gap_end"))
        .where(whole_units_between("MICROSECOND", "gap_start", "gap_end") > F.lit(min_seconds * 1_000_000))
        .withColumn("gap_minutes", whole_units_between("MINUTE", "gap_start", "gap_end"))
    )


def event_redeliveries(events: DataFrame) -> DataFrame:
    """Payloads landed more than once: distinct offsets and landed copies per (key, value).

    Payload texts are large, so candidate groups are found first on a 64-bit
    hash of (key, value), which shuffles only hashes; the exact grouping by the
    text then runs on the rows of groups seen more than once.  A hash collision
    only adds candidates, which the exact grouping drops again.
    """
    hashed = events.select("key", "value", "partition", "offset", F.xxhash64("key", "value").alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    subset = hashed.join(repeated, "_h", "left_semi")
    per_offset = subset.groupBy("key", "value", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_offset.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("offsets"),
            F.sum("_n").alias("landed"),
            F.min("offset").alias("first_offset"),
        )
        .where(F.col("landed") > 1)
    )


def valid_event_records(events: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) records whose payload is valid, decoded.

    Every landed row is decoded where it lies (no shuffle) and identical copies
    are collapsed afterwards, so the shuffle carries typed readings rather than
    raw JSON payloads.
    """
    decoded = with_decoded_event(events.select("topic", "partition", "offset", "timestamp", "value"))
    valid = only_valid(
        decoded.withColumnRenamed("timestamp", "published"), ["topic", "partition", "offset", "published"]
    )
    return valid.dropDuplicates(["topic", "partition", "offset"])


def events_vs_readings(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Per meter: valid distinct events on the topic against stored readings."""
    ev = valid_event_records(events).groupBy("meter_id").agg(F.count(F.lit(1)).alias("valid_events"))
    st = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("stored"))
    j = ev.join(st, "meter_id", "full_outer")
    return j.select(
        "meter_id",
        F.coalesce("valid_events", F.lit(0)).cast("long").alias("valid_events"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
    ).withColumn("diff", F.col("stored") - F.col("valid_events"))


def consumption_duplicates(consumption: DataFrame) -> DataFrame:
    """History rows repeating date, time and all seven measures under different ids.

    Candidate groups come from a 64-bit hash of the nine values, so the first
    shuffle carries hashes only; the exact grouping runs on the candidates.
    """
    cols = ["date", "time", *MEASURES]
    # Adding 0.0 turns -0.0 into 0.0, which grouping already treats as equal.
    hashed = consumption.withColumn("_h", F.xxhash64("date", "time", *[F.col(m) + F.lit(0.0) for m in MEASURES]))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (
        hashed.join(repeated, "_h", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("copies") >= 2)
        .select("date", "time", "copies", "first_id", "last_id")
    )


def unusual_days(readings: DataFrame, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Meter-days whose mean power is more than ``threshold`` deviations from the meter's usual day."""
    daily = daily_partials(readings).select("meter_id", "day", mean_of("p").alias("daily_mean"))
    daily = daily.where(~F.isnan("daily_mean"))
    stats = daily.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_days"), F.avg("daily_mean").alias("_mu"), F.stddev_pop("daily_mean").alias("_sigma")
    )
    stats = stats.where((F.col("_days") >= min_days) & (F.col("_sigma") > 0))
    return (
        daily.join(stats, "meter_id")
        .where(F.abs(F.col("daily_mean") - F.col("_mu")) > F.lit(threshold) * F.col("_sigma"))
        .select("meter_id", "day", "daily_mean", ((F.col("daily_mean") - F.col("_mu")) / F.col("_sigma")).alias("z"))
    )
