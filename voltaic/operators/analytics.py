"""Fleet-wide analyses over readings: daily averages, hourly profile, peak
hour, appliance energy, the daily rollup and their audits.

Every analysis groups by ``meter_id`` as well, so one job answers for all
meters.  Sums are exact integer sums of millionths (see
:mod:`voltaic.functions.numbers`), which makes results independent of
partitioning; a NaN or infinite value in a group falls back to the plain
double aggregate so that it propagates as IEEE arithmetic would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import wall_clock
from voltaic.functions.numbers import any_not_finite, exact_sum, half_up_ratio, is_finite
from voltaic.schemas import ROLLUP_COLUMNS

POWER = "global_active_power"
SUBMETERS = {"kitchen": "sub_metering_1", "laundry": "sub_metering_2", "water_heater_ac": "sub_metering_3"}
#: The prefixes of the sums of each sub-meter, and of every measure that is summed.
SUBMETER_SUMS = ("s1", "s2", "s3")
MEASURED = {POWER: "p", **dict(zip(SUBMETERS.values(), SUBMETER_SUMS))}


def exact_stats(col: str, prefix: str) -> list[Column]:
    c = F.col(col)
    return [
        exact_sum(c).alias(f"{prefix}_fx"),
        any_not_finite(c).alias(f"{prefix}_bad"),
        F.sum(c).alias(f"{prefix}_raw"),
    ]


def _inexact(prefix: str) -> Column:
    """The group holds a value that cannot be summed exactly, or the exact sum overflowed."""
    return F.col(f"{prefix}_bad") | F.col(f"{prefix}_fx").isNull()


def _mean(prefix: str, n: str = "n") -> Column:
    """Unrounded mean of a partial-aggregate column family (``<prefix>_fx`` etc.), NaN-propagating."""
    exact = F.col(f"{prefix}_fx").cast("double") / (F.lit(1e6) * F.col(n))
    return F.when(_inexact(prefix), F.col(f"{prefix}_raw") / F.col(n)).otherwise(exact)


mean_of = _mean


def _mean_4dp(prefix: str, n: str = "n") -> Column:
    exact = half_up_ratio(F.col(f"{prefix}_fx"), F.col(n), 4)
    inexact = F.col(f"{prefix}_raw") / F.col(n)
    rounded = F.when(is_finite(inexact), F.round(inexact, 4)).otherwise(inexact)
    return F.when(_inexact(prefix), rounded).otherwise(exact)


def sum_of(prefix: str) -> Column:
    exact = F.col(f"{prefix}_fx").cast("double") / F.lit(1e6)
    return F.when(_inexact(prefix), F.col(f"{prefix}_raw")).otherwise(exact)


def _sum_4dp(prefix: str) -> Column:
    exact = half_up_ratio(F.col(f"{prefix}_fx"), F.lit(1), 4)
    raw = F.col(f"{prefix}_raw")
    return F.when(_inexact(prefix), F.when(is_finite(raw), F.round(raw, 4)).otherwise(raw)).otherwise(exact)


def day_of(ts: str = "timestamp") -> Column:
    return F.to_date(F.col(ts))


def daily_partials(readings: DataFrame) -> DataFrame:
    """Per (meter, day): row count, max power and exact sums of the measures.

    The building block of the daily analyses; one hash aggregation with a
    map-side partial step.
    """
    return readings.groupBy("meter_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(POWER).alias("peak_power"),
        *(stat for column, prefix in MEASURED.items() for stat in exact_stats(column, prefix)),
    )


def daily_averages(readings: DataFrame) -> DataFrame:
    """Mean power per meter and calendar day, four decimals, halves up."""
    g = readings.groupBy("meter_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("n"), *exact_stats(POWER, "p")
    )
    return g.select("meter_id", "day", _mean_4dp("p").alias("avg_power"))


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Per meter and hour of day: pooled mean power, reading count, first timestamp."""
    return hourly_partials(readings).select(
        "meter_id",
        "hour",
        _mean("p").alias("mean_power"),
        F.col("n").alias("readings"),
        "first_seen",
    )


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per (meter, hour of day): row count, first timestamp and exact power sums."""
    return readings.groupBy("meter_id", F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        *exact_stats(POWER, "p"),
    )


def peak_from_hourly(hourly: DataFrame) -> DataFrame:
    """The peak hour per meter from per-(meter, hour) partials.

    Ties on the unrounded mean go to the hour whose first reading is
    earliest; NaN hours are ignored.  The arg-max is a top-1 per meter over at
    most 24 rows, which Spark plans as a group-limited window.
    """
    hours = hourly.select("meter_id", "hour", "first_seen", _mean("p").alias("_mean"), _mean_4dp("p").alias("_m4"))
    w = Window.partitionBy("meter_id").orderBy(F.desc("_mean"), F.asc("first_seen"))
    return (
        hours.where(~F.isnan("_mean"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("meter_id", F.col("hour").alias("peak_hour"), F.col("_m4").alias("avg_power"))
    )


def peak_hour(readings: DataFrame) -> DataFrame:
    """The hour of day with the highest pooled mean power, per meter."""
    return peak_from_hourly(hourly_partials(readings))


def category_totals(readings: DataFrame) -> DataFrame:
    """Energy of the three sub-metered appliance groups per meter, four decimals.

    Summed per (meter, day) in 64-bit millionths first, then per meter as
    decimals, so a meter with a very long history cannot overflow.
    """
    return category_totals_from_partials(daily_partials(readings))


def category_totals_from_partials(partials: DataFrame) -> DataFrame:
    aggs = []
    for p in ("s1", "s2", "s3"):
        aggs += [
            F.sum(F.col(f"{p}_fx").cast("decimal(38,0)")).alias(f"{p}_fx"),
            F.max(F.col(f"{p}_bad") | F.col(f"{p}_fx").isNull()).alias(f"{p}_bad"),
            F.sum(f"{p}_raw").alias(f"{p}_raw"),
        ]
    g = partials.groupBy("meter_id").agg(*aggs)
    return g.select(
        "meter_id",
        _sum_4dp("s1").alias("kitchen"),
        _sum_4dp("s2").alias("laundry"),
        _sum_4dp("s3").alias("water_heater_ac"),
    )


def rollup_from_partials(partials: DataFrame, computed_at: dt.datetime) -> DataFrame:
    return partials.select(
        "meter_id",
        "day",
        _mean("p").alias("avg_power"),
        "peak_power",
        sum_of("s1").alias("kitchen_wh"),
        sum_of("s2").alias("laundry_wh"),
        sum_of("s3").alias("water_heater_ac_wh"),
        F.col("n").alias("samples"),
        wall_clock(computed_at).alias("computed_at"),
    )


def daily_rollup(readings: DataFrame, computed_at: dt.datetime) -> DataFrame:
    """Per meter and day: mean and max power, sub-meter sums, rows; not rounded."""
    return rollup_from_partials(daily_partials(readings), computed_at).select(*ROLLUP_COLUMNS)


def audit_rollup(daily: DataFrame) -> DataFrame:
    """Row count and distinct meters of a rollup; a report, never a failure."""
    return daily.agg(
        F.count(F.lit(1)).alias("aggregate_rows"), F.count_distinct("meter_id").alias("meters")
    )


def audit_load(consumption: DataFrame) -> DataFrame:
    """Fails when nothing was loaded; else the count and the first row's id and date."""
    g = consumption.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("id").alias("first_id"),
        F.min_by("date", "id").alias("first_date"),
    )
    return g.select(
        F.when(F.col("records") == 0, F.raise_error(F.lit("no consumption rows were loaded")))
        .otherwise(F.col("records"))
        .cast("long")
        .alias("records"),
        "first_id",
        "first_date",
    )


def meter_range_report(readings: DataFrame) -> DataFrame:
    """Per meter over the readings given: days covered, best day, peak hour, energy.

    ``best_day`` is the day with the highest unrounded daily mean (NaN days
    ignored, ties to the earliest day).  Readings are summed once, by meter, day
    and hour; those sums are then added up by day and by hour of day in one
    aggregation, and the answers are picked from its rows.
    """
    sums = readings.groupBy("meter_id", day_of().alias("day"), F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        *(stat for column, prefix in MEASURED.items() for stat in exact_stats(column, prefix)),
    )
    meter, day, hour = F.col("meter_id"), F.col("day"), F.col("hour")
    parts = sums.groupingSets([[meter, day], [meter, hour]], meter, day, hour).agg(
        F.grouping("hour").alias("by_day"),
        F.sum("n").alias("n"),
        F.min("first_seen").alias("first_seen"),
        *(stat for prefix in MEASURED.values() for stat in merged_stats(prefix)),
    )
    mean = _mean("p")
    parts = parts.withColumn("by_day", F.col("by_day") == 1)
    parts = parts.withColumn("_rank", F.when(~F.isnan(mean), F.struct(mean.isNull().alias("none"), (-mean).alias("mean"), "first_seen")))
    parts = parts.withColumn("_m4", _mean_4dp("p"))
    # Energy is that of the days alone; the rows by hour have it again.
    for prefix in SUBMETER_SUMS:
        parts = parts.withColumns(
            {
                f"{prefix}_fx": F.when(F.col("by_day"), F.col(f"{prefix}_fx")).otherwise(0),
                f"{prefix}_bad": F.col("by_day") & F.col(f"{prefix}_bad"),
                f"{prefix}_raw": F.when(F.col("by_day"), F.col(f"{prefix}_raw")),
            }
        )
    best = F.min_by("day", F.when(F.col("by_day"), F.col("_rank")))
    peak = F.min_by(F.struct("hour", "_m4"), F.when(~F.col("by_day"), F.col("_rank")))
    per_meter = parts.groupBy("meter_id").agg(
        F.count_if("by_day").alias("days"),
        best.alias("best_day"),
        peak.alias("_peak"),
        *(stat for prefix in SUBMETER_SUMS for stat in merged_stats(prefix)),
    )
    return per_meter.select(
        "meter_id",
        "days",
        "best_day",
        F.col("_peak.hour").alias("peak_hour"),
        F.col("_peak._m4").alias("peak_avg"),
        *(_sum_4dp(prefix).alias(group) for group, prefix in zip(SUBMETERS, SUBMETER_SUMS)),
    )


def merged_stats(prefix: str) -> list[Column]:
    """Partial sums of a measure (``<prefix>_fx`` etc.) added up over larger groups."""
    fx, bad, raw = (F.col(f"{prefix}_{part}") for part in ("fx", "bad", "raw"))
    return [
        F.sum(fx.cast("decimal(38,0)")).alias(f"{prefix}_fx"),
        F.max(bad | fx.isNull()).alias(f"{prefix}_bad"),
        F.sum(raw).alias(f"{prefix}_raw"),
    ]


def analyse_ranges(readings: DataFrame, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Analyse each range (``seq``, ``meter_id``, ``start``, ``end``, both days included) of its meter's readings.

    Returns per ``seq`` the days with readings, peak hour and appliance energy,
    and per ``seq`` and day the mean power to four decimals.  Readings are summed
    by meter, day and hour before they meet the ranges, so overlapping ranges
    repeat only the sums.
    """
    wanted = readings.join(ranges.select("meter_id").distinct(), "meter_id", "left_semi")
    hours = wanted.groupBy("meter_id", day_of().alias("day"), F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        *(stat for column, prefix in MEASURED.items() for stat in exact_stats(column, prefix)),
    )
    # From here on a range stands where the other analyses have a meter.
    inside = hours.join(ranges.select("seq", "meter_id", "start", "end"), "meter_id").where("day between start and end")
    inside = inside.drop("meter_id").withColumnRenamed("seq", "meter_id")
    daily = inside.groupBy("meter_id", "day").agg(F.sum("n").alias("n"), *merged_stats("p"))
    hourly = inside.groupBy("meter_id", "hour").agg(
        F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"), *merged_stats("p")
    )
    answers = (
        daily.groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("days"))
        .join(peak_from_hourly(hourly).withColumnRenamed("avg_power", "peak_avg"), "meter_id", "left")
        .join(category_totals_from_partials(inside), "meter_id", "left")
    )
    averages = daily.select(F.col("meter_id").alias("seq"), "day", _mean_4dp("p").alias("avg_power"))
    return answers.withColumnRenamed("meter_id", "seq"), averages


def fleet_peak_demand(readings: DataFrame) -> DataFrame:
    """Per day, the clock hour in which all meters together draw the most, and that demand.

    A meter's draw in an hour is the mean of its finite powers, so one that
    reports more often doesn't weigh more.  The draws are added as decimals
    where they fit, so that equal demands are equal whatever the order; ties go
    to the earliest hour.
    """
    draws = (
        readings.where(is_finite(F.col(POWER)))
        .groupBy(day_of().alias("day"), F.hour("timestamp").alias("hour"), "meter_id")
        .agg(F.count(F.lit(1)).alias("n"), *exact_stats(POWER, "p"))
        .select("day", "hour", _mean("p").alias("draw"))
        .withColumn("exact", F.col("draw").try_cast("decimal(38,16)"))
    )
    hours = draws.groupBy("day", "hour").agg(
        F.when(F.count("exact") == F.count("draw"), F.try_sum("exact").cast("double")).alias("exact"),
        F.sum("draw").alias("plain"),
        F.count(F.lit(1)).alias("meters"),
    )
    demand = F.coalesce("exact", "plain")
    best = hours.groupBy("day").agg(F.max(F.struct(demand.alias("kw"), (-F.col("hour")).alias("h"), "meters")).alias("b"))
    return best.select("day", (-F.col("b.h")).alias("peak_hour"), F.col("b.kw").alias("peak_kw"), F.col("b.meters").alias("meters"))


def top_meters_by_readings(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k meters with most readings (ties to the smaller id) and their share.

    The total is summed from the per-meter counts, so the readings are
    aggregated once for both.
    """
    counts = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.select(F.sum("readings")).scalar()
    top = counts.orderBy(F.desc("readings"), F.asc("meter_id")).limit(k)
    w = Window.orderBy(F.desc("readings"), F.asc("meter_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "meter_id",
        "readings",
        (F.col("readings") / total).alias("share"),
    )


def approx_meters_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct meters per day (HyperLogLog++), with the exact row count."""
    return readings.groupBy(day_of().alias("day")).agg(
        F.greatest(F.approx_count_distinct("meter_id", rsd).cast("double"), F.lit(1.0)).alias(
            "meters_estimate"
        ),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_power_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of finite power per meter.

    ``percentile_approx`` keeps a mergeable sketch per meter, so a meter
    holding a large share of rows is summarised map-side, not gathered.  An
    accuracy of 1000 bounds the rank error by n/1000, ten times inside the
    1% wanted, while keeping each meter's sketch small.
    """
    p = F.col(POWER)
    finite = readings.where(~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))))
    g = finite.groupBy("meter_id").agg(
        F.percentile_approx(POWER, [0.5, 0.95], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("readings"),
    )
    return g.select("meter_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "readings")


def meter_load_factor(readings: DataFrame) -> DataFrame:
    """Per meter and day: mean power, peak power and their ratio (the load factor).

    A load factor near 1 marks a flat, always-on household; a small one a
    spiky load.  It is null when the peak is not a positive finite number.
    """
    p = daily_partials(readings).select("meter_id", "day", _mean("p").alias("avg_power"), "peak_power")
    ok = is_finite(F.col("peak_power")) & (F.col("peak_power") > 0) & is_finite(F.col("avg_power"))
    return p.withColumn("load_factor", F.when(ok, F.col("avg_power") / F.col("peak_power")))


def appliance_share_by_hour(readings: DataFrame) -> DataFrame:
    """Per meter and hour of day: sub-metered energy of each appliance group and its share.

    Shares are of the three groups' total in that hour; null when the total
    is zero or not finite.
    """
    g = readings.groupBy("meter_id", F.hour("timestamp").alias("hour")).agg(
        *exact_stats("sub_metering_1", "s1"),
        *exact_stats("sub_metering_2", "s2"),
        *exact_stats("sub_metering_3", "s3"),
    )
    sums = g.select(
        "meter_id",
        "hour",
        sum_of("s1").alias("kitchen_wh"),
        sum_of("s2").alias("laundry_wh"),
        sum_of("s3").alias("water_heater_ac_wh"),
    )
    total = F.col("kitchen_wh") + F.col("laundry_wh") + F.col("water_heater_ac_wh")
    ok = is_finite(total) & (total != 0)
    return sums.select(
        "*",
        *[
            F.when(ok, F.col(c) / total).alias(c.replace("_wh", "_share"))
            for c in ["kitchen_wh", "laundry_wh", "water_heater_ac_wh"]
        ],
    )


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Per meter and day of week (1 = Sunday .. 7 = Saturday): mean power and readings.

    Separates households whose weekends differ from their weekdays.
    """
    g = readings.groupBy("meter_id", F.dayofweek("timestamp").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), *exact_stats(POWER, "p")
    )
    return g.select("meter_id", "weekday", _mean("p").alias("mean_power"), F.col("n").alias("readings"))


def meter_baseload(readings: DataFrame, start_hour: int = 0, end_hour: int = 5, accuracy: int = 1_000) -> DataFrame:
    """Per meter: the always-on base load, as the approximate 10th percentile of night-time power.

    Night is ``start_hour`` <= hour < ``end_hour``; NaN powers are left out.
    The percentile is a mergeable sketch per meter, so a busy meter is
    summarised map-side.
    """
    p = F.col(POWER)
    night = readings.where(
        (F.hour("timestamp") >= start_hour) & (F.hour("timestamp") < end_hour) & is_finite(p)
    )
    return night.groupBy("meter_id").agg(
        F.percentile_approx(POWER, 0.1, accuracy).alias("baseload_kw"),
        F.count(F.lit(1)).alias("night_readings"),
    )
