"""Reports on single households: completed readings, monthly energy, supply voltage and appliance runs.

Missing history is stored as readings with 0 in all five measures.  The reports
leave such gap rows out, so that they don't pull means down.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import whole_units_between
from voltaic.functions.numbers import is_finite
from voltaic.operators.analytics import POWER, SUBMETERS, day_of, exact_stats, mean_of, merged_stats, sum_of
from voltaic.schemas import READING_COLUMNS, READING_MEASURES

#: The longest silence within one run of an appliance, in microseconds.
SILENCE = 3_600_000_000
#: Readings for each task where they are sorted or told apart.
TASK_ROWS = 250_000
#: The permitted band of a 230 V supply, 10% either way, and the percentage of intervals that must keep to it.
LOWEST_VOLTAGE, HIGHEST_VOLTAGE, PERCENT_WITHIN = 207.0, 253.0, 95


def is_gap() -> Column:
    """The reading has 0 in all five measures and so stands for missing history."""
    return F.coalesce(reduce(and_, (F.col(m) == 0.0 for m in READING_MEASURES)), F.lit(False))


def is_known() -> Column:
    """The reading is no gap row and all its measures are finite."""
    return ~is_gap() & reduce(and_, (is_finite(F.col(m)) for m in READING_MEASURES))


def tasks_for(readings: DataFrame) -> int:
    """So many tasks that what each holds in memory doesn't grow with the number of readings."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, readings.count() // TASK_ROWS + 1)


def estimate_missing_readings(readings: DataFrame) -> DataFrame:
    """All readings, with estimates in place of the zeros of gap rows; ``estimated`` marks them.

    An estimate is the mean of the measure over the meter's known readings in the
    same hour of day, or over all of them if that hour has none.  Gap rows of a
    meter without known readings stay as they are.

    The means are one row a meter, with at most 24 hours in it, and only gap
    rows are joined with them; all other readings pass through unshuffled.
    """
    prefixes = {measure: f"m{k}" for k, measure in enumerate(READING_MEASURES)}
    means = F.struct(*(mean_of(prefix).alias(measure) for measure, prefix in prefixes.items()))
    hours = (
        readings.where(is_known())
        .groupBy("meter_id", F.hour("timestamp").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("n"), *(stat for measure, prefix in prefixes.items() for stat in exact_stats(measure, prefix)))
    )
    meters = (
        hours.withColumn("_means", means)
        .groupBy("meter_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_hour", "_means"))).alias("_by_hour"),
            F.sum("n").alias("n"),
            *(stat for prefix in prefixes.values() for stat in merged_stats(prefix)),
        )
        .select("meter_id", "_by_hour", means.alias("_overall"))
    )
    estimate = F.coalesce(F.try_element_at("_by_hour", F.hour("timestamp")), F.col("_overall"))
    gaps = readings.where(is_gap()).join(meters, "meter_id", "left").withColumn("_estimate", estimate)
    filled = gaps.select(
        *(F.coalesce(F.col("_estimate")[c], F.col(c)).alias(c) if c in prefixes else F.col(c) for c in READING_COLUMNS),
        F.col("_estimate").isNotNull().alias("estimated"),
    )
    return readings.where(~is_gap()).select(*READING_COLUMNS, F.lit(False).alias("estimated")).unionByName(filled)


def monthly_energy_statement(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Energy that each meter used in each month, in kWh: in total, by appliance group and the rest.

    Readings stored repeatedly count once, and a minute counts once however many
    readings it has: their mean power holds for the whole minute, their mean
    sub-meter values are its watt-hours.  Minutes without readings add nothing.
    ``other_kwh`` is what no sub-meter covers; it can be negative.
    """
    measures = {POWER: "p", **{column: group for group, column in SUBMETERS.items()}}
    minute = F.hour("timestamp") * 60 + F.minute("timestamp")
    known = readings.where(is_known()).select("meter_id", day_of().alias("_day"), "timestamp", *READING_MEASURES)
    # Spread by meter and day before copies are dropped: all steps within a day keep to it.
    distinct = known.repartition(tasks_for(readings), "meter_id", "_day").distinct()
    minutes = (
        distinct.groupBy("meter_id", "_day", minute.alias("_minute"))
        .agg(*(F.avg(column).alias(column) for column in measures))
        .select("meter_id", F.trunc("_day", "month").alias("month"), *measures)
    )
    months = minutes.groupBy("meter_id", "month").agg(
        F.count(F.lit(1)).alias("minutes"), *(stat for column, prefix in measures.items() for stat in exact_stats(column, prefix))
    )
    energy = months.select(
        "meter_id", "month", "minutes", (sum_of("p") / 60).alias("energy_kwh"), *((sum_of(group) / 1000).alias(f"{group}_kwh") for group in SUBMETERS)
    )
    covered = [f"{group}_kwh" for group in SUBMETERS]
    rest = reduce(lambda left, group: left - F.col(group), covered, F.col("energy_kwh"))
    named = energy.join(meters.select("meter_id", "name"), "meter_id", "left")
    return named.select("meter_id", "month", "name", "minutes", "energy_kwh", *covered, rest.alias("other_kwh"))


def voltage_quality(readings: DataFrame) -> DataFrame:
    """Whether each meter's supply voltage kept to the permitted band, per week from Monday to Sunday.

    Voltages are averaged over ten minutes of the clock first, so an interval
    counts once however many readings it has.  A week is ``ok`` if at least 95%
    of its intervals lie within the band, its limits included.
    """
    tens = F.floor((F.hour("timestamp") * 60 + F.minute("timestamp")) / 10)
    intervals = (
        readings.where(is_finite(F.col("voltage")) & ~is_gap())
        .groupBy("meter_id", day_of().alias("_day"), tens.alias("_tens"))
        .agg(F.count(F.lit(1)).alias("n"), *exact_stats("voltage", "v"))
        .select("meter_id", F.date_sub("_day", F.weekday("_day")).alias("week"), mean_of("v").alias("voltage"))
    )
    weeks = intervals.groupBy("meter_id", "week").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.col("voltage").between(LOWEST_VOLTAGE, HIGHEST_VOLTAGE)).alias("within"),
        F.min("voltage").alias("lowest"),
        F.max("voltage").alias("highest"),
    )
    return weeks.withColumn("ok", F.col("within") * 100 >= F.col("intervals") * PERCENT_WITHIN)


def appliance_runs(readings: DataFrame) -> DataFrame:
    """When each appliance group of each meter ran, for how long and with how much energy.

    An appliance is on at a timestamp if its largest finite value there is above
    0.  A run goes on until a timestamp with the appliance off or a silence of
    more than an hour.

    Runs are found within each day first, so a meter with a very long history is
    spread over many tasks.  Only the runs at either end of a day can go on in
    another; those alone are put in one order for each meter and appliance.
    """
    finite = [F.max(F.when(is_finite(F.col(column)), F.col(column))).alias(column) for column in SUBMETERS.values()]
    tasks = tasks_for(readings)
    # Spread by meter and day before anything is grouped: all steps within a day keep to it.
    by_day = readings.select("meter_id", day_of().alias("day"), "timestamp", *SUBMETERS.values()).repartition(tasks, "meter_id", "day")
    by_time = by_day.groupBy("meter_id", "day", "timestamp").agg(*finite)
    values = F.array(*(F.struct(F.lit(group).alias("appliance"), F.col(column).alias("wh")) for group, column in SUBMETERS.items()))
    samples = by_time.select("meter_id", "day", "timestamp", F.inline(values)).where("wh is not null")

    in_day = Window.partitionBy("meter_id", "appliance", "day").orderBy("timestamp")
    before, after = F.lag("timestamp").over(in_day), F.lead("timestamp").over(in_day)
    marked = samples.withColumns({"_before": before, "_was_on": F.lag(F.col("wh") > 0).over(in_day), "_last": after.isNull()})
    goes_on = F.col("_was_on") & (whole_units_between("MICROSECOND", "_before", "timestamp") <= SILENCE)
    begins = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("timestamp"))
    parts = (
        marked.withColumn("_first", F.col("_before").isNull())
        .withColumn("_begin", F.last(begins, ignorenulls=True).over(in_day))
        .where("wh > 0")
        .groupBy("meter_id", "appliance", "day", "_begin")
        .agg(
            F.max("timestamp").alias("_end"),
            F.count(F.lit(1)).alias("samples"),
            F.max("_first").alias("_first"),
            F.max("_last").alias("_last"),
            *exact_stats("wh", "e"),
        )
    )

    # Runs inside a day are windows of their own.
    inside = F.when(~F.col("_first") & ~F.col("_last"), F.col("_begin"))
    across = Window.partitionBy("meter_id", "appliance", "_inside").orderBy("_begin")
    parts = parts.withColumn("_inside", inside).repartition(tasks, "meter_id", "appliance", "_inside")
    parts = parts.withColumns({"_before": F.lag("_end").over(across), "_was_on": F.lag("_last").over(across)})
    joins = F.col("_first") & F.col("_was_on") & (whole_units_between("MICROSECOND", "_before", "_begin") <= SILENCE)
    begins = F.when(~F.coalesce(joins, F.lit(False)), F.col("_begin"))
    runs = (
        parts.withColumn("run_start", F.last(begins, ignorenulls=True).over(across))
        .groupBy("meter_id", "appliance", "_inside", "run_start")
        .agg(F.max("_end").alias("run_end"), F.sum("samples").alias("samples"), *merged_stats("e"))
    )
    return runs.select("meter_id", "appliance", "run_start", "run_end", "samples", sum_of("e").alias("energy_wh"))
