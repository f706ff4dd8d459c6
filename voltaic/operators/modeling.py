"""Models over readings: load-profile clusters, sub-meter regression, forecasts.

Heavy lifting is aggregation in Spark (per meter and hour, per meter
co-moments, per meter and day); the per-meter 3x3 systems are solved in
column expressions, and only the k cluster centres travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.numbers import is_finite
from voltaic.operators.analytics import hourly_partials, mean_of
from voltaic.sources.tables import cut_lineage

HOURS = 24


def hourly_profiles(readings: DataFrame) -> DataFrame:
    """Per eligible meter: the 24 pooled hourly means divided by their sum.

    Eligible meters have a finite mean for every hour of the day and a
    positive sum.  Each meter collects exactly 24 values, so the collection
    is bounded.
    """
    h = hourly_partials(readings).select("meter_id", "hour", mean_of("p").alias("m"))
    per_meter = h.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.sum(F.when(is_finite(F.col("m")), 1).otherwise(0)).alias("_finite"),
        F.sort_array(F.collect_list(F.struct("hour", "m"))).alias("_means"),
    )
    means = F.transform("_means", lambda x: x["m"])
    total = F.aggregate(means, F.lit(0.0), lambda acc, x: acc + x)
    return (
        per_meter.where((F.col("_hours") == HOURS) & (F.col("_finite") == HOURS))
        .withColumn("_total", total)
        .where(F.col("_total") > 0)
        .select("meter_id", F.transform(means, lambda x: x / F.col("_total")).alias("profile"))
    )


def _sq_distance(profile: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(v)) for v in centre])
    sq = F.zip_with(profile, c, lambda a, b: (a - b) * (a - b))
    return F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)


def _nearest(profile: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dists = [_sq_distance(profile, c) for c in centres]
    best, best_d = F.lit(0), dists[0]
    for k in range(1, len(dists)):
        closer = dists[k] < best_d
        best = F.when(closer, F.lit(k)).otherwise(best)
        best_d = F.when(closer, dists[k]).otherwise(best_d)
    return best


def load_profile_clusters(spark: SparkSession, readings: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """k-means (squared Euclidean) over daily load profiles, one row per eligible meter.

    Initial centres are the profiles of the k eligible meters with the
    smallest ids; rounds alternate assignment (ties to the lower cluster) and
    resetting every non-empty centre to its members' mean, until no
    assignment changes or ``max_rounds``.  Each round is one aggregation over
    the profiles; only the k centres travel to the driver.
    """
    profiles = cut_lineage(spark, hourly_profiles(readings), "load_profiles")
    seeds = profiles.orderBy("meter_id").limit(k).collect()
    centres = [list(r["profile"]) for r in seeds]
    if not centres:
        return profiles.select("meter_id", F.lit(0).alias("cluster")).where(F.lit(False))
    previous = None
    for _ in range(max_rounds):
        assign = _nearest(F.col("profile"), centres)
        changed = F.lit(0) if previous is None else (assign != _nearest(F.col("profile"), previous)).cast("int")
        stats = (
            profiles.select(assign.alias("cluster"), "profile", changed.alias("_changed"))
            .groupBy("cluster")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("_changed").alias("changed"),
                *[F.avg(F.col("profile")[i]).alias(f"c{i}") for i in range(HOURS)],
            )
            .collect()
        )
        moved = sum(r["changed"] for r in stats)
        if previous is not None and moved == 0:
            break
        previous = [list(c) for c in centres]
        for r in stats:
            centres[r["cluster"]] = [r[f"c{i}"] for i in range(HOURS)]
    return profiles.select("meter_id", _nearest(F.col("profile"), previous or centres).alias("cluster"))


_FIT_X = ["sub_metering_1", "sub_metering_2", "sub_metering_3"]
_FIT_Y = "global_active_power"


def submeter_power_fit(readings: DataFrame, min_rows: int = 100, singular_tol: float = 1e-12) -> DataFrame:
    """Per meter OLS of power on the three sub-meters, with intercept and r2.

    One aggregation computes means and (population) co-moments per meter with
    Spark's numerically stable covariance aggregates.  The centred 3x3 normal
    equations are then solved in column expressions by the adjugate: the
    design has full rank when the determinant of the covariance matrix is
    above ``singular_tol`` times the product of its diagonal (its Hadamard
    bound); constant or collinear sub-meters fall below it and the meter is
    left out, as are meters with fewer than ``min_rows`` finite rows.
    """
    finite = F.lit(True)
    for c in _FIT_X + [_FIT_Y, "voltage"]:
        finite = finite & is_finite(F.col(c))
    x1, x2, x3, y = "sub_metering_1", "sub_metering_2", "sub_metering_3", _FIT_Y
    stats = (
        readings.where(finite)
        .groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(x1).alias("m1"),
            F.avg(x2).alias("m2"),
            F.avg(x3).alias("m3"),
            F.avg(y).alias("my"),
            F.var_pop(x1).alias("a"),
            F.covar_pop(x1, x2).alias("b"),
            F.covar_pop(x1, x3).alias("c"),
            F.var_pop(x2).alias("d"),
            F.covar_pop(x2, x3).alias("e"),
            F.var_pop(x3).alias("f"),
            F.covar_pop(x1, y).alias("s1"),
            F.covar_pop(x2, y).alias("s2"),
            F.covar_pop(x3, y).alias("s3"),
            F.var_pop(y).alias("vy"),
        )
        .where(F.col("rows") >= min_rows)
    )
    a, b, c, d, e, f = (F.col(n) for n in "abcdef")
    adj = {
        "i11": d * f - e * e, "i12": c * e - b * f, "i13": b * e - c * d,
        "i22": a * f - c * c, "i23": b * c - a * e, "i33": a * d - b * b,
    }
    det = a * adj["i11"] + b * adj["i12"] + c * adj["i13"]
    solved = stats.select("*", *[v.alias(k) for k, v in adj.items()], det.alias("det")).where(
        (F.col("a") > 0) & (F.col("d") > 0) & (F.col("f") > 0)
        & (F.col("det") > F.lit(singular_tol) * F.col("a") * F.col("d") * F.col("f"))
    )
    s1, s2, s3 = F.col("s1"), F.col("s2"), F.col("s3")
    i = {k: F.col(k) for k in adj}
    coef = solved.select(
        "*",
        ((i["i11"] * s1 + i["i12"] * s2 + i["i13"] * s3) / F.col("det")).alias("b1"),
        ((i["i12"] * s1 + i["i22"] * s2 + i["i23"] * s3) / F.col("det")).alias("b2"),
        ((i["i13"] * s1 + i["i23"] * s2 + i["i33"] * s3) / F.col("det")).alias("b3"),
    )
    explained = F.col("b1") * s1 + F.col("b2") * s2 + F.col("b3") * s3
    return coef.select(
        "meter_id",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2") - F.col("b3") * F.col("m3")).alias(
            "intercept"
        ),
        "b1",
        "b2",
        "b3",
        "rows",
        F.when(F.col("vy") > 0, explained / F.col("vy")).alias("r2"),
    )


#: After so many days a day counts half as much in a forecast.
HALF_LIFE_DAYS = 14


def _weighted_days(daily: DataFrame) -> DataFrame:
    """The days with a finite mean, each with a weight that grows with its readings and fades with its age.

    Weights are relative to the meter's first day, so a later day never changes them.
    """
    days = daily.where(is_finite(F.col("avg_power")) & (F.col("samples") > 0))
    age = F.datediff("day", F.min("day").over(Window.partitionBy("meter_id"))) / F.lit(float(HALF_LIFE_DAYS))
    return days.withColumn("_weight", F.col("samples") * F.pow(F.lit(2.0), age))


def daily_energy_forecast(daily: DataFrame) -> DataFrame:
    """Next-day mean power and energy per meter from all its daily means.

    ``daily`` is a rollup (meter, day, avg_power, samples).  The forecast is
    the mean over the meter's whole history, in which a day weighs by its
    readings and half as much for every ``HALF_LIFE_DAYS`` of age.  Energy is
    that power over 24 hours, in kWh.  What is gathered for a meter grows with
    its days, never with its readings.
    """
    g = _weighted_days(daily).groupBy("meter_id").agg(
        F.max("day").alias("_last"),
        F.count(F.lit(1)).alias("basis_days"),
        (F.sum(F.col("avg_power") * F.col("_weight")) / F.sum("_weight")).alias("avg_power"),
    )
    return g.select(
        "meter_id",
        F.date_add("_last", 1).alias("forecast_day"),
        "avg_power",
        (F.col("avg_power") * F.lit(24.0)).alias("energy_kwh"),
        "basis_days",
    )


def forecast_backtest(daily: DataFrame) -> DataFrame:
    """Forecast every past meter-day from earlier days alone, beside what happened.

    ``last_power`` is the mean of the day before it with readings, the guess
    that the forecast should beat.  A meter's first day has no forecast.
    """
    by_day = Window.partitionBy("meter_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    forecast = F.sum(F.col("avg_power") * F.col("_weight")).over(earlier) / F.sum("_weight").over(earlier)
    return (
        _weighted_days(daily)
        .select(
            "meter_id",
            "day",
            F.col("avg_power").alias("actual_power"),
            F.lag("avg_power").over(by_day).alias("last_power"),
            forecast.alias("forecast_power"),
        )
        .where("last_power is not null")
    )
