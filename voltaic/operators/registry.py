"""A batch of registry requests (create, rename, retire) applied in ``seq`` order.

Whether a request succeeds depends on earlier ones: a rename frees one name and
takes another, a retirement frees a name, and the ids of new meters count the
creates that succeeded before.  Instead of replaying the batch in one place, all
requests are first taken to succeed.  Then each is judged by what the others of
its meter and its name did before it, and this is repeated with the new verdicts
until none changes.  The first wrong verdict is righted in every round, so the end
is what applying the requests one at a time gives; as most requests succeed, a few
rounds are enough, however long the chains of renames are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import wall_clock
from voltaic.functions.text import strip_ws
from voltaic.operators.changes import MAX_NAME, Change, ranks
from voltaic.operators.quality import running_max_before
from voltaic.schemas import METER_COLUMNS
from voltaic.sources.tables import cut_lineage

SUCCEEDED = ["created", "renamed", "retired"]
#: The time of everything that was there before the batch.
BEFORE = -(2**60)


def steps_of(state: DataFrame, holders: DataFrame) -> DataFrame:
    """What successful requests do to meters: (``meter``, ``seq``, ``held``, ``until``).

    ``held`` is the name that the meter has from ``seq`` on, null once it is
    retired; ``until`` is its next step.  ``holders`` are meters from before the batch.
    """
    done = state.where(F.col("status").isin(SUCCEEDED))
    held = F.when(F.col("action") != "retire", F.col("name"))
    steps = holders.select(F.col("meter_id").alias("meter"), F.lit(BEFORE).alias("seq"), F.col("name").alias("held"))
    steps = steps.union(done.select("meter", "seq", held))
    return steps.withColumn("until", F.lead("seq").over(Window.partitionBy("meter").orderBy("seq")))


def judge(state: DataFrame, holders: DataFrame, base: int) -> DataFrame:
    """New verdicts on all requests, taking the present ones as right."""
    created = ranks(state.where("status = 'created'").select("seq"), "seq")
    numbered = state.drop("meter").join(created, "seq", "left")
    state = numbered.withColumn("meter", F.when(F.col("action") == "create", base + F.col("rank")).otherwise(F.col("meter_id"))).drop("rank")
    steps = steps_of(state, holders)

    # A request comes just before its own step, so it never meets itself.
    asks, steps_in = (2 * F.col("seq")).alias("at"), (2 * F.col("seq") + 1).alias("at")
    of_meter = steps.select("meter", steps_in, F.struct("seq", F.col("held").isNotNull().alias("live")).alias("step"))
    asked = state.where("action <> 'create' and meter is not null").select("meter", "seq", asks, F.lit(True).alias("asked"))
    meters = running_max_before(of_meter.unionByName(asked, allowMissingColumns=True), ["meter"], "at", "step").where("asked")
    meters = meters.select("seq", F.col("_before.live").alias("live"))

    of_name = steps.where("held is not null").select(F.col("held").alias("name"), steps_in, F.struct("seq", "until", "meter").alias("step"))
    asked = state.where("action <> 'retire' and name is not null").select("name", "seq", asks, F.lit(True).alias("asked"))
    names = running_max_before(of_name.unionByName(asked, allowMissingColumns=True), ["name"], "at", "step").where("asked")
    names = names.select("seq", F.col("_before").alias("holder"))

    action = F.col("action")
    in_use = F.col("holder").isNotNull() & F.coalesce(F.col("holder.until") >= F.col("seq"), F.lit(True))
    status = (
        F.when(~F.coalesce(action.isin("create", "rename", "retire"), F.lit(False)), "rejected")
        .when((action != "create") & ~F.coalesce("live", F.lit(False)), "not_found")
        .when(action == "retire", "retired")
        .when(F.coalesce(F.length("name"), F.lit(0)) == 0, "name_required")
        .when(F.length("name") > MAX_NAME, "too_long")
        .when(in_use & ((action == "create") | (F.col("holder.meter") != F.col("meter"))), "name_taken")
        .otherwise(F.when(action == "create", "created").otherwise("renamed"))
    )
    judged = state.join(meters, "seq", "left").join(names, "seq", "left")
    return judged.select("seq", "action", "meter_id", "name", "meter", status.alias("status"), F.col("status").alias("was"))


def apply_meter_requests(
    spark: SparkSession,
    meters: DataFrame,
    requests: DataFrame,
    readings: DataFrame,
    now: dt.datetime,
) -> tuple[Change, DataFrame]:
    """Apply creates, renames and retirements one at a time in ``seq`` order.

    Returns the next meters table with an outcome per request (created,
    renamed, retired, not_found, name_required, name_taken or too_long) and
    the next readings table without the retired meters' readings.  New meters
    are numbered on from the highest id before the batch, in the order of their
    requests, and later requests can name them; ``created_at`` is ``now``.
    """
    base = meters.agg(F.max("meter_id")).first()[0] or 0
    asked = requests.select("seq", "action", "meter_id", strip_ws(F.col("name")).alias("name"))
    hoped = F.element_at(F.create_map(*(F.lit(x) for x in ("create", "created", "rename", "renamed", "retire", "retired"))), F.col("action"))
    state = cut_lineage(spark, asked.select("*", F.lit(None).cast("long").alias("meter"), hoped.alias("status")), "registry-requests")
    touched = meters.join(asked.select("meter_id").distinct(), "meter_id", "left_semi").select("meter_id", "name")
    wanted = meters.join(asked.select("name").distinct(), "name", "left_semi").select("meter_id", "name")
    holders = cut_lineage(spark, touched.union(wanted).distinct(), "registry-holders")
    while True:
        state = cut_lineage(spark, judge(state, holders, base), "registry-requests")
        if state.where("not status <=> was").isEmpty():
            break
        state = state.drop("was")

    last = steps_of(state, holders).where("until is null and seq > " + str(BEFORE))
    last = cut_lineage(spark, last.select(F.col("meter").alias("meter_id"), "held"), "registry-changes")
    retired = last.where("held is null").select("meter_id")
    created = state.where("status = 'created'").select(F.col("meter").alias("meter_id"), "name", wall_clock(now).alias("created_at"))
    changed = meters.select(*METER_COLUMNS).unionByName(created).join(last, "meter_id", "left")
    kept = changed.join(retired, "meter_id", "left_anti").select("meter_id", F.coalesce("held", "name").alias("name"), "created_at")
    outcomes = state.select("seq", F.when(F.col("status") == "created", F.col("meter")).otherwise(F.col("meter_id")).alias("meter_id"), "status", "name")
    return Change(kept, outcomes), readings.join(retired, "meter_id", "left_anti").select(*readings.columns)
