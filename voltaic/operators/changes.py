"""Batches of changes applied to the stored tables as set operations.

Parquet tables cannot be updated in place, so every operator here returns the
next version of the table together with a report (an outcome per request, or
the keys that were not found); the caller writes the next version to a new
location.  Requests carry a ``seq`` that fixes their order.  Where only inserts
are applied, new ids are ``max(existing id) + seq``: unique, above every existing
id and increasing with ``seq``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.dates import parse_any_date, wall_clock
from voltaic.functions.text import strip_ws
from voltaic.schemas import CONSUMPTION_COLUMNS, CONSUMPTION_FIELDS, MEASURES, METER_COLUMNS

MAX_NAME = 100
#: Requests whose order is counted in one piece.
BLOCK = 1 << 20


@dataclass
class Change:
    """The next version of a table and a report on the requests."""

    table: DataFrame
    report: DataFrame


def _next_id_base(table: DataFrame, key: str) -> Column:
    """Scalar subquery: the largest id in the table, 0 when it is empty."""
    return F.coalesce(table.select(F.max(key)).scalar(), F.lit(0)).cast("long")


def ranks(rows: DataFrame, order: str, block: int = BLOCK) -> DataFrame:
    """``rows`` with their ``rank`` from 1 on in the order of a unique whole number."""
    blocks = rows.withColumn("_block", F.floor(F.col(order) / block))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocks.groupBy("_block").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.select("_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_block").orderBy(order))
    return blocks.withColumn("_place", place).join(counts, "_block").select(*rows.columns, (F.col("_before") + F.col("_place")).alias("rank"))


def delete_by_key(table: DataFrame, key: str, keys: DataFrame) -> Change:
    """Delete rows by key; a key given twice deletes once; unknown keys are reported."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    remaining = table.join(wanted, key, "left_anti").select(*table.columns)
    unknown = wanted.join(table.select(key), key, "left_anti")
    return Change(remaining, unknown)


def purge_meter_readings(readings: DataFrame, meter_ids: DataFrame) -> Change:
    """Delete every reading of the named meters; report how many each lost (0 is fine)."""
    wanted = meter_ids.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
    counts = readings.join(wanted, "meter_id", "left_semi").groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("deleted")
    )
    report = wanted.join(counts, "meter_id", "left").select(
        "meter_id", F.coalesce(F.col("deleted"), F.lit(0)).cast("long").alias("deleted")
    )
    return Change(readings.join(wanted, "meter_id", "left_anti").select(*readings.columns), report)


def truncate_readings(readings: DataFrame) -> Change:
    """Delete every reading; the report is the number removed."""
    report = readings.agg(F.count(F.lit(1)).alias("deleted"))
    return Change(readings.where(F.lit(False)), report)


def retire_meters(meters: DataFrame, readings: DataFrame, retires: DataFrame) -> tuple[Change, DataFrame]:
    """Retire meters: their readings go first, then the registry rows.

    Returns the next meters table with an outcome per request, and the next
    readings table.  Each request is ``retired`` when the meter is registered,
    else ``not_found``; the readings count is credited to the lowest ``seq``
    naming the meter.  The rollup is not touched.
    """
    req = retires.select("seq", "meter_id")
    known = meters.select("meter_id").distinct().withColumn("_known", F.lit(True))
    retired = req.join(known, "meter_id", "left_semi").select("meter_id").distinct()
    counts = readings.join(retired, "meter_id", "left_semi").groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    first = req.groupBy("meter_id").agg(F.min("seq").alias("_first"))
    report = (
        req.join(known, "meter_id", "left")
        .join(first, "meter_id", "left")
        .join(counts, "meter_id", "left")
        .select(
            "seq",
            "meter_id",
            F.when(F.col("_known"), F.lit("retired")).otherwise(F.lit("not_found")).alias("status"),
            F.when(F.col("_known") & (F.col("seq") == F.col("_first")), F.coalesce(F.col("_n"), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("readings_deleted"),
        )
    )
    next_readings = readings.join(retired, "meter_id", "left_anti").select(*readings.columns)
    next_meters = meters.join(retired, "meter_id", "left_anti").select(*meters.columns)
    return Change(next_meters, report), next_readings


def _name_status(name: Column) -> Column:
    return F.when(name.isNull() | (F.length(name) == 0), F.lit("name_required")).when(
        F.length(name) > MAX_NAME, F.lit("too_long")
    )


def register_meters(meters: DataFrame, creates: DataFrame, now: dt.datetime) -> Change:
    """Register meters from create requests, checked against the table before the batch.

    Names are trimmed; blank, over-long and taken names are refused; among
    creates of one name in the batch the lowest ``seq`` wins.
    """
    req = creates.select("seq", strip_ws(F.col("name")).alias("name"))
    held = meters.select(F.col("name").alias("_held_name")).distinct().withColumn("_held", F.lit(True))
    w = Window.partitionBy("name").orderBy("seq")
    ranked = req.withColumn("_pos", F.row_number().over(w))
    j = ranked.join(held, ranked["name"] == held["_held_name"], "left")
    status = F.coalesce(
        _name_status(F.col("name")),
        F.when(F.col("_held") | (F.col("_pos") > 1), F.lit("name_taken")),
        F.lit("created"),
    )
    base = _next_id_base(meters, "meter_id")
    created = F.col("status") == "created"
    report = j.select("seq", status.alias("status"), "name").select(
        "seq",
        "status",
        "name",
        F.when(created, base + F.col("seq")).alias("meter_id"),
        F.when(created, wall_clock(now)).alias("created_at"),
    )
    new_rows = report.where(F.col("status") == "created").select(*METER_COLUMNS)
    return Change(meters.select(*METER_COLUMNS).unionByName(new_rows), report)


def rename_meters(meters: DataFrame, renames: DataFrame) -> Change:
    """Rename meters, each request checked against the table before the batch.

    In order: ``not_found`` for an unregistered meter, ``name_required``,
    ``too_long``, ``name_taken`` when another meter holds the name or a
    lower-seq accepted rename of another meter claims it, else ``renamed``
    (keeping one's own name succeeds).  A meter renamed several times takes
    the name of its highest accepted ``seq``.
    """
    req = renames.select("seq", "meter_id", strip_ws(F.col("name")).alias("name"))
    known = meters.select("meter_id").withColumn("_known", F.lit(True))
    holders = meters.select(F.col("name").alias("_hname"), F.col("meter_id").alias("_holder"))
    j = req.join(known, "meter_id", "left").join(holders, F.col("name") == F.col("_hname"), "left")
    pre = F.coalesce(
        F.when(F.col("_known").isNull(), F.lit("not_found")),
        _name_status(F.col("name")),
        F.when(F.col("_holder").isNotNull() & (F.col("_holder") != F.col("meter_id")), F.lit("name_taken")),
    )
    j = j.withColumn("_pre", pre)
    w = Window.partitionBy("name").orderBy("seq")
    claimant = F.first(F.when(F.col("_pre").isNull(), F.col("meter_id")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    status = F.coalesce(
        F.col("_pre"),
        F.when(claimant != F.col("meter_id"), F.lit("name_taken")),
        F.lit("renamed"),
    )
    report = j.select("seq", "meter_id", status.alias("status"), "name")
    final = (
        report.where(F.col("status") == "renamed")
        .groupBy("meter_id")
        .agg(F.max_by("name", "seq").alias("_new_name"))
    )
    next_meters = meters.join(final, "meter_id", "left").select(
        "meter_id", F.coalesce(F.col("_new_name"), F.col("name")).alias("name"), "created_at"
    )
    return Change(next_meters, report)


def apply_reading_removals(readings: DataFrame, removals: DataFrame) -> Change:
    """Delete readings by id or by meter in ``seq`` order, counting per request.

    A reading is credited to the lowest ``seq`` that removes it, whether that
    request names its id or its meter, which is exactly what applying the
    requests one at a time does.  A request naming both or neither is
    ``rejected``.
    """
    rq = removals.select("seq", "reading_id", "meter_id")
    by_id = (
        rq.where(F.col("reading_id").isNotNull() & F.col("meter_id").isNull())
        .groupBy("reading_id")
        .agg(F.min("seq").alias("_id_seq"))
    )
    by_meter = (
        rq.where(F.col("meter_id").isNotNull() & F.col("reading_id").isNull())
        .groupBy("meter_id")
        .agg(F.min("seq").alias("_meter_seq"))
    )
    credited = (
        readings.select("reading_id", "meter_id")
        .join(by_id, "reading_id", "left")
        .join(by_meter, "meter_id", "left")
        .select(F.least("_id_seq", "_meter_seq").alias("_by"))
        .where(F.col("_by").isNotNull())
        .groupBy("_by")
        .agg(F.count(F.lit(1)).alias("_removed"))
    )
    removed = F.coalesce(F.col("_removed"), F.lit(0)).cast("long")
    has_id, has_meter = F.col("reading_id").isNotNull(), F.col("meter_id").isNotNull()
    outcome = (
        F.when(has_id == has_meter, F.lit("rejected"))
        .when(removed > 0, F.lit("deleted"))
        .when(has_id, F.lit("not_found"))
        .otherwise(F.lit("deleted"))
    )
    report = rq.join(credited, rq["seq"] == credited["_by"], "left").select(
        "seq", F.when(has_id == has_meter, F.lit(0)).otherwise(removed).cast("long").alias("removed"),
        outcome.alias("outcome"),
    )
    remaining = (
        readings.join(by_id, "reading_id", "left_anti")
        .join(by_meter, "meter_id", "left_anti")
        .select(*readings.columns)
    )
    return Change(remaining, report)


# ---------------------------------------------------------------- consumption


def _insert_rows(inserts: DataFrame, base: Column) -> DataFrame:
    d = parse_any_date(F.col("date"))
    ok = d.isNotNull() & F.col("time").isNotNull()
    reason = F.when(d.isNull(), F.lit("bad_date")).when(F.col("time").isNull(), F.lit("missing_time"))
    return inserts.select(
        "seq",
        F.when(ok, F.lit("created")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(ok, base + F.col("seq")).alias("new_id"),
        F.when(ok, d).alias("date"),
        F.when(ok, F.col("time")).alias("time"),
        *[F.when(ok, F.col(m)).alias(m) for m in MEASURES],
    )


def append_consumption(consumption: DataFrame, inserts: DataFrame) -> Change:
    """Insert history rows: a readable date and a time are required, measures may be null.

    There is no duplicate check.  The report has one row per request.
    """
    report = _insert_rows(inserts, _next_id_base(consumption, "id"))
    created = report.where(F.col("status") == "created").select(
        F.col("new_id").alias("id"), *CONSUMPTION_FIELDS
    )
    return Change(consumption.select(*CONSUMPTION_COLUMNS).unionByName(created), report.drop("reason"))


def _update_checks(updates: DataFrame) -> DataFrame:
    """Validity of update requests on their own (fields, nulls, dates)."""
    fields = F.col("set_fields")
    allowed = F.array(*[F.lit(f) for f in CONSUMPTION_FIELDS])
    fields_ok = fields.isNotNull() & (F.size(fields) > 0) & F.forall(
        fields, lambda x: F.coalesce(F.array_contains(allowed, x), F.lit(False))
    )

    def sets(f: str) -> Column:
        return F.coalesce(F.array_contains(fields, f), F.lit(False))

    d = parse_any_date(F.col("date"))
    reason = (
        F.when(~F.coalesce(fields_ok, F.lit(False)), F.lit("bad_fields"))
        .when(sets("date") & F.col("date").isNull(), F.lit("null_date"))
        .when(sets("date") & d.isNull(), F.lit("bad_date"))
        .when(sets("time") & F.col("time").isNull(), F.lit("null_time"))
    )
    return updates.select(
        "seq", "id", "set_fields", reason.alias("reason"), d.alias("date"), "time", *MEASURES
    )


def _patch(consumption: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply accepted updates field by field: the highest ``seq`` naming a field wins."""
    aggs = []
    for f in CONSUMPTION_FIELDS:
        named = F.when(F.array_contains("set_fields", f), F.col("seq"))
        aggs += [F.max(named).alias(f"_{f}_seq"), F.max_by(F.col(f), named).alias(f"_{f}_new")]
    patches = accepted.groupBy("id").agg(*aggs)
    j = consumption.join(patches, "id", "left")
    return j.select(
        "id",
        *[
            F.when(F.col(f"_{f}_seq").isNotNull(), F.col(f"_{f}_new")).otherwise(consumption[f]).alias(f)
            for f in CONSUMPTION_FIELDS
        ],
    )


def patch_consumption(consumption: DataFrame, updates: DataFrame) -> Change:
    """Field-level updates: only named fields change, a named null clears a measure.

    Outcome per request: ``updated``, ``not_found`` (unknown id) or
    ``rejected`` (empty or unknown field list, null date or time, unreadable
    date).
    """
    checked = _update_checks(updates)
    ids = consumption.select("id").withColumn("_exists", F.lit(True))
    j = checked.join(ids, "id", "left")
    status = (
        F.when(F.col("_exists").isNull(), F.lit("not_found"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("updated"))
    )
    j = j.withColumn("status", status).withColumn("reason", F.when(F.col("status") == "rejected", F.col("reason")))
    accepted = j.where(F.col("status") == "updated")
    report = j.select("seq", "id", "status", "reason")
    return Change(_patch(consumption.select(*CONSUMPTION_COLUMNS), accepted), report)


def apply_consumption_changes(consumption: DataFrame, changes: DataFrame) -> Change:
    """Inserts, field updates and deletes applied one at a time in ``seq`` order.

    Added rows are numbered on from the highest id before the batch, in the order
    of their requests.  Whether an insert is accepted depends on nothing else, so
    they are added first, with the ``seq`` from which on others can name them.
    Per row, the first delete wins and every later update or delete of it is
    ``not_found``; updates before the delete apply field by field.  The report
    gives ``applied``, ``not_found`` or ``rejected`` with a reason for every
    request.
    """
    ins = _insert_rows(changes.where(F.col("op") == "insert"), F.lit(0))
    places = ranks(ins.where(F.col("status") == "created").select("seq"), "seq")
    ins = ins.drop("new_id").join(places, "seq", "left").withColumn("new_id", _next_id_base(consumption, "id") + F.col("rank"))
    created = ins.where(F.col("status") == "created").select(F.col("new_id").alias("id"), *CONSUMPTION_FIELDS, "seq")
    rows = consumption.select(*CONSUMPTION_COLUMNS, F.lit(None).cast("long").alias("_since")).union(created)
    ids = rows.select("id", "_since", F.lit(True).alias("_exists"))
    deletes = changes.where(F.col("op") == "delete").select("seq", "id")
    named = deletes.join(ids, "id").where("_since is null or _since < seq")
    first_delete = named.groupBy("id").agg(F.min("seq").alias("_deleted_at"))

    upd = _update_checks(changes.where(F.col("op") == "update"))
    upd = upd.join(ids, "id", "left").join(first_delete, "id", "left")
    upd_status = (
        F.when(
            F.col("_exists").isNull()
            | F.coalesce(F.col("_since") > F.col("seq"), F.lit(False))
            | (F.col("_deleted_at").isNotNull() & (F.col("_deleted_at") < F.col("seq"))),
            F.lit("not_found"),
        )
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("applied"))
    )
    upd = upd.withColumn("status", upd_status).withColumn(
        "reason", F.when(F.col("status") == "rejected", F.col("reason"))
    )

    dels = deletes.join(first_delete, "id", "left").select(
        "seq",
        "id",
        F.when(F.col("_deleted_at") == F.col("seq"), F.lit("applied")).otherwise(F.lit("not_found")).alias("status"),
        F.lit(None).cast("string").alias("reason"),
    )
    other = changes.where(~F.col("op").isin("insert", "update", "delete") | F.col("op").isNull()).select(
        "seq", "id", F.lit("rejected").alias("status"), F.lit("unknown_op").alias("reason")
    )
    report = (
        upd.select("seq", "id", "status", "reason")
        .unionByName(dels)
        .unionByName(
            ins.select(
                "seq",
                F.col("new_id").alias("id"),
                F.when(F.col("status") == "created", F.lit("applied")).otherwise(F.col("status")).alias("status"),
                "reason",
            )
        )
        .unionByName(other)
    )
    survivors = rows.drop("_since").join(first_delete, "id", "left_anti")
    return Change(_patch(survivors, upd.where(F.col("status") == "applied")), report)
