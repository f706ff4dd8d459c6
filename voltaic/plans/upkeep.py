"""Jobs that keep stored readings and the rollup in step with the readings topic."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.events import only_valid
from voltaic.operators import analytics, backfill, events, upkeep
from voltaic.operators.positions import POSITION, RANGES, SOURCE, joined, outside, ranges_of, with_range
from voltaic.plans.common import refresh_time
from voltaic.plans.history import append_readings
from voltaic.plans.rollup import write_rollup
from voltaic.schemas import DAILY_ROLLUP, READING_COLUMNS, READINGS, ROLLUP_COLUMNS
from voltaic.sources.tables import cut_lineage, fresh_location, read_parquet, read_table, write_report, write_table
from voltaic.sources.topic import publish_to_files
from voltaic.sources.versions import VersionedTables

log = logging.getLogger(__name__)


def remove_duplicate_readings(spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None) -> DataFrame:
    """Readings without the copies that repeated deliveries left; the rollup of their days is corrected.

    Writes the remaining readings and the next rollup to new locations and
    reports how many readings each meter lost.
    """
    readings = read_table(spark, tables_dir, "readings")
    copies = cut_lineage(spark, upkeep.later_copies(readings), "reading-copies")
    path = fresh_location(spark, "readings")
    write_table(readings.join(copies, "reading_id", "left_anti").select(*READING_COLUMNS), path)
    remaining = read_parquet(spark, path, "readings")
    write_report(spark, copies.groupBy("meter_id").agg(F.count(F.lit(1)).alias("removed")), "remove_duplicate_readings")
    daily = read_table(spark, tables_dir, "daily_rollup")
    write_rollup(spark, upkeep.refresh_days(daily, remaining, copies, refresh_time(computed_at)), "remove_duplicate_readings")
    return remaining


def catch_up(
    state: VersionedTables,
    records: DataFrame,
    readings: DataFrame,
    daily: DataFrame,
    computed_at: dt.datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Store the valid ones of ``records`` that aren't finished, and refresh the meter-days that they fall on.

    ``state`` keeps what runs add: the tables ``readings``, ``daily_rollup`` and
    ``positions``, the finished ranges of the topic.  All three change in one
    version, written last, so a run that breaks off is simply repeated.  The first
    run takes ``readings`` and ``daily`` as they are given, and the positions in
    ``stored`` as finished; ``readings`` lacks those records, so the rollup counts
    them from ``records``.  Returns the records that were added.
    """
    spark, finished = state.spark, state.batches("positions")
    done = state.read("positions", RANGES, finished)
    if stored is not None and not finished:
        done = ranges_of(stored)
    new = cut_lineage(spark, outside(records, done), "new-records")
    added = new.where("reason is null")
    if new.isEmpty() and finished:
        return added
    before = [table.select("reading_id") for table in (readings, state.read("readings", READINGS), stored) if table is not None]
    highest = max(table.agg(F.max("reading_id")).first()[0] or 0 for table in before)
    numbered = added.withColumn("reading_id", F.lit(highest) + 1 + F.monotonically_increasing_id())
    batches = state.write(numbered.select(*READING_COLUMNS), "readings")
    whole = readings.select(*READING_COLUMNS).unionByName(state.read("readings", READINGS, state.batches("readings") + batches))
    if stored is not None:
        earlier = records.where("reason is null").join(stored.select(*POSITION).distinct(), POSITION, "left_semi")
        whole = whole.unionByName(earlier.withColumn("reading_id", F.lit(None).cast("long")).select(*READING_COLUMNS))
    old = state.batches("daily_rollup")
    current = state.read("daily_rollup", DAILY_ROLLUP, old) if old else daily
    touched = added.select("meter_id", analytics.day_of().alias("day"))
    rollup = state.write(upkeep.refresh_days(current, whole, touched, computed_at).select(*ROLLUP_COLUMNS), "daily_rollup")
    ranges = joined(done.unionByName(ranges_of(new)))
    state.commit(batches + rollup + state.write(ranges, "positions"), old + finished)
    audit = analytics.audit_rollup(state.read("daily_rollup", DAILY_ROLLUP, rollup)).first()
    log.info("rollup in %s: %d rows, %d meters", state.folder, audit["aggregate_rows"], audit["meters"])
    return added


def state_tables(spark: SparkSession, state: str | None, job: str) -> VersionedTables:
    """The tables that a job's runs share; without a folder, those of a run of its own."""
    tables = VersionedTables(spark, state or fresh_location(spark, f"{job}-state"))
    log.info("%s keeps its state in %s", job, tables.folder)
    return tables


def incremental_rollup_refresh(
    spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None, state: str | None = None
) -> DataFrame:
    """The rollup after storing all landed events, with only the meter-days recomputed that they fall on.

    Runs that name the same ``state`` folder store each event once.
    """
    tables = state_tables(spark, state, "incremental_rollup_refresh")
    landed = outside(read_table(spark, tables_dir, "reading_events"), tables.read("positions", RANGES))
    readings, daily = (read_table(spark, tables_dir, name) for name in ("readings", "daily_rollup"))
    catch_up(tables, upkeep.decoded_records(landed), readings, daily, refresh_time(computed_at))
    return tables.read("daily_rollup", DAILY_ROLLUP)


def resume_reading_ingest(
    spark: SparkSession, tables_dir: str, computed_at: dt.datetime | None = None, state: str | None = None
) -> DataFrame:
    """Continue an ingest from the positions that it has stored, and list the finished ranges of the topic.

    Each range has the number of readings that this run ``added`` from it and of
    invalid records that were ``rejected``.  Runs that name the same ``state``
    folder go on where the last one stopped.
    """
    tables = state_tables(spark, state, "resume_reading_ingest")
    records = cut_lineage(spark, upkeep.decoded_records(read_table(spark, tables_dir, "reading_events")), "topic-records")
    readings, daily, stored = (read_table(spark, tables_dir, name) for name in ("readings", "daily_rollup", "stored_positions"))
    added = catch_up(tables, records, readings, daily, refresh_time(computed_at), stored)
    ranges = tables.read("positions", RANGES)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = added.select(*POSITION, one.alias("added"), none.alias("rejected"))
    counted = counted.unionByName(records.where("reason is not null").select(*POSITION, none.alias("added"), one.alias("rejected")))
    sums = [F.sum(name).alias(name) for name in ("added", "rejected")]
    counted = counted.groupBy(*POSITION).agg(*sums).join(with_range(counted, ranges), POSITION)
    counted = counted.groupBy(*SOURCE, F.col("found.first_offset").alias("first_offset")).agg(*sums)
    return ranges.join(counted, [*SOURCE, "first_offset"], "left").select(
        *SOURCE, "first_offset", "last_offset", *(F.coalesce(name, none).alias(name) for name in ("added", "rejected"))
    )


def compact_reading_batches(tables: VersionedTables) -> DataFrame:
    """Merge the stored batches of readings into one version a day and remove them.

    Returns (``day``, ``batches``, ``readings``): how many batches had readings of
    that day, and how many readings the day has, read back after the merge.
    """
    waiting = [batch for batch in tables.batches("readings") if "day" not in batch]
    day = analytics.day_of().alias("day")
    file = F.col("_metadata.file_path")
    # Batches that are single files share a folder; any other batch is a folder.
    shared = {batch["path"].split("/")[-2] for batch in waiting if batch["path"].endswith(".parquet")}
    batch = F.when(F.substring_index(F.substring_index(file, "/", -2), "/", 1).isin(*shared), file).otherwise(F.regexp_extract(file, "(.*)/", 1))
    found = tables.read("readings", READINGS, waiting).select(day, (batch if waiting else F.lit("")).alias("batch"))
    found = cut_lineage(tables.spark, found.groupBy("day").agg(F.count_distinct("batch").alias("batches")), "batch-counts")
    tables.merge_days("readings", READINGS, analytics.day_of(), ["meter_id", "timestamp"])
    tables.remove_replaced(grace=0)
    stored = tables.read("readings", READINGS).groupBy(day).agg(F.count(F.lit(1)).alias("readings"))
    return stored.join(found, "day", "left").select("day", F.coalesce("batches", F.lit(0).cast("long")).alias("batches"), "readings")


def repair_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic position that was lost, stored repeatedly or wrongly stored.

    Writes the readings to add and the reading ids to delete beside the result.
    """
    landed = read_table(spark, tables_dir, "reading_events")
    stored = read_table(spark, tables_dir, "stored_positions")
    faults = cut_lineage(spark, upkeep.storage_faults(landed, stored), "storage-faults")
    write_report(spark, upkeep.readings_to_add(landed, faults), "readings-to-add")
    write_report(spark, upkeep.ids_to_delete(stored, faults), "readings-to-delete")
    return faults.drop("first_id")


def replay_and_analyse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay history through the topic onto meters, then answer every request for its meter and days.

    The replayed events are landed keyed by meter and read back from there, so
    what isn't valid on the topic isn't stored.  Writes each request's daily
    averages and the rejected requests beside the result.
    """
    replay = backfill.backfill_readings(
        read_table(spark, tables_dir, "consumption"), read_table(spark, tables_dir, "backfill_requests")
    )
    requests = cut_lineage(spark, replay.report, "replay-requests")
    topic = fresh_location(spark, "replayed-topic")
    sent = publish_to_files(events.encode_readings(replay.table), topic)
    log.info("%d events replayed", sent)
    landed = spark.read.schema("key string, value string").parquet(topic)
    stored = append_readings(
        spark, read_table(spark, tables_dir, "readings"), only_valid(events.with_decoded(landed), []), "replayed-readings"
    )
    accepted = requests.where("reason is null")
    answers, days = analytics.analyse_ranges(stored, accepted)
    write_report(spark, days, "replay_and_analyse-days")
    write_report(spark, requests.where("reason is not null"), "replay_and_analyse-rejected")
    return requests.join(answers, "seq", "left").select(
        "seq",
        "meter_id",
        F.when(F.col("reason").isNull(), "simulation_published").otherwise("rejected").alias("status"),
        F.col("rows").alias("records_published"),
        F.when(F.col("reason").isNull(), F.coalesce("days", F.lit(0).cast("long"))).alias("days"),
        "peak_hour",
        "peak_avg",
        "kitchen",
        "laundry",
        "water_heater_ac",
    )
