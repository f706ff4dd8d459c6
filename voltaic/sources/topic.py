"""Publishing keyed reading events to the readings topic or to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from voltaic.sources.tables import fresh_location

#: The window of readings without a timestamp, before all others.
FIRST_WINDOW = -(2**40)


def publish_to_kafka(events: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> int:
    """Send every (key, value) event and return how many were sent.

    Each task has its own producer, so events of one key keep their order
    only if they sit in one task in order.  The producer waits for all in-sync replicas (``acks=all``) with
    idempotence on, and a failed send fails the task and so the job.  Needs
    the Spark Kafka connector on the classpath.
    """
    seen = Observation("published")
    observed = events.observe(seen, F.count(F.lit(1)).alias("events"))
    writer = (
        observed.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return int(seen.get["events"])


def publish_to_files(events: DataFrame, path: str) -> int:
    """Land (key, value) events as Parquet under ``path`` and return how many were written."""
    seen = Observation("published")
    events.observe(seen, F.count(F.lit(1)).alias("events")).write.mode("append").parquet(path)
    return int(seen.get["events"])


def publish_readings_to_kafka(
    readings: DataFrame, bootstrap_servers: str, topic: str, window_hours: int = 24, **options: str
) -> int:
    """Publish readings as keyed events so that each meter's events reach the topic in time order.

    Order per key needs one writer per key at a time.  The readings are encoded
    once and stored by time window under the checkpoint folder.  Then the windows
    are sent one after the other, one Spark job each: within a job every meter's
    events are sorted in one task, and a window starts only after the previous
    one was acknowledged.  This bounds the rows one task handles for a busy meter
    by the window length instead of by its whole history.  Readings without a
    timestamp go first.  Returns the number of events sent.
    """
    from voltaic.operators.events import encode_columns

    spark = readings.sparkSession
    hours = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', timestamp)")
    window = F.coalesce(F.floor(hours / F.lit(window_hours)), F.lit(FIRST_WINDOW)).alias("window")
    order = ["meter_id", "timestamp"] + (["reading_id"] if "reading_id" in readings.columns else [])
    events = readings.select(window, *order, *encode_columns(readings))
    folder = fresh_location(spark, "publish")
    # Dealt by time, so that a task writes few windows, and a long one is written by several tasks.
    events.repartitionByRange("window", *order).write.partitionBy("window").parquet(folder)
    stored = spark.read.schema(events.schema).parquet(folder)
    sent = 0
    for row in stored.select("window").distinct().orderBy("window").collect():
        part = stored.where(F.col("window") == row["window"])
        ordered = part.repartition("meter_id").sortWithinPartitions(*order).select("key", "value")
        sent += publish_to_kafka(ordered, bootstrap_servers, topic, **options)
    return sent
