"""Jobs over landed topic records: decode, reject, bulk checks, publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import events
from voltaic.sources.tables import fresh_location, read_table
from voltaic.sources.topic import publish_readings_to_kafka, publish_to_files

log = logging.getLogger(__name__)


def decode_reading_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.decode_reading_events(read_table(spark, tables_dir, "reading_events"))


def reject_reading_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.reject_reading_events(read_table(spark, tables_dir, "reading_events"))


def bulk_reading_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.bulk_submissions(read_table(spark, tables_dir, "reading_events"))


def publish_reading_events(
    spark: SparkSession, tables_dir: str, servers: str | None = None, topic: str = "meter-readings"
) -> DataFrame:
    """Publish the readings as keyed events in per-meter time order, and return them.

    They are sent to ``topic`` of the Kafka brokers ``servers``, or without
    those landed as files in a new folder.
    """
    readings = read_table(spark, tables_dir, "readings")
    encoded = events.encode_readings(readings)
    if servers:
        sent = publish_readings_to_kafka(readings, servers, topic)
    else:
        sent = publish_to_files(encoded, fresh_location(spark, "published_events"))
    log.info("%d events published", sent)
    return encoded
