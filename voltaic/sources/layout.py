"""The readings table laid out for pruning: partitioned by day, sorted by meter.

Day partitions let a day filter skip whole folders; inside a day, rows are
range-partitioned and sorted by (meter_id, timestamp), so Parquet row-group
statistics let a meter filter skip most of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import READING_COLUMNS, READINGS

STORED = T.StructType(READINGS.fields + [T.StructField("day", T.DateType())])


def check_readings(readings: DataFrame) -> None:
    """Fail unless every column is filled and ``reading_id`` is unique."""
    nulls = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in READING_COLUMNS]
    row = readings.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("reading_id").alias("_ids"), *nulls
    ).first()
    bad = [c for c in READING_COLUMNS if row[c]]
    if bad:
        raise ValueError(f"null values in required columns: {', '.join(bad)}")
    if row["_rows"] != row["_ids"]:
        raise ValueError(f"reading_id is not unique: {row['_rows'] - row['_ids']} repeated")


def write_readings_by_day(readings: DataFrame, path: str) -> None:
    """Check, then write readings partitioned by day and clustered by meter."""
    check_readings(readings)
    (
        readings.select(*READING_COLUMNS)
        .withColumn("day", F.to_date("timestamp"))
        .repartitionByRange("day", "meter_id")
        .sortWithinPartitions("day", "meter_id", "timestamp")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )


def read_readings_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with ``day`` as a partition column."""
    return spark.read.schema(STORED).parquet(path)
