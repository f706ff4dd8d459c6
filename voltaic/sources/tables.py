"""Stored tables: explicit-schema Parquet reads, writes and job scratch space.

Tables live as ``<root>/<name>.parquet``.  Jobs that produce a next version of
a table write it to a new location and never overwrite a path they are still
reading.  Scratch space for intermediate tables and stream checkpoints comes
from the session's ``spark.checkpoint.dir``, which on a cluster names a
shared, durable folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaic.schemas import TABLES


log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table written by a job, with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a whole table to ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(e.g. on HDFS or object storage) before running jobs that write"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/voltaic/{label}/{uuid.uuid4().hex}"


def write_report(spark: SparkSession, report: DataFrame, job: str) -> str:
    """Write a job's report beside its result, whole, and return where.

    Reports lie under ``<checkpoint root>/voltaic/<job>-report``, one folder for each run.
    """
    path = fresh_location(spark, f"{job}-report")
    report.write.parquet(path)
    log.info("report of %s: %s", job, path)
    return path


def cut_lineage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    Used where a plan would otherwise be evaluated twice with
    non-deterministic row order, or grows with each loop iteration.
    """
    path = fresh_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    db_table: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    **properties: str,
) -> DataFrame:
    """Scan one of the tables from an existing relational database, in parallel.

    Spark splits the scan into ``num_partitions`` range queries on
    ``partition_column`` (an integer key such as ``id`` or ``reading_id``),
    and the result is cast to the declared schema of ``name`` so downstream
    jobs see the same types as from Parquet.  Needs the database's JDBC driver
    on the classpath.
    """
    raw = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", db_table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .options(**properties)
        .load()
    )
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[raw[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in TABLES[name].fields]
    )
