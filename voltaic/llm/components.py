"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.tables import cut_lineage


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with its component's smallest node.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node hands its smaller
    neighbours to the smallest.  Each keeps the components as they are and
    shortens the paths, so a chain of n nodes takes about log n rounds.  Every
    round is written to the shared folder; only a count and a checksum reach the
    driver.  Self-loops and repeated edges are allowed; null ends are ignored.
    Returns (``node``, ``component``); an empty table gives an empty table.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = cut_lineage(spark, edges.distinct(), "components")
    before, now = None, _checksum(edges)
    while now != before:
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        # A node's larger neighbours go to its smallest neighbour, or stay with the node if it is the smallest.
        up = edges.join(least.withColumnRenamed("hi", "lo"), "lo", "left")
        edges = up.select("hi", F.coalesce("m", "lo").alias("lo")).distinct()
        # A node's smaller neighbours go to the smallest of them.
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        down = edges.join(least, "hi")
        edges = down.select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"))
        edges = cut_lineage(spark, edges.distinct(), "components")
        before, now = now, _checksum(edges)
    leaves = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.union(roots)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
