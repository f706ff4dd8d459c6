"""Uniform shuffle of a table into shards whose sizes are exact.

The rows lie in source parts.  How many rows of each part go to each shard is a
random matrix with fixed row and column sums.  It is drawn first: beginning
with the whole table, the parts are halved again and again, and for each half
the number of rows bound for each shard is drawn from the hypergeometric
distribution.  Then each part permutes its rows and deals them out by its row
of the matrix, and each shard permutes what it gets.

Places are drawn for narrow rows.  ``write_shards`` draws them for digests of
whole rows, such as texts, and then moves the rows themselves into files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from voltaic.sources.tables import cut_lineage

PART_ROWS = 100_000


def uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends only on the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2**53))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` rows are marked if ``marked`` of all ``total`` are: the quantile at ``chance``.

    Sums the probabilities, relative to that of the mode, over all values within
    nine standard deviations; what lies beyond has a chance under 1e-15.
    """
    low, high = F.greatest(F.lit(0).cast("long"), drawn + marked - total), F.least(drawn, marked)
    mode = F.least(high, F.greatest(low, F.floor((drawn + 1.0) * (marked + 1.0) / (total + 2.0))))
    share = marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1)))
    reach = F.ceil(9 * spread) + 20
    given = F.struct(
        total.alias("total"), marked.alias("marked"), drawn.alias("drawn"), chance.alias("chance"), mode.alias("mode"),
        F.greatest(low, mode - reach).alias("first"), F.least(high, mode + reach).alias("last"),
    )

    def quantile(g: Column) -> Column:
        def ratio(k: Column) -> Column:
            """The probability of k + 1 over that of k."""
            return (g["marked"] - k) / (k + 1.0) * ((g["drawn"] - k) / (g["total"] - g["marked"] - g["drawn"] + k + 1.0))

        def walk(begin: Column, count: Column, factor) -> Column:
            """The last probability and the sum of all, going ``count`` steps from the mode."""
            return F.aggregate(
                F.slice(F.sequence(begin, begin + F.sign(count).cast("long") * F.abs(count)), 1, F.abs(count).cast("int")),
                F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")),
                lambda s, k: F.struct((s["p"] * factor(k)).alias("p"), (s["sum"] + s["p"] * factor(k)).alias("sum")),
            )

        down = walk(g["mode"] - 1, g["first"] - g["mode"], lambda k: 1 / ratio(k))
        up = walk(g["mode"], g["last"] - g["mode"], ratio)
        tails = F.struct(down["p"].alias("p"), ((down["sum"] + 1 + up["sum"]) * g["chance"]).alias("goal"))

        def pick(t: Column) -> Column:
            return F.aggregate(
                F.slice(F.sequence(g["first"], g["last"]), 1, (g["last"] - g["first"]).cast("int")),
                F.struct(t["p"].alias("p"), t["p"].alias("sum"), g["first"].alias("k")),
                lambda s, k: F.when(s["sum"] >= t["goal"], s).otherwise(
                    F.struct((s["p"] * ratio(k)).alias("p"), (s["sum"] + s["p"] * ratio(k)).alias("sum"), (k + 1).alias("k"))
                ),
            )["k"]

        return F.transform(F.array(tails), pick)[0]

    return F.transform(F.array(given), quantile)[0]


def draw_left(counts: Column, size: Column, keys: list[Column]) -> Column:
    """Of rows bound for the shards by ``counts``, how many of the ``size`` rows of one half go to each."""
    start = F.struct(
        F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b).alias("total"),
        size.alias("drawn"),
        F.array().cast("array<long>").alias("out"),
    )

    def one_shard(state: Column, marked: Column) -> Column:
        chance = uniform(*keys, F.size(state["out"]))
        drawn = F.array(hypergeometric(state["total"], marked, state["drawn"], chance))
        return F.transform(
            drawn,
            lambda x: F.struct(
                (state["total"] - marked).alias("total"),
                (state["drawn"] - x).alias("drawn"),
                F.concat(state["out"], F.array(x)).alias("out"),
            ),
        )[0]

    return F.aggregate(counts, start, one_shard)["out"]


def communication_matrix(spark: SparkSession, parts: DataFrame, levels: int, shards: int, seed: int) -> DataFrame:
    """Draw how many rows of each part go to each shard.

    ``parts`` has (``part``, ``n``) for some of the parts 0 to 2^levels - 1.
    Returns (``part``, ``counts``); the counts of a part sum to its ``n``, and
    those of a shard to its share of all rows, equal but for one row at most.
    """
    total = parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    share = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((F.col("total") + shards - 1 - s) / shards)
    )
    nodes = total.select(F.lit(0).cast("long").alias("part"), share.alias("counts"))
    for level in range(levels):
        half = F.shiftright("part", levels - level - 1)
        left = parts.where(half % 2 == 0).groupBy(F.shiftright("part", levels - level).alias("part")).agg(F.sum("n").alias("n"))
        keys = [F.lit(seed), F.lit(level), F.col("part")]
        drawn = nodes.join(left, "part", "left").withColumn(
            "left", draw_left(F.col("counts"), F.coalesce("n", F.lit(0).cast("long")), keys)
        )
        halves = F.array(
            F.struct((2 * F.col("part")).alias("part"), F.col("left").alias("counts")),
            F.struct(
                (2 * F.col("part") + 1).alias("part"), F.zip_with("counts", "left", lambda a, b: a - b).alias("counts")
            ),
        )
        nodes = cut_lineage(spark, drawn.select(F.inline(halves)), "shard-matrix")
    return nodes


def number_copies(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Store ``rows`` with ``copy``, which numbers equal rows from 0 on.

    Each part of the stored rows numbers its own; the counts of the parts before
    are added.  So a row that is repeated very often isn't gathered in one task,
    and the numbers of equal rows are the same however the table is split.
    """
    same = F.xxhash64(*(F.col(name) for name in rows.columns))
    stored = cut_lineage(spark, rows.withColumn("same", same).withColumn("part", F.spark_partition_id()), "shard-rows")
    group = Window.partitionBy("same", "part").orderBy(F.hash(*(F.col(name) for name in rows.columns)))
    before = Window.partitionBy("same").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("same", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("same", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = stored.withColumn("place", F.row_number().over(group) - 1).join(counts, ["same", "part"])
    return numbered.select(*rows.columns, (F.col("before") + F.col("place")).alias("copy"))


def shuffle_into_shards(
    spark: SparkSession, rows: DataFrame, shards: int, seed: int = 0, part_rows: int = PART_ROWS
) -> DataFrame:
    """Deal the rows out to ``shards`` shards at random, with sizes at most one apart.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, without
    gaps from 0; columns of these names are replaced, and all others may have any
    name.  Every order of the rows is equally likely over the seeds, and a seed
    always gives the same order.  The draw depends on the content of a row and,
    for equal rows, on their number among them, so a task can run again.  Rows
    should be narrow, for example keys and sizes, as they are sorted several
    times.  Columns of maps can't be hashed and are refused by Spark.
    """
    rows = rows.drop("shard", "slot")
    given = rows.columns
    # Names of their own keep the columns apart from those that are added on the way.
    rows = number_copies(spark, rows.toDF(*(f"given_{k}" for k in range(len(given)))))
    names = [F.col(name) for name in rows.columns]
    levels = max(0, (rows.count() // part_rows).bit_length())
    draws = F.struct(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("part"), *names), F.lit(2**levels)).alias("part"),
        F.xxhash64(F.lit(seed), F.lit("leave"), *names).alias("leave"),
        F.xxhash64(F.lit(seed), F.lit("arrive"), *names).alias("arrive"),
    )
    keyed = cut_lineage(spark, rows.withColumn("draws", draws), "shard-draws")
    parts = cut_lineage(spark, keyed.groupBy("draws.part").agg(F.count(F.lit(1)).alias("n")), "shard-parts")
    matrix = communication_matrix(spark, parts, levels, shards, seed)
    ends = matrix.select(
        F.col("part"),
        F.transform("counts", lambda _, k: F.aggregate(F.slice("counts", 1, k + 1), F.lit(0).cast("long"), lambda a, b: a + b)).alias("ends"),
    )
    leave = Window.partitionBy("draws.part").orderBy("draws.leave", "draws.arrive")
    dealt = (
        keyed.withColumn("rank", F.row_number().over(leave))
        .join(ends, F.col("draws.part") == F.col("part"))
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
        .withColumn("bin", F.shiftrightunsigned("draws.arrive", 63 - levels))
        .drop("rank", "part", "ends")
    )
    dealt = cut_lineage(spark, dealt, "shards")
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = dealt.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n"))
    bins = bins.select("shard", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    arrive = Window.partitionBy("shard", "bin").orderBy("draws.arrive", "draws.leave")
    placed = dealt.withColumn("place", F.row_number().over(arrive) - 1).join(bins, ["shard", "bin"])
    return placed.select(*names[:-1], "shard", (F.col("before") + F.col("place")).alias("slot")).toDF(*given, "shard", "slot")


def write_shards(spark: SparkSession, rows: DataFrame, shards: int, folder: str, seed: int = 0) -> DataFrame:
    """Move whole rows into ``shards`` shards at random, with sizes at most one apart, and read them back.

    Every shard is a folder ``shard=<number>`` in ``folder``, which must be new.
    Its Parquet files, in the order of their names, hold its rows by ``slot``,
    the place in the shard from 0.  Columns ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    given = rows.schema
    rows = rows.toDF(*(f"given_{k}" for k in range(len(given))))
    # Hashes pass over nulls, so where they are counts too.
    content = [part for name in rows.columns for part in (F.isnull(name), F.col(name))]
    keyed = rows.withColumns({f"key_{k}": F.xxhash64(F.lit(k), *content) for k in range(2)})
    keys = ["key_0", "key_1"]
    places = shuffle_into_shards(spark, keyed.select(*keys), shards, seed)
    # Equal rows can't be told apart: one of them fills all places drawn for them.
    # They are dealt by their keys first, so that they are sorted once and not before and after.
    moved = keyed.repartition(*keys).dropDuplicates(keys).join(places, keys).select(*rows.columns, "slot", "shard")
    ordered = moved.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.toDF(*given.names, "slot", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    stored = StructType([*given.fields, StructField("slot", LongType()), StructField("shard", IntegerType())])
    return spark.read.schema(stored).parquet(folder)
