"""Raw minute history: comma-separated files with a header, every value text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schemas import HISTORY_HEADER


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(``file_name``, ``columns``) of every file under ``path``: the names in its first line."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
    )
    first = lines.where("start = 0").groupBy("file_name").agg(F.min_by("value", "line").alias("header"))
    names = F.transform(F.split("header", ","), lambda name: F.regexp_replace(name, '^\ufeff?"?|"$', ""))
    return first.select("file_name", names.alias("columns"))


def read_history_csv(spark: SparkSession, path: str, headers: DataFrame | None = None) -> DataFrame:
    """Scan uploaded minute files as text, each by its own header.

    ``path`` is a file or a folder whose files may order their columns
    differently.  Returns the nine history columns, null where a file lacks one
    or has an empty field, with ``file_name`` and a ``line_no`` that is unique
    and rises within a file.  ``headers`` are those of ``file_headers``, if they
    are known already.
    """
    headers = file_headers(spark, path) if headers is None else headers
    width = headers.agg(F.max(F.size("columns"))).first()[0] or 1
    cells = [f"c{k}" for k in range(width)]
    raw = (
        spark.read.schema(", ".join(f"{cell} string" for cell in cells))
        .option("header", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.array(*cells).alias("cells"),
    )

    def named(name: str):
        place = F.array_position("columns", name)
        return F.when(place > 0, F.get("cells", (place - 1).cast("int"))).alias(name)

    return rows.join(headers, "file_name").select("file_name", "line_no", *map(named, HISTORY_HEADER))


def conform_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the nine header columns in order, by name.

    A column called ``index`` in any case is dropped; a missing required column
    fails with its name before anything is written.
    """
    keep = keep or []
    cols = [c for c in df.columns if c.lower() != "index"]
    missing = [c for c in HISTORY_HEADER if c not in cols]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*keep, *HISTORY_HEADER)


def scan_history_text(history: DataFrame) -> DataFrame:
    """The landed history as text, with exactly-'?' values marked null."""
    conformed = conform_columns(history, keep=["file_name", "line_no"])
    return conformed.select(
        "file_name",
        "line_no",
        *[F.when(F.col(c) != "?", F.col(c)).alias(c) for c in HISTORY_HEADER],
    )
