"""Row identifiers assigned without funnelling rows through one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ids_in_line_order(
    df: DataFrame, file_col: str, line_col: str, first_id: int = 1, positions: DataFrame | None = None
) -> DataFrame:
    """Add ``id``: unique and increasing in (file, line) order.

    Copies of the same line get consecutive ids.  The id is
    ``(base(file) + line) * C + copy`` where ``C`` is the largest number of
    copies of any line and ``base`` a running total of line spans over the
    (small) per-file table.  ``C`` and the spans come from a scan of just the
    two position columns (``positions``, default ``df``); when no line is
    repeated the per-line numbering, and its shuffle, is skipped.  Only
    per-file and per-line groups are ever formed, so a file holding a third
    of all rows is still spread over many tasks.
    """
    pos = (positions if positions is not None else df).select(file_col, line_col)
    width = pos.groupBy(file_col, line_col).count().agg(F.max("count").alias("c")).first()["c"] or 1
    files = pos.groupBy(file_col).agg(F.min(line_col).alias("_from"), (F.max(line_col) - F.min(line_col) + 1).alias("_span"))
    order_w = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(file_col, (F.coalesce(F.sum("_span").over(order_w), F.lit(0)) - F.col("_from")).alias("_base"))
    if width > 1:
        line_w = Window.partitionBy(file_col, line_col).orderBy(line_col)
        df = df.withColumn("_copy", F.row_number().over(line_w) - 1)
    else:
        df = df.withColumn("_copy", F.lit(0))
    return (
        df.join(files, file_col)
        .withColumn("id", (F.col("_base") + F.col(line_col)) * F.lit(width) + F.col("_copy") + F.lit(first_id))
        .drop("_copy", "_base")
    )
