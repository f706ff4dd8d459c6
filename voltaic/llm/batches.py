"""Running a Python function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}


def map_batches(
    df: DataFrame, columns: dict[str, str], run: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]
) -> DataFrame:
    """Run a generator over the Arrow batches of each partition of ``df``.

    ``columns`` maps the output columns to their SQL types; ``run`` yields dicts
    of their values.  What it sets up before its loop lives as long as the task.
    """
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def to_batches(batches):
        for values in run(batches):
            yield pa.RecordBatch.from_pydict(values, schema=schema)

    return df.mapInArrow(to_batches, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
