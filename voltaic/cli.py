"""Run one job from the command line.

    python -m voltaic.cli JOB TABLES_DIR [--out PATH] [--show N]

JOB is the name of a job in :mod:`voltaic.plans` (for example ``peak_hour``
or ``refresh_daily_rollup``).  The result is written as Parquet to ``--out``
or, without it, its first ``--show`` rows are printed.  Analyses take
``--meters``, ``--start`` and ``--end``; jobs that refresh the rollup or
register meters take ``--computed-at``, incremental ones ``--state``, and
``publish_reading_events`` takes ``--servers`` and ``--topic``.  Jobs that write table
versions or run streams need ``spark.checkpoint.dir`` set on the session
(``--conf spark.checkpoint.dir=...`` with spark-submit).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from voltaic.plans import analysis, changes, events, history, households, models, quality, rollup, selection, streams, upkeep

_MODULES = [analysis, rollup, changes, events, history, quality, selection, streams, models, upkeep, households]


def available_jobs() -> dict:
    """Public ``(spark, tables_dir) -> DataFrame`` functions of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns = returns if isinstance(returns, str) else getattr(returns, "__name__", "")
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="voltaic", description="Run one voltaic job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--meters", type=lambda text: [int(m) for m in text.split(",")], help="only these meter ids, as in 3,7")
    parser.add_argument("--start", help="first day")
    parser.add_argument("--end", help="last day, included whole")
    parser.add_argument(
        "--computed-at", type=dt.datetime.fromisoformat, help="time to stamp on new rows; by default the current UTC time"
    )
    parser.add_argument("--state", help="folder in which runs of an incremental job keep what they have finished")
    parser.add_argument("--servers", help="Kafka brokers that events are sent to, as in host:9092")
    parser.add_argument("--topic", help="topic that events are sent to")
    args = parser.parse_args(argv)
    options = ("meters", "start", "end", "computed_at", "state", "servers", "topic")
    given = {name: getattr(args, name) for name in options if getattr(args, name) is not None}
    if unknown := given.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} doesn't take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"voltaic-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
