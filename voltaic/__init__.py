"""voltaic: household electricity meter analytics on Apache Spark.

The library cleans raw minute-level power files, turns loaded history into
per-meter readings, validates and ingests reading events with Structured
Streaming, applies batches of changes to readings, history and the meter
registry, and answers fleet-wide analyses (daily averages, peak hours,
appliance energy, a refreshable daily rollup and data-quality reports).

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial/final aggregations.  Jobs that read a
folder of tables live in :mod:`voltaic.plans`.
"""

__version__ = "0.1.0"
