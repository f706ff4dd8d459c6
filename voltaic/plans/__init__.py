"""Jobs over a folder of stored tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns the job's result DataFrame.
Jobs that produce next versions of tables write them under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.  Some modules
also carry DuckDB SQL that states the same result over the same tables; the
tests compare the two.
"""
