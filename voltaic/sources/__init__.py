"""Readers and writers at the edges of the jobs: Parquet tables, raw minute
files, landed topic records and the readings topic itself."""
