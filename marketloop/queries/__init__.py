"""Predefined reports and jobs that run against a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to a fresh
scratch store, so the data folder is never modified. The ``*_SQL`` constants are the equivalent
DuckDB queries, which the tests compare with the Spark results.
"""
