"""Predefined queries: functions that take `(spark, data_dir)` and read a directory of `<table>.parquet` tables.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the written
data. Each module has a `*_sql` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
