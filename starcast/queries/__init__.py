"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query is self-contained and computes its result from the folder's tables. Any output is written to a new
directory under ``spark.checkpoint.dir``; use the jobs in ``starcast.plans`` to choose the destination.
Out-of-range ratings are ignored unless a query documents otherwise.

Each ``*_sql`` module holds DuckDB SQL reference implementations for the matching query module, written
directly from the definitions. The tests compare the two.
"""
