"""Predefined jobs that run against a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables or models also take ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each ``x_sql`` module provides DuckDB SQL reference
queries for module ``x``, and the tests compare their results.
"""
