"""Predefined jobs over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write their result also take ``output``. If it is omitted, the result is written to the scratch
directory and kept for the lifetime of the application. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
