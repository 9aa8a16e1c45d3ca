"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that reads ``<data_dir>/<table>.parquet`` and
returns a DataFrame. Queries that write data use a new work folder, so the inputs are never
modified. Where a query can be expressed in plain SQL, a constant next to it holds the equivalent
DuckDB SQL; the tests compare the two results.
"""
