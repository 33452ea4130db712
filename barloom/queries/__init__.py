"""Predefined queries over a data directory containing the standard tables as `<name>.parquet`.

Each query takes a SparkSession and the directory path and returns a DataFrame. Queries that run a
job write its output to the cluster's scratch space. The matching `*_sql` modules define equivalent
DuckDB SQL queries, which the tests use as independent reference implementations.
"""
