"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Modules ending in ``_sql`` provide DuckDB SQL equivalents of the jobs where possible; the tests compare the results.
"""
