"""Predefined queries over a data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it new
directories in the shared scratch space and return the output written there. Each ``*_sql`` module
defines its sibling module's expected results in DuckDB SQL, as an independent cross-check.
"""
