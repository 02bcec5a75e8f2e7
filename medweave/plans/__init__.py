"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write tables take an ``output`` directory, which defaults to a new scratch directory.
Each module has a matching ``<module>_sql`` with independent DuckDB SQL reference queries for the tests.
"""
