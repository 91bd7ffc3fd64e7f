"""Predefined queries over a directory containing the six Parquet input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. The input directory is read-only:
queries that modify the stored tables use a new database in the shared scratch directory. The
`*_sql` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
