"""Predefined queries over a directory of the standard tables, each a function of `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir`. Where a query can be expressed in plain
SQL, a `*_SQL` constant next to it holds the DuckDB equivalent, and the tests compare the two results.
"""
