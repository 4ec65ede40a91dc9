"""Entry points for running each job and report against a dataset of table snapshots.

A query takes ``(spark, data_dir)`` and returns a DataFrame. Queries never modify the dataset:
those that write use a new directory under ``spark.checkpoint.dir`` and return the data written.

If a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the equivalent
DuckDB statement, over views named after the dataset's tables. The tests compare the two results.
"""
