"""Preconfigured entry points that run each job and report on a dataset folder.

Each plan takes a SparkSession and the folder, runs with the default settings and returns its result. Intermediate
output is written to a scratch folder under `spark.checkpoint.dir`. The `sql` folder contains DuckDB reference
queries for many of the plans, which the tests use to verify the results.
"""
