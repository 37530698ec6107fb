"""Predefined queries and jobs: each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the raw tables. Queries that write output also accept an `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.
"""
