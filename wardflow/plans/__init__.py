"""Runnable batch jobs, one package per domain.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that publish
tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``.sql`` files alongside the jobs are reference queries that the tests use to validate job output.
"""
