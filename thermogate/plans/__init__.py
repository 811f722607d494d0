"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that apply limits or thresholds also take ``contract``.
The ``sql`` directory contains independent DuckDB reference queries that define the expected results.
"""
