"""Batch jobs.

Every job takes a SparkSession and the directory containing its input tables, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, the equivalent query is in ``sql/``.
"""
