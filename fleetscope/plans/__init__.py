"""Batch jobs, grouped by domain.

Each job is a function that takes ``(spark, source)`` and returns a DataFrame. Jobs that also write
files take ``out_dir``. A ``.sql`` file alongside a job contains the equivalent SQL query.
"""
