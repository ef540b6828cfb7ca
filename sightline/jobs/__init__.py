"""Runnable jobs: each reads the raw tables from a folder and returns a DataFrame.

Every public job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
so it can be scheduled as is. Date ranges default to the span of the input table
and run dates to its newest day. Jobs that store tables write below the session's
shared folder (``spark.checkpoint.dir``) unless given ``out_dir``.
"""
