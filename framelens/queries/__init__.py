"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that store results take an optional ``output_dir``. Without it they write to a new folder
under ``spark.checkpoint.dir``. The README describes the tables.
"""
