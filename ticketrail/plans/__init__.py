"""Batch jobs.

Each job takes a Spark session and a source location (a directory of tables or a JDBC URL) and
returns a DataFrame. Jobs that write tables also take an output directory, ``out``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
