"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

A job that persists tables also takes ``output_dir`` and writes them under ``<output_dir>/<job>``.
If it is omitted, they are written to a new directory under ``spark.checkpoint.dir``. Keyword-only
arguments are job options and are exposed as command-line flags.
"""
