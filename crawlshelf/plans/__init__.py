"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Jobs that publish tables also take `output_dir`, which defaults to a new directory on shared storage.
"""
