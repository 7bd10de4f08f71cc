"""Batch jobs.

Each job takes a SparkSession and an input directory and returns its main result as a DataFrame. Jobs that
also write tables or reports accept ``out_dir``, which defaults to a new directory in the shared
workspace. Every module lists its jobs in ``__all__``.
"""
