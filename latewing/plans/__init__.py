"""Predefined batch jobs.

Each job takes a SparkSession and the input data folder, and returns a DataFrame. Jobs that write
files also take ``output_dir``, which defaults to a new folder on shared storage.

Each ``*_sql`` module holds plain DuckDB SQL reference implementations of the jobs in the
corresponding module. The tests compare job output against them.
"""
