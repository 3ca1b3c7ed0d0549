"""Predefined plans that run each job and analysis on a directory of captured tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output use
a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``. Each plan module has a
matching ``*_sql`` module with the DuckDB reference queries that the tests compare against.
"""
