"""Predefined reports and job runs over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables in :mod:`barweave.sources.tables` as ``<name>.parquet``. Queries that
run a job write its output to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide the DuckDB SQL reference implementations that the queries are tested against.
"""
