"""Spark jobs, organised into one package per data domain.

A job takes a SparkSession and the input data directory, and returns its main result. Jobs that write tables
also take an `output` location, which defaults to a new directory under `spark.checkpoint.dir`.
Each package's `sql` module reimplements the deterministic jobs in DuckDB SQL as an independent test reference.
"""
