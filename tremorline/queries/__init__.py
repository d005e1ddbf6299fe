"""Predefined jobs and reports over a folder of Parquet tables, each a function of `(spark, data_dir)`.

The input tables are defined in `tremorline.sources.tables` and are never modified: jobs write to a
working copy under `spark.checkpoint.dir`, which is kept until the application exits. The folder may also
be the root of a `Store`, in which case its live event log, labels and map features are read instead.

Queries that can be expressed in SQL have a DuckDB SQL constant next to the function. It serves as the
reference implementation, and the tests verify that both return the same result.
"""
