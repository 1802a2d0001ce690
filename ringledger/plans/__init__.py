"""Predefined queries over a directory of source tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` holds one Parquet dataset per table in
``ringledger.sources.tables``, and returns a DataFrame. Queries that run a job give it a new
store in the shared scratch directory.

A module's ``_sql`` counterpart computes the same results in DuckDB SQL as an independent check.
"""
