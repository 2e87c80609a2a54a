"""Batch jobs over the card issuer's tables.

Functions that take ``(spark, data_dir)`` read their input tables from ``data_dir`` and return the result.
Jobs that also write files take an ``output_dir``, which defaults to a new directory in the shared scratch area.
Each ``*_sql`` module holds DuckDB SQL reference implementations that the tests compare the matching jobs against.
"""
