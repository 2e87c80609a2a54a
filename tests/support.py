"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.materialize import create_small_df


def get_scale_dir(name: str) -> str:
    """Return the test data directory for a scale factor, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame in the active Spark session."""
    return create_small_df(SparkSession.active(), rows, schema)


@contextmanager
def session_setting(name: str, value: str):
    """Override a config value of the active Spark session within a ``with`` block."""
    conf = SparkSession.active().conf
    original_value = conf.get(name)
    conf.set(name, value)
    try:
        yield
    finally:
        conf.set(name, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_tuples(df: DataFrame, *sort_columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by ``sort_columns`` if given."""
    return [
        tuple(row)
        for row in (df.orderBy(*sort_columns) if sort_columns else df).collect()
    ]


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas without using Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pandas()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'")
        return pa.table(conn.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value)
            for value, field in zip(row, table.schema)
            if not pa.types.is_floating(field.type)
        ]
        rounded = [
            value and float(f"{value:.7g}")
            for value in row
            if isinstance(value, float) and value == value
        ]
        return exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def macro_f1(y_true, y_pred) -> float:
    """Return the unweighted mean F1 over all classes present in the labels or predictions."""
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    class_masks = [
        (y_true == label, y_pred == label) for label in set(y_true) | set(y_pred)
    ]
    return float(
        np.mean(
            [
                2 * np.sum(actual & predicted) / (actual.sum() + predicted.sum())
                for actual, predicted in class_masks
            ]
        )
    )


def roc_auc(y_true, y_score) -> float:
    """Return ROC AUC: the probability that a positive scores above a negative, counting ties as 0.5."""
    y_true = np.asarray(y_true)
    y_score = np.asarray(y_score)
    return float(
        np.mean(np.sign(y_score[y_true == 1][:, None] - y_score[y_true == 0]) + 1) / 2
    )
