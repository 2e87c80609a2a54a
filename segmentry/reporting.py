"""Read and write reports: summary tables that accompany a job's output, such as row counts or precision per segment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from segmentry.sources import files
from segmentry.sources.tables import read_table, write_table

log = logging.getLogger("segmentry")

MAX_LOGGED_ROWS = 50
_REPORTS_DIR = "reports"


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Write the full report to the job's output directory, logging its path and first rows at INFO level."""
    reports_dir = files.child(output_dir, _REPORTS_DIR)
    stored_df = write_table(df, reports_dir, name)
    if log.isEnabledFor(logging.INFO):
        first_rows = (
            stored_df.orderBy(*stored_df.columns[:2]).limit(MAX_LOGGED_ROWS).toPandas()
        )
        log.info(
            "wrote %s to %s; it starts:\n%s",
            name,
            reports_dir,
            first_rows.to_string(index=False),
        )


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the report ``name`` most recently written to ``output_dir``."""
    return read_table(spark, files.child(output_dir, _REPORTS_DIR), name)
