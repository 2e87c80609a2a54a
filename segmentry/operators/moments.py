"""Means and standard deviations of many columns, computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmentry.operators.materialize import collect_small
from segmentry.operators.reshape import melt


class Moments(NamedTuple):
    """Mean and population standard deviation of a column's non-missing values; both None if there are none."""

    n_rows: int = 0
    n_values: int = 0
    mean: float | None = None
    deviation: float | None = None

    def after_mean_fill(self) -> Moments:
        """Return the moments after mean imputation. A column with only missing values is imputed with 0."""
        if not self.n_values:
            return Moments(self.n_rows, self.n_rows, 0.0, 0.0)
        return Moments(
            self.n_rows,
            self.n_rows,
            self.mean,
            self.deviation * math.sqrt(self.n_values / self.n_rows),
        )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column.

    A constant column gets its exact value as the mean and a standard deviation of 0, with no rounding error.
    """
    summary_df = (
        melt(df, columns)
        .groupBy("slot")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(value) AS n_values"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("if(min(value) = max(value), 0, stddev_pop(value)) AS deviation"),
        )
    )
    moments_by_index = {
        index: Moments(*stats) for index, *stats in collect_small(summary_df, "columns")
    }
    return {
        name: moments_by_index.get(index, Moments())
        for index, name in enumerate(columns)
    }
