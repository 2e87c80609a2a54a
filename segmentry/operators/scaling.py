"""Feature standardization with statistics that are fitted once and reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.columns import double_literal, finite_sql
from segmentry.operators.moments import Moments, compute_column_moments
from segmentry.operators.reshape import replace_columns
from segmentry.sources import files


@dataclass(frozen=True)
class Scaler:
    """Standardizes each column to (value - mean) / stddev, using the population standard deviation.

    Constant columns are divided by 1. Missing values stay null, and a column with no training values is all null.
    MLlib's scaler differs in two ways: it uses the sample standard deviation and does not accept nulls.
    """

    means: Mapping[str, float | None]
    divisors: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler on the mean and standard deviation of ``columns``."""
        return cls.from_moments(compute_column_moments(df, columns))

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Scaler:
        """Build a scaler from precomputed column moments."""
        return cls(
            means={name: stats.mean for name, stats in moments.items()},
            divisors={name: stats.deviation or 1.0 for name, stats in moments.items()},
        )

    def scaled(self, name: str, value_sql: str) -> str:
        """Return SQL that standardizes the expression ``value_sql`` with the statistics of column ``name``."""
        return f"({value_sql} - {double_literal(self.means[name])}) / {double_literal(self.divisors[name])}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardized values."""
        return replace_columns(
            df, {name: self.scaled(name, finite_sql(name)) for name in self.means}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics to a JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler from a JSON file written by ``save``."""
        return cls(**files.read_json(spark, path))
