"""Missing-value imputation for numeric columns, with fill values that are fitted once and reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from segmentry.functions.columns import double_literal, finite_sql
from segmentry.operators.counts import count_by
from segmentry.operators.materialize import collect_small, freeze
from segmentry.operators.quantiles import interpolated_quantiles
from segmentry.operators.reshape import melt, replace_columns
from segmentry.sources import files

STRATEGIES = ("mean", "median", "mode", "constant")


def validate_strategy(strategy: str) -> None:
    """Raise ``ValueError`` if ``strategy`` is not one of ``STRATEGIES``."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; choose from {', '.join(STRATEGIES)}"
        )


def _compute_fill_values(counts_df: DataFrame, strategy: str) -> DataFrame:
    """Compute the fill value for each column index (``slot``) from its values, weighted by ``n_rows``."""
    if strategy == "median":
        return interpolated_quantiles(
            counts_df, ["slot"], [0.5], weight="n_rows"
        ).selectExpr("slot", "quantiles[0]")
    agg_sql = (
        "sum(value * n_rows) / sum(n_rows)"
        if strategy == "mean"
        else "min_by(value, (-n_rows, value))"
    )
    return counts_df.groupBy("slot").agg(expr(agg_sql))


@dataclass(frozen=True)
class Imputer:
    """Imputes null, NaN and infinite values. Columns are cast to double, so fractional fill values are preserved."""

    fills: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: str = "mean",
        constant: float = 0.0,
    ) -> Imputer:
        """Compute each column's mean, exact median or mode (lowest value on ties), or use ``constant``.

        Columns with only missing values fall back to ``constant`` under every strategy.
        """
        return cls.fit_several(df, columns, [strategy], constant)[strategy]

    @classmethod
    def fit_several(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategies: Sequence[str] = STRATEGIES,
        constant: float = 0.0,
    ) -> dict[str, Imputer]:
        """Fit one imputer per strategy. If the mode is requested, the other strategies reuse its value counts."""
        for strategy in strategies:
            validate_strategy(strategy)
        long_df = melt(df, columns).filter("value IS NOT NULL")
        needs_counts = "mode" in strategies
        counts_df = (
            freeze(count_by(long_df, "slot", "value"))
            if needs_counts
            else long_df.withColumn("n_rows", lit(1))
        )

        def fit_strategy(strategy: str) -> Imputer:
            fills = (
                {}
                if strategy == "constant"
                else dict(
                    collect_small(_compute_fill_values(counts_df, strategy), "columns")
                )
            )
            return cls(
                {name: fills.get(slot, constant) for slot, name in enumerate(columns)}
            )

        return {strategy: fit_strategy(strategy) for strategy in strategies}

    def filled(self, name: str, value_sql: str) -> str:
        """Return SQL that replaces nulls in the expression ``value_sql`` with the fill value for column ``name``."""
        return f"coalesce({value_sql}, {double_literal(self.fills[name])})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns, leaving non-missing values and all other columns unchanged."""
        return replace_columns(
            df, {name: self.filled(name, finite_sql(name)) for name in self.fills}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fill values to a JSON file."""
        files.write_json(spark, path, dict(self.fills))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Imputer:
        """Load an imputer written by ``save``."""
        return cls(files.read_json(spark, path))
