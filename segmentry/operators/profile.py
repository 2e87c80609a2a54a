"""Per-group distribution statistics for numeric features. Null, NaN and infinite values count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from segmentry.functions.columns import double_literal
from segmentry.operators.materialize import broadcast_if_small
from segmentry.operators.quantiles import exact_quantiles, compute_quartiles
from segmentry.operators.reshape import melt, with_feature_names

WHISKER_IQR_MULTIPLIER = 1.5
# Prevents rounding error in the interpolated quartiles from turning a value exactly on a Tukey fence into an outlier.
_ROUNDING_TOLERANCE = 1e-9


def box_stats(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    rank_error: float | None = None,
) -> DataFrame:
    """Compute box plot statistics per ``by`` group and ``feature``.

    Returns ``n_values``, ``n_missing``, the quartiles ``q1``, ``median`` and ``q3``, the most extreme values
    within 1.5 x IQR of the box (``whisker_low``, ``whisker_high``) and the count beyond them (``n_outliers``).
    Quartiles are exact unless ``rank_error`` is set; the other statistics are exact for the quartiles returned.
    """
    keys = [*by, "slot"]
    tolerance = double_literal(_ROUNDING_TOLERANCE if rank_error is None else 0.0)
    fence_offset = (
        f"({double_literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1) + {tolerance})"
    )
    within_fences = f"(value >= q1 - {fence_offset} AND value <= q3 + {fence_offset})"

    quartiles_df = compute_quartiles(df, features, by, rank_error).selectExpr(
        *keys, "quantiles[0] AS q1", "quantiles[1] AS median", "quantiles[2] AS q3"
    )
    long_df = melt(df.dropna(subset=list(by)), features, by).join(
        broadcast_if_small(quartiles_df), keys, "left"
    )
    stats_df = long_df.groupBy(*keys).agg(
        expr("count(value) AS n_values"),
        expr("count_if(value IS NULL) AS n_missing"),
        *(F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
        expr(f"min(value) FILTER (WHERE {within_fences}) AS whisker_low"),
        expr(f"max(value) FILTER (WHERE {within_fences}) AS whisker_high"),
        expr(f"count_if(NOT {within_fences}) AS n_outliers"),
    )
    return with_feature_names(stats_df, features)


def fill_missing_box_stats(
    stats_df: DataFrame, column: str, categories: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Expand ``box_stats`` output to one row per category and feature, with zero counts for missing combinations."""
    grid_df = stats_df.sparkSession.range(1).select(
        explode(lit(list(categories))).alias(column)
    )
    grid_df = grid_df.withColumn("feature", explode(lit(list(features))))
    return grid_df.join(stats_df, [column, "feature"], "left").fillna(
        0, ["n_values", "n_missing", "n_outliers"]
    )


def feature_profile(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n_values``, ``mean``, exact ``median`` and ``nonzero_share`` per ``by`` group and ``feature``."""
    keys = [*by, "slot"]
    medians_df = exact_quantiles(df, features, by, [0.5]).selectExpr(
        *keys, "quantiles[0] AS median"
    )
    means_df = (
        melt(df.dropna(subset=list(by)), features, by)
        .groupBy(*keys)
        .agg(
            expr("count(value) AS n_values"),
            expr("avg(value) AS mean"),
            expr("avg(int(value != 0)) AS nonzero_share"),
        )
    )
    profile_df = means_df.join(medians_df, keys, "left").select(
        *keys, "n_values", "mean", "median", "nonzero_share"
    )
    return with_feature_names(profile_df, features)
