"""Exact quantiles for groups of any size, and single-pass approximate quantiles.

Spark's ``percentile`` holds every distinct value of a group in one buffer. The exact operators here use
iterative histogram refinement instead. The first pass counts values per bucket to locate the bucket containing
each target rank. Later passes subdivide only those buckets, until each holds one distinct value.
Only histograms are shuffled, so even a value that makes up a third of the table adds just one bucket. Millions
of rows per group take two passes, and each additional pass handles a thousand times as many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from segmentry.functions.columns import double_literal, finite_sql, quoted
from segmentry.operators.materialize import coalesce_if_small, materialize_summary
from segmentry.operators.reshape import melt

QUARTILES = (0.25, 0.5, 0.75)
MAX_SORT_ROWS = 250_000

# The initial buckets are logarithmic, so the value range does not need to be known in advance.
_INITIAL_BUCKET_EXPRS = ("value > 0", "floor(ln(abs(double(value))) * 16)")
_EQUAL_WIDTH_BUCKET_EXPR = "floor((value - low) / (high - low) * 1024)"
_BUCKET_STATS_EXPRS = ("sum(weight) AS size", "min(value) AS low", "max(value) AS high")


def order_statistics(
    values_df: DataFrame,
    group_cols: Sequence[str],
    ranks_expr: str,
    weight: str = "1",
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Select the ``value`` at the given 0-based ranks within each group.

    ``ranks_expr`` is a SQL expression for an array of ranks; it may reference ``n_values`` (the group size) and
    the group columns. ``weight`` is a SQL expression for each row's frequency weight. Values must be finite; null
    values and null group keys are dropped. Returns the group columns, ``n_values`` and ``by_rank``, a map from
    rank to value. A bucket of at most ``sortable_rows`` values is resolved by sorting it in a single task.
    """
    keys = [quoted(name) for name in group_cols]
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "value"))
    values_df = values_df.selectExpr(*keys, "value", f"{weight} AS weight").filter(
        not_null_filter
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    ranks_in_bucket = f"array_distinct(filter({ranks_expr}, rank -> rank >= before AND rank < before + size))"
    sub_bucket_exprs = (
        f"if(size <= {sortable_rows}, value, NULL)",
        f"if(size <= {sortable_rows}, NULL, {_EQUAL_WIDTH_BUCKET_EXPR})",
    )

    def build_histogram(df: DataFrame, *bucket_exprs: str) -> DataFrame:
        return df.groupBy(*map(expr, (*keys, *bucket_exprs))).agg(
            *map(expr, _BUCKET_STATS_EXPRS)
        )

    buckets_df = build_histogram(values_df, *_INITIAL_BUCKET_EXPRS).selectExpr(
        *keys,
        f"sum(size) OVER ({partition_clause}) AS n_values",
        f"sum(size) OVER ({partition_clause} ORDER BY low) - size AS before",
        *("size", "low", "high"),
    )
    while True:
        target_buckets_df = materialize_summary(
            buckets_df.filter(f"size({ranks_in_bucket}) > 0")
        )
        unresolved_df = target_buckets_df.filter("low < high")
        if unresolved_df.isEmpty():
            break
        joined_df = values_df.join(
            broadcast(unresolved_df) if target_buckets_df.isLocal() else unresolved_df,
            list(group_cols),
        )
        refined_df = build_histogram(
            joined_df.filter("value BETWEEN low AND high"),
            "n_values",
            "before",
            *sub_bucket_exprs,
        )
        buckets_df = target_buckets_df.filter("low = high").union(
            refined_df.selectExpr(
                *keys,
                "n_values",
                f"before + sum(size) OVER ({partition_clause}, before ORDER BY low) - size",
                *("size", "low", "high"),
            )
        )

    ranks_df = coalesce_if_small(target_buckets_df).selectExpr(
        *keys, "n_values", f"explode({ranks_in_bucket}) AS rank", "low"
    )
    return ranks_df.groupBy(*keys, "n_values").agg(
        expr("map_from_entries(collect_list((rank, low))) AS by_rank")
    )


def interpolated_quantiles(
    values_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    weight: str = "1",
) -> DataFrame:
    """Compute ``n_values`` and the ``quantiles`` array of ``value`` per group, interpolating at rank (n - 1) x p."""
    positions = [f"((n_values - 1) * {double_literal(p)})" for p in probabilities]
    adjacent_ranks = ", ".join(f"floor({pos}), ceil({pos})" for pos in positions)
    quantile_exprs = ", ".join(
        f"by_rank[floor({pos})] + (by_rank[ceil({pos})] - by_rank[floor({pos})]) * ({pos} - floor({pos}))"
        for pos in positions
    )
    order_stats_df = order_statistics(
        values_df, group_cols, f"array({adjacent_ranks})", weight
    )
    return order_stats_df.selectExpr(
        *map(quoted, group_cols), "n_values", f"array({quantile_exprs}) AS quantiles"
    )


def exact_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each feature's non-missing values.

    Returns the ``by`` columns, the feature index ``slot``, ``n_values`` and the ``quantiles`` array.
    Combinations of group and feature that have no values are omitted.
    """
    return interpolated_quantiles(melt(df, features, by), [*by, "slot"], probabilities)


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    rank_error: float,
    by: Sequence[str] = (),
    probabilities: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass; each result is within ``rank_error`` x n of its target rank.

    The result depends on the order in which sketches are merged, so materialize it before reusing it.
    """
    probabilities_expr = f"array({', '.join(map(double_literal, probabilities))})"
    sketch_exprs = ", ".join(
        f"(count({value}) AS n_values, percentile_approx({value}, {probabilities_expr}, {int(2 / rank_error)}) AS quantiles)"
        for value in map(finite_sql, features)
    )
    keys = [quoted(name) for name in by]
    sketches_df = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(expr(f"array({sketch_exprs}) AS sketches"))
    )
    per_feature_df = sketches_df.selectExpr(
        *keys, "posexplode(sketches) AS (slot, sketch)"
    )
    return per_feature_df.select(*keys, "slot", "sketch.*").filter("n_values > 0")


def compute_quartiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float | None = None,
) -> DataFrame:
    """Compute quartiles per group and feature: exact by default, approximate if ``rank_error`` is set."""
    if rank_error is None:
        return exact_quantiles(df, features, by)
    return approx_quantiles(df, features, rank_error, by)
