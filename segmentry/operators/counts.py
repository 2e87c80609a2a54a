"""Frequency tables: null counts, value counts, histograms and crosstabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from segmentry.functions.categories import encode_category, decode_category
from segmentry.functions.columns import array_literal, quoted
from segmentry.operators.materialize import broadcast_if_small
from segmentry.operators.ranking import with_row_index

TOTAL_LABEL = "All"


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute ``n_null`` and ``n_not_finite`` per ``column_name`` in a single scan.

    Each output row also includes the input's ``n_rows`` and ``n_columns``.
    """

    def build_counts_sql(field) -> str:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        not_finite_sql = (
            f"count_if(abs({name}) >= double('infinity'))" if is_float else "0L"
        )
        return f"(count({name}) AS present, {not_finite_sql} AS not_finite)"

    agg_df = df.selectExpr(
        "count(*) AS n_rows",
        f"array({', '.join(map(build_counts_sql, df.schema))}) AS counters",
    )
    return agg_df.selectExpr(
        "n_rows", "posexplode(counters) AS (slot, counter)"
    ).select(
        decode_category("slot", df.columns).alias("column_name"),
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        expr("n_rows - counter.present AS n_null"),
        expr("counter.not_finite AS n_not_finite"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``share`` and frequency rank (``place``) per ``column_name`` and non-null ``category``.

    The most frequent value ranks first. Free-text columns can have nearly one distinct value per row, so no
    stage moves all of a column's values into a single partition.
    """
    casts_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    long_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (slot, category)"
    ).filter("category IS NOT NULL")
    counts_df = long_df.groupBy("slot", "category").agg(count("*").alias("n_rows"))
    ranked_df = with_row_index(
        counts_df, ["slot"], [desc("n_rows"), "category"], "rank"
    )
    totals_df = ranked_df.groupBy("slot").agg(F.sum("n_rows").alias("total"))
    return ranked_df.join(broadcast_if_small(totals_df), "slot").select(
        decode_category("slot", columns).alias("column_name"),
        "category",
        "n_rows",
        expr("n_rows / total AS share"),
        expr("rank + 1 AS place"),
    )


def count_by(df: DataFrame, *keys: str, output: str = "n_rows") -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(output))


def sum_counts_by(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up pre-aggregated ``n_rows`` to a coarser set of ``keys``."""
    return counts_df.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"))


def with_share(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str = "n_rows",
    output: str = "share",
) -> DataFrame:
    """Add each count's share of its group total, or null if the total is 0. Intended for low-cardinality groups."""
    return df.withColumn(
        output,
        try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))),
    )


def compute_value_shares(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``share`` and ``cumulative_share`` for each non-null value of a low-cardinality column."""
    counts_df = count_by(df.filter(col(column).isNotNull()), *group_cols, column)
    window = Window.partitionBy(*group_cols)
    cumulative_share = F.sum("n_rows").over(window.orderBy(column)) / F.sum(
        "n_rows"
    ).over(window)
    return with_share(counts_df, group_cols).withColumn(
        "cumulative_share", cumulative_share
    )


def fill_missing_categories(
    counts_df: DataFrame, keys: Sequence[str], column: str, categories: Sequence
) -> DataFrame:
    """Return one row per category for each combination of ``keys``, filling missing ``n_rows`` with 0.

    Unlisted categories are dropped. ``<column>_order`` is the category's 1-based position in ``categories``.
    """
    sums_sql = ", ".join(
        f"sum(if(place = {index}, n_rows, 0))" for index in range(len(categories))
    )
    agg_df = (
        counts_df.withColumn("place", encode_category(column, categories))
        .groupBy(*keys)
        .agg(expr(f"array({sums_sql}) AS sums"))
    )
    return agg_df.select(*keys, posexplode("sums").alias("place", "n_rows")).select(
        *keys,
        array_literal(categories)[col("place")].alias(column),
        expr("place + 1").alias(f"{column}_order"),
        "n_rows",
    )


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    categories: Sequence[str],
    group_cols: Sequence[str] = (),
    totals: bool = False,
) -> DataFrame:
    """Build a long-format crosstab from pre-aggregated ``n_rows``, dropping records with a null on either axis.

    Each group gets a record for every combination of its observed ``row`` and ``column`` values, including empty
    cells. ``share`` is the cell's fraction of its row total. ``categories`` lists the ``column`` values to count,
    in order. ``totals`` adds a total row and column labeled "All".
    """
    df = df.filter(col(row).isNotNull() & col(column).isin(*categories))
    if totals:
        categories = [*categories, TOTAL_LABEL]
        for axis in (row, column):
            df = df.withColumn(
                axis, explode(array(col(axis).cast("string"), lit(TOTAL_LABEL)))
            )
    row_total = F.sum(
        when(col(column) != TOTAL_LABEL, col("n_rows")) if totals else col("n_rows")
    )
    crosstab_df = fill_missing_categories(
        df, [*group_cols, row], column, categories
    ).withColumns(
        {
            "share": try_divide(
                "n_rows", row_total.over(Window.partitionBy(*group_cols, row))
            ),
            "_occurs": F.max("n_rows").over(Window.partitionBy(*group_cols, column))
            > 0,
        }
    )
    return crosstab_df.filter("_occurs").drop("_occurs")


def wide_crosstab(
    df: DataFrame, keys: Sequence[str], column: str, categories: Sequence[str]
) -> DataFrame:
    """Pivot to ``n_<category>`` and ``share_<category>`` columns in the order of ``categories``, plus ``n_all``.

    Rows with a null key or category are dropped. Unlisted categories count towards ``n_all``, so the
    shares may not sum to 1.
    """
    suffixes = [category.lower() for category in categories]
    aggs = (
        count_if(col(column) == category).alias(f"n_{suffix}")
        for category, suffix in zip(categories, suffixes)
    )
    wide_df = (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys)
        .agg(*aggs, count("*").alias("n_all"))
    )
    return wide_df.selectExpr(
        "*",
        *(
            f"{quoted('n_' + suffix)} / n_all AS {quoted('share_' + suffix)}"
            for suffix in suffixes
        ),
    )
