"""Row numbering and ranking for groups that are too large for a window function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from segmentry.operators.materialize import broadcast_if_small, freeze


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add each row's 0-based index within its group. ``order_by`` must have no ties; group keys must not be null.

    A window function would sort each group in a single task. Range partitioning instead spreads a large group
    over many tasks, and each partition's indices are offset by the group's row count in earlier partitions.
    The sorted rows are checkpointed because Spark may choose different range boundaries on recomputation.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    sorted_df = freeze(
        sorted_df.withColumns(
            {"_stretch": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )

    partition_stats_df = sorted_df.groupBy(*group_cols, "_stretch").agg(
        count("*").alias("_length"), F.min("_row").alias("_first")
    )
    preceding_rows = F.sum("_length").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    ) - col("_length")
    offsets_df = partition_stats_df.select(
        *group_cols, "_stretch", (preceding_rows - col("_first")).alias("_offset")
    )

    joined_df = sorted_df.join(
        broadcast_if_small(offsets_df), [*group_cols, "_stretch"]
    )
    return joined_df.withColumn(output_col, col("_row") + col("_offset")).drop(
        "_stretch", "_row", "_offset"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    For a small ``limit``, Spark's window group limit optimization prunes each partition to ``limit`` rows per
    group before the shuffle. It does not apply above the configured threshold, so ``with_row_index`` is used there.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(col(output_col) <= limit)
    ranked_df = with_row_index(df, group_cols, order_by, output_col).filter(
        col(output_col) < limit
    )
    return ranked_df.withColumn(output_col, (col(output_col) + 1).cast("int"))


def with_rank(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based row number, ``place``, to a small report, such as one with a row per model or feature."""
    return summary_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))
