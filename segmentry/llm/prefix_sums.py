"""Distributed prefix sums over groups that are too large for a single window partition.

Each group is split into consecutive buckets along its sort order, such as hash ranges. Buckets are pre-aggregated
before the shuffle and their totals give each bucket's offset, so each window partition holds only one bucket. The
sums are integers, so results do not depend on the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. AQE does not coalesce explicitly requested partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_bits(df: DataFrame, buckets_per_task: int) -> int:
    """Return the number of bits needed to index about ``buckets_per_task`` buckets per shuffle partition."""
    return (buckets_per_task * get_shuffle_partitions(df)).bit_length()


def hash_bucket(hash_value: Column, bits: int) -> Column:
    """Map a 64-bit hash to one of ``2**bits`` equal-width buckets, preserving sort order."""
    return shiftright(hash_value, 64 - bits)


def exclusive_prefix_sum(
    amount: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the sum of ``amount`` over the preceding rows of the same window partition."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(running_window) - amount


def with_bucket_offsets(buckets_df: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Add an ``offset`` column holding the total ``amount`` of the preceding buckets in the same group.

    ``buckets_df`` has one row per bucket. ``bucket_keys`` lists the group key followed by progressively finer
    keys. Offsets are computed recursively, one level at a time.
    """
    *parent_keys, leaf_key = bucket_keys
    local_offset = exclusive_prefix_sum(col("amount"), parent_keys, [leaf_key])
    if len(parent_keys) == 1:
        return buckets_df.withColumn("offset", local_offset)
    parent_offsets_df = with_bucket_offsets(
        buckets_df.groupBy(*parent_keys).agg(F.sum("amount").alias("amount")),
        parent_keys,
    )
    return join_buckets(
        buckets_df, parent_offsets_df.drop("amount"), parent_keys
    ).withColumn("offset", col("offset") + local_offset)


def join_buckets(
    df: DataFrame, buckets_df: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Join each row to its bucket. A subsequent window partitioned by ``bucket_keys`` reuses this join's shuffle."""
    return df.join(buckets_df.hint("shuffle_hash"), list(bucket_keys))
