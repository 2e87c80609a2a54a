"""Stratified hold-out splits and cross-validation folds with exact class proportions.

``sampleBy`` gives only approximate sizes, and a window partitioned by class would put each class in one task.
Instead, each row's key is hashed, and the exact hash cutoffs for each class are found by counting.
A row's assignment is then an expression of its class and key: the table is never sorted or shuffled, and the
result is independent of row order and partitioning. Keys must be unique and class labels non-null.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from segmentry.functions.categories import encode_category, decode_category
from segmentry.functions.columns import array_literal
from segmentry.functions.draws import DEFAULT_SEED, random_long
from segmentry.operators.counts import count_by
from segmentry.operators.materialize import collect_small
from segmentry.operators.quantiles import order_statistics

TRAIN, VALIDATION = "train", "validation"
VALIDATION_FRACTION = 0.2

ClassSizes = Mapping[Hashable, int]


def class_sizes(df: DataFrame, label_col: str) -> dict[Hashable, int]:
    """Return the row count for each non-null class, sorted by class label."""
    return dict(
        sorted(
            collect_small(count_by(df.dropna(subset=[label_col]), label_col), "classes")
        )
    )


def validation_quotas(
    sizes: ClassSizes, fraction: float = VALIDATION_FRACTION
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * n)`` rows across classes by largest remainder, breaking ties by class order."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {fraction}"
        )
    total = sum(sizes.values())
    n_validation = math.ceil(total * Fraction(str(fraction)))
    quotas = {label: n_validation * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: -(n_validation * sizes[label] % total)
    )
    for label in labels_by_remainder[: n_validation - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def fold_quotas(sizes: ClassSizes, n_folds: int) -> dict[Hashable, list[int]]:
    """Return row counts per class and fold, allocated round-robin with the offset carried over between classes."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    offsets = accumulate(sizes.values(), initial=0)
    return {
        label: [
            len(range((fold - offset) % n_folds, size, n_folds))
            for fold in range(n_folds)
        ]
        for (label, size), offset in zip(sizes.items(), offsets)
    }


def assign_stratified_buckets(
    df: DataFrame,
    label_col: str,
    row_hash: Column,
    bucket_sizes: Mapping[Hashable, Sequence[int]],
) -> Column:
    """Return each row's 0-based bucket index, splitting each class by ``row_hash`` order into ``bucket_sizes``."""
    if not bucket_sizes:
        return lit(None).cast("int")
    stratum = encode_category(label_col, list(bucket_sizes))
    start_ranks = [list(accumulate(sizes[:-1])) for sizes in bucket_sizes.values()]
    ranks_sql = ", ".join(
        "array(" + ", ".join(f"{rank}L" for rank in ranks) + ")"
        for ranks in start_ranks
    )
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("value"))
    order_stats_df = order_statistics(
        hashes_df, ["stratum"], f"array({ranks_sql})[stratum]"
    )
    cutoff_lookup = {
        (row.stratum, rank): value
        for row in collect_small(order_stats_df, "classes")
        for rank, value in row.by_rank.items()
    }

    # A bucket that starts past the end of its class has a null cutoff, so no rows are assigned to it.
    class_cutoffs = [
        [cutoff_lookup.get((code, rank)) for rank in ranks]
        for code, ranks in enumerate(start_ranks)
    ]
    indicators = (
        when(row_hash >= array_literal(cutoffs, "bigint")[stratum], 1).otherwise(0)
        for cutoffs in zip(*class_cutoffs)
    )
    return sum(indicators, lit(0))


def split_by_quota(
    df: DataFrame,
    label_col: str,
    sizes: ClassSizes,
    quotas: ClassSizes,
    key_col: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that is "validation" for exactly ``quotas[c]`` of the ``sizes[c]`` rows in class c."""
    bucket_sizes = {
        label: (quotas[label], size - quotas[label]) for label, size in sizes.items()
    }
    bucket = assign_stratified_buckets(
        df, label_col, random_long(seed, "split", key_col), bucket_sizes
    )
    return df.withColumn("split", decode_category(bucket, (VALIDATION, TRAIN)))


def with_split(
    df: DataFrame,
    label_col: str,
    key_col: str = "id",
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified ``split`` column: "validation" for ``fraction`` of each class and "train" for the rest."""
    sizes = class_sizes(df, label_col)
    return split_by_quota(
        df, label_col, sizes, validation_quotas(sizes, fraction), key_col, seed
    )


def with_folds(
    df: DataFrame,
    label_col: str,
    n_folds: int,
    key_col: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified ``fold`` column. Fold sizes differ by at most one row, both overall and within each class."""
    fold_sizes = fold_quotas(class_sizes(df, label_col), n_folds)
    return df.withColumn(
        "fold",
        assign_stratified_buckets(
            df, label_col, random_long(seed, "fold", key_col), fold_sizes
        ),
    )
