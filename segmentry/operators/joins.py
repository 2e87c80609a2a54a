"""Joins that avoid row fan-out and handle skewed join keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType

from segmentry.functions.columns import as_column
from segmentry.functions.draws import DEFAULT_SEED
from segmentry.operators.materialize import materialize_summary
from segmentry.operators.reshape import require_columns, select_columns

ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 2_000
_SAMPLE_ROWS_PER_SALT = 50


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Assumes that rows with the same key are exact duplicates."""
    return df.dropDuplicates(list(keys))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``version_cols`` for each key, preserving its null values.

    Partial aggregation reduces each partition before the shuffle, so keys with many versions stay cheap.
    """
    value_cols = [as_column(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    )
    return select_columns(latest_df.select(*keys, "_latest.*"), df.columns)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts (``_salts``) each needs.

    Counts are estimated from a sample; they affect only the partitioning of the join, never its result.
    At most ``MAX_HOT_KEYS`` keys are returned, so an omitted key holds less than 1 / ``MAX_HOT_KEYS`` of all rows.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_SALT / rows_per_salt)
    n_salts = ceil(F.count("*") / (fraction * rows_per_salt)).cast("int")
    salts_df = (
        df.select(*keys)
        .sample(fraction, DEFAULT_SEED)
        .groupBy(*keys)
        .agg(n_salts.alias("_salts"))
    )
    return materialize_summary(
        salts_df.filter(col("_salts") > 1).orderBy(desc("_salts")).limit(MAX_HOT_KEYS)
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    most_per_key: float = math.inf,
) -> DataFrame:
    """Join ``fact_df`` to lookup tables that have one row per join key.

    ``how`` is "left" to keep unmatched fact rows, or "inner". Raises if two tables share a non-key column
    name. Fact rows with a hot key, such as a pooled company account, are salted across several tasks, and
    only that key's lookup rows are replicated. Adaptive query execution cannot handle this skew, because it
    does not split a join whose other side comes directly from an aggregation. Pass ``most_per_key``, an upper
    bound on the fact rows per key, to skip hot key detection when no key can exceed ``rows_per_salt``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    keys = list(keys)
    for df in (fact_df, *lookup_dfs):
        require_columns(df, keys)
    name_counts = Counter(
        name.lower()
        for df in (fact_df, *lookup_dfs)
        for name in df.columns
        if name not in keys
    )
    duplicate_cols = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_cols:
        raise ValueError(
            f"more than one table brings the columns {', '.join(duplicate_cols)}"
        )

    if (
        most_per_key > rows_per_salt
        and not (hot_keys_df := find_hot_keys(fact_df, keys, rows_per_salt)).isEmpty()
    ):
        fact_df, lookup_dfs = _salt_join_inputs(
            fact_df, lookup_dfs, keys, broadcast(hot_keys_df)
        )
        keys.append("_salt")
    # Spark's size estimate assumes one element per array, so it could broadcast gigabytes of feature vectors.
    has_arrays = any(
        isinstance(field.dataType, ArrayType)
        for df in (fact_df, *lookup_dfs)
        for field in df.schema
    )
    for df in lookup_dfs:
        fact_df = fact_df.join(df.hint("merge") if has_arrays else df, keys, how)
    return fact_df.drop("_salt")


def _salt_join_inputs(
    fact_df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    keys: list[str],
    hot_keys_df: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Salt the fact rows of hot keys and replicate the matching lookup rows once per salt.

    The salt is derived from the input partition ID, so it spreads even identical rows and is stable on task retry.
    """
    n_salts = coalesce("_salts", lit(1))
    fact_salt = spark_partition_id() % n_salts
    lookup_salts = explode(sequence(lit(0), n_salts - 1))
    return (
        fact_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", fact_salt)
        .drop("_salts"),
        [
            df.join(hot_keys_df, keys, "left")
            .withColumn("_salt", lookup_salts)
            .drop("_salts")
            for df in lookup_dfs
        ],
    )
