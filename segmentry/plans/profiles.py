"""Data profiling jobs: null counts, value frequencies and per-segment statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmentry.feature_sets import resolve_feature_set
from segmentry.operators import counts, profile
from segmentry.operators.joins import deduplicate_by_key
from segmentry.operators.materialize import freeze, repartition_for_parallelism
from segmentry.operators.reshape import (
    numeric_columns,
    select_columns,
    stack,
    text_columns,
)
from segmentry.operators.snapshots import with_member_columns
from segmentry.segments import SEGMENTS, filter_by_segments
from segmentry.sources.schemas import SNAPSHOT_KEYS, SPEND_MEASURES
from segmentry.sources.tables import read_table

SKETCH_RANK_ERROR = 0.005


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and per-column missing value counts of the training and scoring tables."""
    return stack(
        [
            counts.count_nulls(read_table(spark, data_dir, name)).select(
                lit(name).alias("table_name"), "*"
            )
            for name in ("train_features", "scoring_features")
        ]
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of every string column in the training table, including the label and free text."""
    train_df = read_table(spark, data_dir, "train_features")
    return counts.value_counts(train_df, text_columns(train_df))


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each month's customers by region and segment, with a count and a share column per segment."""
    members = read_table(spark, data_dir, "member_monthly").select(
        *SNAPSHOT_KEYS, "region", "segment"
    )
    return counts.wide_crosstab(
        deduplicate_by_key(members, SNAPSHOT_KEYS),
        ["base_month", "region"],
        "segment",
        SEGMENTS,
    )


def _load_numeric_base_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    train_df = read_table(spark, data_dir, "train_features")
    numeric_cols = set(numeric_columns(train_df))
    features = [
        name
        for name in resolve_feature_set("base", train_df.columns)
        if name in numeric_cols
    ]
    return (
        repartition_for_parallelism(
            select_columns(filter_by_segments(train_df), ["segment"], features)
        ),
        features,
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per segment for every numeric baseline feature."""
    return profile.box_stats(
        *_load_numeric_base_features(spark, data_dir), by=["segment"]
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and non-zero share per segment for every numeric baseline feature."""
    return profile.feature_profile(
        *_load_numeric_base_features(spark, data_dir), by=["segment"]
    )


def box_stats_approx(
    spark: SparkSession, data_dir: str, rank_error: float = SKETCH_RANK_ERROR
) -> DataFrame:
    """Compute box plot statistics from approximate quartiles per month and segment for every spend measure."""
    spend = read_table(spark, data_dir, "spend_monthly").select(
        *SNAPSHOT_KEYS, *SPEND_MEASURES
    )
    panel = filter_by_segments(
        with_member_columns(spend, read_table(spark, data_dir, "member_monthly"))
    )
    stats = profile.box_stats(
        freeze(panel.drop("id")), SPEND_MEASURES, ["base_month", "segment"], rank_error
    )
    return stats.filter("n_values > 0").drop("n_missing")
