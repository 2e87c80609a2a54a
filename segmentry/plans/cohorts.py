"""Jobs that select and export customer cohorts and profile them by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.feature_sets import STATIC_FEATURE_SETS
from segmentry.operators import rfm
from segmentry.operators.clustering import N_CLUSTERS, SPEND_WEIGHTS, ScorePoints
from segmentry.operators.counts import count_by, fill_missing_categories, with_share
from segmentry.operators.joins import lookup_join, deduplicate_by_key
from segmentry.operators.materialize import (
    freeze,
    coalesce_if_small,
    materialize_summary,
)
from segmentry.operators.profile import box_stats, fill_missing_box_stats
from segmentry.operators.ratios import MEMBER_RATIOS, with_member_ratios
from segmentry.operators.reshape import select_columns
from segmentry.operators.snapshots import (
    get_latest_balances,
    filter_by_month,
    with_member_columns,
)
from segmentry.reporting import log, write_report
from segmentry.segments import SEGMENTS, filter_by_segments
from segmentry.sources import schemas
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.schemas import ANALYSIS_MONTH, BALANCE_MEASURES, BILLING_MEASURES
from segmentry.sources.scratch import resolve_output_dir
from segmentry.sources.tables import read_table

VIP_CONDITION = "cluster = 0"
MEMBER_ATTRIBUTES = (
    "sex_code",
    "is_loan_eligible",
    "tenure_months",
    "is_delinquent",
    "cancels_first_year",
    "cancels_total",
    "amt_credit_debit_r3m",
    *MEMBER_RATIOS,
)


def build_spend_clusters(spend: DataFrame, members: DataFrame, month: str) -> DataFrame:
    """Add RFM metrics, scores, spend-weighted ``cluster`` and segment to one month's spend. Cluster 0 is VIP."""
    scored_df = rfm.with_scores(filter_by_month(spend, month))
    clustered_df = (
        ScorePoints.from_rows(scored_df, SPEND_WEIGHTS)
        .cluster()
        .assign(scored_df)
        .drop("cluster_name")
    )
    return with_member_columns(clustered_df, filter_by_month(members, month))


def _load_spend_clusters(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    spend = read_table(spark, data_dir, "spend_monthly")
    members = read_table(spark, data_dir, "member_monthly")
    return build_spend_clusters(spend, members, month)


def vip_cohort_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = ANALYSIS_MONTH,
) -> DataFrame:
    """Export the VIP cohort to ``vip_cohort.csv`` and return all of the month's rows with an ``exported`` flag.

    Also writes the per-segment ``cluster_shares`` and ``cohort_segments`` reports.
    """
    clustered_df = _load_spend_clusters(spark, data_dir, month)
    output_path = resolve_output_dir(spark, output_dir, "vip")
    log.info(
        "wrote the VIP cohort to %s",
        write_csv(clustered_df.filter(VIP_CONDITION), output_path, "vip_cohort"),
    )

    counts_df = coalesce_if_small(
        materialize_summary(
            count_by(filter_by_segments(clustered_df), "segment", "cluster")
        )
    )
    cluster_counts_df = fill_missing_categories(
        counts_df, ["segment"], "cluster", range(N_CLUSTERS)
    ).drop("cluster_order")
    write_report(
        with_share(cluster_counts_df, ["segment"]), output_path, "cluster_shares"
    )
    write_report(
        with_share(counts_df.filter(VIP_CONDITION), ["cluster"]).drop("cluster"),
        output_path,
        "cohort_segments",
    )
    return clustered_df.selectExpr(
        "id",
        "segment",
        *rfm.METRICS,
        *rfm.SCORES,
        "cluster",
        f"{VIP_CONDITION} AS exported",
    )


def vip_spend_profile(
    spark: SparkSession, data_dir: str, month: str = ANALYSIS_MONTH
) -> DataFrame:
    """Compute per-segment box plot statistics for the VIP cohort's prepayment, instalment, loan and billing amounts."""
    cohort_df = filter_by_segments(
        _load_spend_clusters(spark, data_dir, month).filter(VIP_CONDITION)
    )
    stats_df = box_stats(
        freeze(cohort_df.select("segment", *BILLING_MEASURES)),
        BILLING_MEASURES,
        ["segment"],
    )
    return fill_missing_box_stats(stats_df, "segment", SEGMENTS, BILLING_MEASURES)


def profile_cohort(
    cohort_df: DataFrame, features_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute per-segment box plot statistics for a cohort, using a feature table with one row per ``id``.

    Segments come from ``cohort_df``. Duplicate cohort rows each count, and customers with no feature row are dropped.
    The join result is materialized so that the quartile passes do not recompute it.
    """
    labelled_df = filter_by_segments(select_columns(cohort_df, ["id", "segment"]))
    joined_df = lookup_join(
        labelled_df, [select_columns(features_df, ["id"], features)], ["id"], "inner"
    )
    return box_stats(freeze(joined_df.drop("id")), features, ["segment"])


def profile_balances(
    cohort_df: DataFrame, balances: DataFrame, month: str
) -> DataFrame:
    """Compute per-segment box plot statistics for a cohort's balances and arrears in one month, after corrections."""
    return profile_cohort(
        cohort_df,
        get_latest_balances(filter_by_month(balances, month)),
        BALANCE_MEASURES,
    )


def profile_members(cohort_df: DataFrame, members: DataFrame, month: str) -> DataFrame:
    """Compute per-segment box plot statistics for a cohort's attributes, card usage and fee ratios in one month."""
    attributes_df = with_member_ratios(filter_by_month(members, month)).select(
        "id", *MEMBER_ATTRIBUTES
    )
    return profile_cohort(
        cohort_df, deduplicate_by_key(attributes_df, ["id"]), MEMBER_ATTRIBUTES
    )


def profile_cohort_files(
    spark: SparkSession,
    cohort_csv: str,
    features_csv: str,
    feature_set: str,
    multiline: bool = False,
) -> DataFrame:
    """Compute per-segment box plot statistics from a cohort CSV and a CSV for a feature set such as ab or cde.

    Set ``multiline`` if fields may contain line breaks; this prevents a file from being split across tasks.
    """
    if feature_set not in STATIC_FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {feature_set!r}; choose from {', '.join(STATIC_FEATURE_SETS)}"
        )
    features = STATIC_FEATURE_SETS[feature_set]
    cohort_df = read_csv(spark, cohort_csv, schemas.ROSTER, multiline)
    return profile_cohort(
        cohort_df,
        read_csv(spark, features_csv, schemas.feature_file_schema(features), multiline),
        features,
    )


def cohort_balance_profile(
    spark: SparkSession, data_dir: str, month: str = ANALYSIS_MONTH
) -> DataFrame:
    """Compare balances and arrears across the segments of the account managers' roster."""
    roster_df = read_table(spark, data_dir, "cohort_roster")
    return profile_balances(
        roster_df, read_table(spark, data_dir, "balance_monthly"), month
    )


def cohort_member_profile(
    spark: SparkSession, data_dir: str, month: str = ANALYSIS_MONTH
) -> DataFrame:
    """Compare member attributes, card usage and fee ratios across the segments of the account managers' roster."""
    roster_df = read_table(spark, data_dir, "cohort_roster")
    return profile_members(
        roster_df, read_table(spark, data_dir, "member_monthly"), month
    )


def vip_balance_profile(
    spark: SparkSession, data_dir: str, month: str = ANALYSIS_MONTH
) -> DataFrame:
    """Compare balances and arrears across the segments of the clustered VIP cohort."""
    cohort_df = _load_spend_clusters(spark, data_dir, month).filter(VIP_CONDITION)
    return profile_balances(
        cohort_df, read_table(spark, data_dir, "balance_monthly"), month
    )


def vip_member_profile(
    spark: SparkSession, data_dir: str, month: str = ANALYSIS_MONTH
) -> DataFrame:
    """Compare member attributes, card usage and fee ratios across the segments of the clustered VIP cohort."""
    cohort_df = _load_spend_clusters(spark, data_dir, month).filter(VIP_CONDITION)
    return profile_members(
        cohort_df, read_table(spark, data_dir, "member_monthly"), month
    )
