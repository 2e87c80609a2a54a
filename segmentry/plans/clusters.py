"""Jobs that run k-means clustering on customers' RFM scores or metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from segmentry.operators import rfm
from segmentry.operators.clustering import (
    N_CLUSTERS,
    SPEND_WEIGHTS,
    ScorePoints,
    with_metric_clusters,
)
from segmentry.operators.counts import (
    fill_missing_categories,
    sum_counts_by,
    with_share,
)
from segmentry.operators.materialize import create_small_df
from segmentry.operators.reshape import stack
from segmentry.operators.rfm import METRICS, SCORES
from segmentry.operators.snapshots import filter_by_month
from segmentry.plans.rfm import segment_score_counts
from segmentry.segments import SEGMENTS
from segmentry.session import run_concurrently
from segmentry.sources.schemas import ANALYSIS_MONTH, SNAPSHOT_KEYS
from segmentry.sources.tables import read_table


def _load_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.with_scores(read_table(spark, data_dir, "spend_monthly")).select(
        *SNAPSHOT_KEYS, *SCORES
    )


def kmeans_clusters(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS
) -> DataFrame:
    """Assign each snapshot row a cluster ID and name based on its standardized RFM scores."""
    scored_df = _load_rfm_scores(spark, data_dir)
    return ScorePoints.from_rows(scored_df).cluster(k).assign(scored_df)


def kmeans_elbow(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Compute the inertia for each k up to ``max_k``. Choose k at the elbow, where the curve levels off."""
    points = ScorePoints.from_rows(_load_rfm_scores(spark, data_dir))
    elbow_curve = [
        (k, points.counts.sum(), len(points.counts), points.cluster(k).inertia)
        for k in range(1, max_k + 1)
    ]
    return create_small_df(
        spark, elbow_curve, "k int, n_rows bigint, n_points int, inertia double"
    )


def kmeans_weighted(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS
) -> DataFrame:
    """Cluster the RFM score combinations with the highest weight on monetary value, to isolate high spenders."""
    return (
        ScorePoints.from_rows(_load_rfm_scores(spark, data_dir), SPEND_WEIGHTS)
        .cluster(k)
        .point_table(spark)
    )


def kmeans_raw_metrics(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS
) -> DataFrame:
    """Cluster snapshot rows on standardized raw metrics, which, unlike scores, distinguish spending outliers."""
    metrics_df = rfm.with_metrics(
        read_table(spark, data_dir, "spend_monthly"), rfm.SIX_MONTH_SPEC
    )
    return with_metric_clusters(metrics_df.select(*SNAPSHOT_KEYS, *METRICS), k)


def cluster_report(
    spend: DataFrame, members: DataFrame, month: str, window_months: int
) -> DataFrame:
    """Cluster one month's RFM scores for a lookback window and cross-tabulate the clusters with segments A to E.

    Cluster sizes and mean scores include all rows; the shares include only rows that have a segment.
    """
    counts_df = segment_score_counts(
        filter_by_month(spend, month),
        filter_by_month(members, month),
        rfm.build_usage_spec(window_months),
    )
    counts_df = (
        ScorePoints.from_counts(sum_counts_by(counts_df, *SCORES))
        .cluster()
        .assign(counts_df)
    )
    cluster_stats_df = counts_df.groupBy("cluster", "cluster_name").agg(
        expr("sum(n_rows) AS cluster_rows"),
        *(
            expr(f"sum({metric}_score * n_rows) / sum(n_rows) AS {metric}_mean")
            for metric in "rfm"
        ),
    )
    crosstab_df = fill_missing_categories(counts_df, ["cluster"], "segment", SEGMENTS)
    for group_col in ("cluster", "segment"):
        crosstab_df = with_share(
            crosstab_df, [group_col], output=f"share_of_{group_col}"
        )
    return crosstab_df.join(cluster_stats_df, "cluster").select(
        lit(window_months).alias("window_months"),
        *(
            "cluster",
            "segment",
            "cluster_name",
            "cluster_rows",
            "r_mean",
            "f_mean",
            "m_mean",
        ),
        *("n_rows", "share_of_cluster", "share_of_segment"),
    )


def rfm_cluster_report(
    spark: SparkSession, data_dir: str, month: str = ANALYSIS_MONTH
) -> DataFrame:
    """Report how the six- and twelve-month RFM clusters overlap with the segments in the given month."""
    spend = read_table(spark, data_dir, "spend_monthly")
    members = read_table(spark, data_dir, "member_monthly")
    return stack(
        run_concurrently(
            spark,
            [
                partial(cluster_report, spend, members, month, window_months)
                for window_months in (6, 12)
            ],
        )
    )
