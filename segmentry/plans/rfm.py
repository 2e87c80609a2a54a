"""Jobs that score customers by recency, frequency and monetary value (RFM) and assign rule-based labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lag

from segmentry.functions.categories import decode_category
from segmentry.functions.months import month_index
from segmentry.operators import rfm
from segmentry.operators.counts import (
    count_by,
    crosstab,
    fill_missing_categories,
    sum_counts_by,
    compute_value_shares,
    with_share,
)
from segmentry.operators.materialize import (
    freeze,
    coalesce_if_small,
    materialize_summary,
)
from segmentry.operators.reshape import select_columns
from segmentry.operators.rfm import (
    METRICS,
    SCORES,
    SIX_MONTH_SPEC,
    TENURE_SPEC,
    TWELVE_MONTH_SPEC,
    RfmSpec,
)
from segmentry.operators.rules import (
    LIFECYCLE_RULES,
    TENURE_TYPE_RULES,
    TIER_RULES,
    RuleSet,
)
from segmentry.operators.snapshots import with_member_columns
from segmentry.reporting import write_report
from segmentry.segments import filter_by_segments
from segmentry.sources.schemas import SNAPSHOT_KEYS
from segmentry.sources.scratch import resolve_output_dir
from segmentry.sources.tables import read_table

SKETCH_RANK_ERROR = 0.001


def _read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_monthly")


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_monthly")


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and six- and twelve-month frequency and monetary value per snapshot row, net of refunds."""
    recency, frequency_6m, monetary_6m = SIX_MONTH_SPEC.raw_metrics()
    _, frequency_12m, monetary_12m = TWELVE_MONTH_SPEC.raw_metrics()
    return _read_spend(spark, data_dir).select(
        *SNAPSHOT_KEYS,
        recency.alias("recency"),
        frequency_6m.alias("frequency_6m"),
        monetary_6m.alias("monetary_6m"),
        frequency_12m.alias("frequency_12m"),
        monetary_12m.alias("monetary_12m"),
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every snapshot row: recency by fixed thresholds, frequency and monetary value by exact monthly quartiles."""
    return rfm.with_scores(_read_spend(spark, data_dir)).select(
        *SNAPSHOT_KEYS, *METRICS, *SCORES
    )


def rfm_scores_approx(
    spark: SparkSession, data_dir: str, rank_error: float = SKETCH_RANK_ERROR
) -> DataFrame:
    """Score every snapshot row using approximate monthly quartiles, which take one pass regardless of table size."""
    return rfm.with_scores(_read_spend(spark, data_dir), rank_error=rank_error).select(
        *SNAPSHOT_KEYS, *METRICS, *SCORES
    )


def rfm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every snapshot row with its six-month tier and twelve-month lifecycle class for campaign targeting."""
    metrics_12m_df = rfm.with_metrics(_read_spend(spark, data_dir), TWELVE_MONTH_SPEC)
    metrics_12m_df = metrics_12m_df.withColumnsRenamed(
        {"frequency": "frequency_12m", "monetary": "monetary_12m"}
    )
    metrics_df = rfm.with_metrics(metrics_12m_df, SIX_MONTH_SPEC).withColumn(
        "r_score", rfm.recency_score()
    )
    metric_to_score_col = {
        **SIX_MONTH_SPEC.ranked,
        "frequency_12m": "f_score_12m",
        "monetary_12m": "m_score_12m",
    }
    score_cols_12m = ("r_score", "f_score_12m", "m_score_12m")
    return rfm.with_quartile_scores(
        metrics_df, metric_to_score_col, ["base_month"]
    ).select(
        *SNAPSHOT_KEYS,
        concat_ws("", *SCORES).alias("scores_6m"),
        TIER_RULES.label().alias("tier"),
        concat_ws("", *score_cols_12m).alias("scores_12m"),
        LIFECYCLE_RULES.label(score_cols_12m).alias("lifecycle"),
    )


def recency_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly recency distribution with cumulative shares, the basis for the recency score thresholds."""
    return compute_value_shares(
        rfm.with_metrics(_read_spend(spark, data_dir), SIX_MONTH_SPEC),
        "recency",
        ["base_month"],
    )


def score_histograms(counts: DataFrame) -> DataFrame:
    """Aggregate ``n_rows`` per month and score combination into counts per month, ``metric`` (r, f or m) and ``score``."""
    unpivoted_df = counts.selectExpr(
        "base_month",
        "stack(3, 'r', r_score, 'f', f_score, 'm', m_score) AS (metric, score)",
        "n_rows",
    )
    return fill_missing_categories(
        unpivoted_df, ["base_month", "metric"], "score", (1, 2, 3, 4)
    ).drop("score_order")


def other_tier_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score histograms for rows that match no tier rule, to reveal gaps in the rules."""
    unmatched_df = rfm.with_scores(_read_spend(spark, data_dir)).filter(
        TIER_RULES.label() == TIER_RULES.fallback
    )
    return score_histograms(count_by(unmatched_df, "base_month", *SCORES))


def segment_score_counts(
    spend: DataFrame, members: DataFrame, spec: RfmSpec
) -> DataFrame:
    """Return ``n_rows`` per month, segment and score combination. Every RFM report is derived from this small table.

    Rows are scored before the segment join, so unlabelled customers count towards the quartiles.
    """
    scored_df = rfm.with_scores(
        select_columns(spend, SNAPSHOT_KEYS, spec.inputs), spec
    ).select(*SNAPSHOT_KEYS, *SCORES)
    counts = count_by(
        with_member_columns(scored_df, members), "base_month", "segment", *SCORES
    )
    return coalesce_if_small(materialize_summary(counts))


def build_rule_report(
    counts: DataFrame,
    rules: RuleSet,
    label_col: str,
    output_dir: str | None = None,
    totals: bool = False,
) -> DataFrame:
    """Apply ``rules`` to the output of ``segment_score_counts`` and cross-tabulate segments A to E by label per month.

    Also writes the ``rows_per_score`` and ``rows_per_<label_col>`` reports, which include unlabelled customers.
    """
    counts, resolved_dir = counts.withColumn(
        label_col, rules.label()
    ), resolve_output_dir(counts.sparkSession, output_dir, label_col)
    write_report(
        sum_counts_by(score_histograms(counts), "metric", "score"),
        resolved_dir,
        "rows_per_score",
    )
    write_report(
        sum_counts_by(counts, label_col), resolved_dir, f"rows_per_{label_col}"
    )
    return crosstab(
        filter_by_segments(counts),
        "segment",
        label_col,
        rules.labels,
        ["base_month"],
        totals,
    )


def build_tier_report(
    spend: DataFrame, members: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and share of each six-month tier per month and segment."""
    return build_rule_report(
        segment_score_counts(spend, members, SIX_MONTH_SPEC),
        TIER_RULES,
        "tier",
        output_dir,
    )


def build_lifecycle_report(
    spend: DataFrame, members: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and share of each twelve-month lifecycle class per month and segment, with totals."""
    counts = segment_score_counts(spend, members, TWELVE_MONTH_SPEC)
    return build_rule_report(
        counts, LIFECYCLE_RULES, "lifecycle", output_dir, totals=True
    )


def rfm_tier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of each segment's customers across the six-month RFM tiers."""
    return build_tier_report(
        _read_spend(spark, data_dir), _read_members(spark, data_dir), output_dir
    )


def rfm_lifecycle_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of each segment's customers across the twelve-month lifecycle classes."""
    return build_lifecycle_report(
        _read_spend(spark, data_dir), _read_members(spark, data_dir), output_dir
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between tiers across consecutive calendar months.

    A customer with several rows in a month is assigned their best tier. This leaves one row per customer
    and month, so pooled accounts do not skew the window partitions.
    """
    scored_df = rfm.with_scores(_read_spend(spark, data_dir))
    monthly_tiers_df = scored_df.groupBy(*SNAPSHOT_KEYS).agg(
        F.min(TIER_RULES.code()).alias("tier")
    )
    customer_window = Window.partitionBy("id").orderBy("month")
    transitions_df = monthly_tiers_df.withColumn(
        "month", month_index("base_month")
    ).withColumns(
        {
            "earlier_month": lag("month").over(customer_window),
            "earlier_tier": lag("tier").over(customer_window),
        }
    )
    counts = count_by(
        transitions_df.filter("month = earlier_month + 1"),
        "base_month",
        "earlier_tier",
        "tier",
    ).select(
        "base_month",
        decode_category("earlier_tier", TIER_RULES.labels).alias("from_tier"),
        decode_category("tier", TIER_RULES.labels).alias("to_tier"),
        col("n_rows").alias("n_customers"),
    )
    return with_share(counts, ["base_month", "from_tier"], "n_customers")


def compute_tenure_scores(spend: DataFrame, members: DataFrame) -> DataFrame:
    """Return every spend row with its segment, RFM metrics and scores, using membership tenure as recency."""
    spend = select_columns(
        spend, SNAPSHOT_KEYS, TENURE_SPEC.frequency, TENURE_SPEC.monetary
    )
    metrics_df = rfm.with_metrics(
        with_member_columns(spend, members, ["segment", *TENURE_SPEC.recency]),
        TENURE_SPEC,
    )
    # Materialize so that the quartile passes do not recompute the join.
    metrics_df = freeze(metrics_df.select(*SNAPSHOT_KEYS, "segment", *METRICS))
    return rfm.with_quartile_scores(metrics_df, TENURE_SPEC.ranked, ["base_month"])


def rfm_tenure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all three metrics of every snapshot row by monthly quartile, using membership tenure as recency."""
    return compute_tenure_scores(
        _read_spend(spark, data_dir), _read_members(spark, data_dir)
    ).drop("segment")


def rfm_tenure_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of each segment's customers across the six tenure-based customer types."""
    scored_df = compute_tenure_scores(
        _read_spend(spark, data_dir), _read_members(spark, data_dir)
    )
    return build_rule_report(
        count_by(scored_df, "base_month", "segment", *SCORES),
        TENURE_TYPE_RULES,
        "customer_type",
        output_dir,
    )
