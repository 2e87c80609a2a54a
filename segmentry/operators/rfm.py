"""Recency, frequency and monetary value (RFM) metrics and their scores from 1 to 4."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from segmentry.functions.columns import double_literal, quoted
from segmentry.functions.numeric import clamp_zero, row_min, row_sum
from segmentry.operators.materialize import broadcast_if_small, collect_small
from segmentry.operators.quantiles import exact_quantiles, compute_quartiles
from segmentry.operators.reshape import with_feature_names, require_columns
from segmentry.sources.schemas import (
    FREQUENCY_PRODUCTS,
    RECENCY_COLUMNS,
    MONETARY_PRODUCTS,
)

METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")


@dataclass(frozen=True)
class RfmSpec:
    """Source columns for each RFM metric. Recency is the minimum of its columns; the other two are sums.

    Recency is scored with fixed thresholds in months, unless ``recency_by_quartile`` is set.
    """

    recency: Sequence[str]
    frequency: Sequence[str]
    monetary: Sequence[str]
    recency_by_quartile: bool = False

    @property
    def inputs(self) -> list[str]:
        """The distinct input columns required to compute the metrics."""
        return list(dict.fromkeys((*self.recency, *self.frequency, *self.monetary)))

    @property
    def ranked(self) -> dict[str, str]:
        """A mapping from each quartile-scored metric to its score column name."""
        return dict(list(zip(METRICS, SCORES))[0 if self.recency_by_quartile else 1 :])

    def raw_metrics(self) -> tuple[Column, Column, Column]:
        """Return the recency, frequency and monetary expressions. Refunds can make the sums negative."""
        return row_min(*self.recency), row_sum(*self.frequency), row_sum(*self.monetary)


def build_usage_spec(months: int) -> RfmSpec:
    """Build a spec from months since last card use, and transactions and spend over the last ``months`` months."""
    return RfmSpec(
        recency=RECENCY_COLUMNS,
        frequency=tuple(f"cnt_{product}_r{months}m" for product in FREQUENCY_PRODUCTS),
        monetary=tuple(f"amt_{product}_r{months}m" for product in MONETARY_PRODUCTS),
    )


SIX_MONTH_SPEC = build_usage_spec(6)
TWELVE_MONTH_SPEC = build_usage_spec(12)
# Longer tenure scores higher. Frequency deliberately adds an amount to a count, which ranks instalment
# users above all other customers.
TENURE_SPEC = RfmSpec(
    ("tenure_months",),
    ("cnt_credit_r6m", "amt_inst_r6m"),
    SIX_MONTH_SPEC.monetary,
    recency_by_quartile=True,
)


def with_metrics(df: DataFrame, spec: RfmSpec) -> DataFrame:
    """Add the ``recency``, ``frequency`` and ``monetary`` columns used for scoring, clamping negative sums to 0."""
    require_columns(df, spec.inputs)
    recency, frequency, monetary = spec.raw_metrics()
    return df.withColumns(
        dict(zip(METRICS, (recency, clamp_zero(frequency), clamp_zero(monetary))))
    )


def recency_score(recency_col: str = "recency") -> Column:
    """Score recency: 4 for use this month, 3 for last month, 2 for two to eight months ago, and 1 otherwise."""
    recency_col = quoted(recency_col)
    return expr(
        f"CASE WHEN {recency_col} = 0 THEN 4 WHEN {recency_col} = 1 THEN 3"
        f" WHEN {recency_col} IN (2, 3, 4, 5, 6, 7, 8) THEN 2 ELSE 1 END"
    )


def _quartile_score(metric: str, edges: Sequence[str]) -> Column:
    """Return 1 plus the number of edges strictly below the value. Unlike ``ntile``, ties get the same score."""
    return expr(
        " + ".join(["1", *(f"int({quoted(metric)} > {edge})" for edge in edges)])
    )


def with_quartile_scores(
    df: DataFrame,
    score_cols: Mapping[str, str],
    by: Sequence[str],
    rank_error: float | None = None,
) -> DataFrame:
    """Score metrics against the quartiles of each ``by`` group. ``score_cols`` maps metrics to output columns.

    All metrics share the same table scans, and the input rows are never shuffled.
    """
    edge_exprs = (
        f"max(if(slot = {slot}, quantiles, NULL)) AS _edges{slot}"
        for slot in range(len(score_cols))
    )
    edges_df = (
        compute_quartiles(df, list(score_cols), by, rank_error)
        .groupBy(*by)
        .agg(*map(expr, edge_exprs))
    )
    scored_df = df.join(broadcast_if_small(edges_df), list(by), "left").withColumns(
        {
            score_col: _quartile_score(metric, [f"_edges{slot}[{i}]" for i in range(3)])
            for slot, (metric, score_col) in enumerate(score_cols.items())
        }
    )
    return scored_df.select(
        *map(quoted, dict.fromkeys((*df.columns, *score_cols.values())))
    )


def with_scores(
    df: DataFrame,
    spec: RfmSpec = SIX_MONTH_SPEC,
    by: Sequence[str] = ("base_month",),
    rank_error: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add the RFM metrics and ``r_score``, ``f_score`` and ``m_score``, using the quartiles of each ``by`` group.

    Quartiles are exact unless ``rank_error`` is set. If a quartile equals another quartile, the minimum or the
    maximum, a score bin is empty or holds a single value; ``strict`` raises ``ValueError`` in that case instead.
    """
    metrics_df = with_metrics(df, spec)
    require_columns(metrics_df, by)
    if strict:
        _require_distinct_edges(metrics_df, list(spec.ranked), by)
    if not by:
        return FrozenScorer.fit(df, spec).transform(df)
    if not spec.recency_by_quartile:
        metrics_df = metrics_df.withColumn("r_score", recency_score())
    return with_quartile_scores(metrics_df, spec.ranked, by, rank_error)


def _require_distinct_edges(
    metrics_df: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> None:
    edges_df = with_feature_names(
        exact_quantiles(metrics_df, metrics, by, (0.0, 0.25, 0.5, 0.75, 1.0)), metrics
    )
    invalid_row = edges_df.filter(
        "size(array_distinct(quantiles)) < size(quantiles)"
    ).first()
    if invalid_row is not None:
        raise ValueError(f"quartile edges coincide: {invalid_row.asDict()}")


@dataclass(frozen=True)
class FrozenScorer:
    """RFM scorer that uses the quartiles of a fixed reference population, so scores on new data stay comparable."""

    spec: RfmSpec
    edges: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, reference_df: DataFrame, spec: RfmSpec, empty_edge: float | None = None
    ) -> FrozenScorer:
        """Fit exact quartiles on ``reference_df``. A metric with no values uses ``empty_edge`` for all three."""
        metrics = list(spec.ranked)
        quantile_rows = collect_small(
            exact_quantiles(with_metrics(reference_df, spec), metrics), "metrics"
        )
        edges = {metrics[row.slot]: row.quantiles for row in quantile_rows}
        return cls(
            spec, {metric: edges.get(metric, [empty_edge] * 3) for metric in metrics}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the metrics and scores. This is only a projection, so it also works on streaming DataFrames."""
        score_exprs = {"r_score": recency_score()}
        for metric, score_col in self.spec.ranked.items():
            score_exprs[score_col] = _quartile_score(
                metric, [double_literal(edge) for edge in self.edges[metric]]
            )
        return with_metrics(df, self.spec).withColumns(score_exprs)

    def to_document(self) -> dict:
        """Serialize the scorer to a JSON-compatible dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping) -> FrozenScorer:
        """Deserialize a scorer from the output of ``to_document``."""
        return cls(RfmSpec(**document["spec"]), document["edges"])
