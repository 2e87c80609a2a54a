"""K-means clustering on RFM scores and raw RFM metrics.

Three scores from 1 to 4 give at most 64 distinct points. Spark aggregates the table to those points and their row
counts in one pass, and weighted k-means on them has the same objective as k-means on all rows. Restarts and elbow
curves therefore need no extra Spark jobs. Raw metrics have unbounded cardinality and are clustered with MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, get, lit

from segmentry.functions.categories import encode_category, decode_category
from segmentry.functions.columns import array_literal
from segmentry.functions.draws import DEFAULT_SEED
from segmentry.operators.counts import count_by
from segmentry.operators.materialize import collect_small, freeze
from segmentry.operators.rfm import METRICS, SCORES
from segmentry.operators.scaling import Scaler

EQUAL_WEIGHTS = (1, 1, 1)
SPEND_WEIGHTS = (0.1, 0.2, 0.7)
N_CLUSTERS = 5

_N_INIT = 40
_MAX_ITERATIONS = 300
_N_SCORE_LEVELS = 4


@dataclass(frozen=True)
class ScorePoints:
    """Distinct RFM score triples with their row counts and standardized, weighted coordinates."""

    triples: np.ndarray
    counts: np.ndarray
    coordinates: np.ndarray
    weights: Sequence[float]

    @classmethod
    def from_rows(
        cls, scored_df: DataFrame, weights: Sequence[float] = EQUAL_WEIGHTS
    ) -> ScorePoints:
        """Build the points by counting the rows per score triple."""
        return cls.from_counts(count_by(scored_df, *SCORES), weights)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, weights: Sequence[float] = EQUAL_WEIGHTS
    ) -> ScorePoints:
        """Build the points from pre-aggregated ``n_rows`` per triple. Triples with a null score are dropped."""
        rows = sorted(
            collect_small(counts_df.select(*SCORES, "n_rows").dropna(), "score triples")
        )
        table = np.array(rows, dtype=np.int64).reshape(-1, 4)
        triples, n_rows = table[:, :3], table[:, 3]
        if np.any((triples < 1) | (triples > _N_SCORE_LEVELS)):
            raise ValueError(f"scores must lie between 1 and {_N_SCORE_LEVELS}")
        total = max(n_rows.sum(), 1)
        centered = triples - n_rows @ triples / total
        stddevs = np.sqrt(n_rows @ centered**2 / total)
        return cls(
            triples,
            n_rows,
            centered / np.where(stddevs > 0, stddevs, 1) * weights,
            weights,
        )

    def cluster(self, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED) -> ScoreClusters:
        """Return the k-means run with the lowest inertia, or one cluster per point given at most ``k`` points."""
        if len(self.counts) <= k:
            return ScoreClusters(
                self, self._best_first(np.arange(len(self.counts))), inertia=0.0
            )
        rng = np.random.default_rng(seed)
        runs = (
            _run_weighted_kmeans(self.coordinates, self.counts, k, rng)
            for _ in range(_N_INIT)
        )
        inertia, labels = min(runs, key=lambda run: run[0])
        return ScoreClusters(self, self._best_first(labels), inertia)

    def mean_scores(self, point_mask: np.ndarray) -> list[Fraction]:
        """Return the count-weighted mean R, F and M scores of the selected points, as fractions so ties are exact."""
        n_rows = self.counts[point_mask]
        return [
            Fraction(int(total), int(n_rows.sum()))
            for total in n_rows @ self.triples[point_mask]
        ]

    def _best_first(self, labels: np.ndarray) -> np.ndarray:
        """Relabel clusters by descending weighted mean score, because k-means labels are arbitrary."""

        def sort_key(cluster: int) -> tuple[Fraction, ...]:
            means = self.mean_scores(labels == cluster)
            return (
                sum(Fraction(str(w)) * mean for w, mean in zip(self.weights, means)),
                means[2],
                means[1],
            )

        ranking = sorted(set(labels.tolist()), key=sort_key, reverse=True)
        return np.array([ranking.index(cluster) for cluster in labels], dtype=np.int32)


@dataclass(frozen=True)
class ScoreClusters:
    """The cluster label of each score point (0 is the most valuable) and the inertia over all rows."""

    points: ScorePoints
    membership: np.ndarray
    inertia: float

    def __len__(self) -> int:
        return len(set(self.membership.tolist()))

    def names(self) -> list[str | None]:
        """Derive marketing segment names from the cluster profiles. Names are ``None`` unless there are 5 clusters."""
        if len(self) != N_CLUSTERS:
            return [None] * len(self)
        mid_tier_means = {
            cluster: self.points.mean_scores(self.membership == cluster)
            for cluster in (1, 2, 3)
        }
        loyal_cluster = max(
            mid_tier_means, key=lambda cluster: mid_tier_means[cluster][2]
        )
        del mid_tier_means[loyal_cluster]
        new_cluster = max(
            mid_tier_means,
            key=lambda cluster: mid_tier_means[cluster][0] - mid_tier_means[cluster][1],
        )
        cluster_names = {
            0: "vip",
            loyal_cluster: "loyal",
            new_cluster: "new",
            4: "churned",
        }
        return [
            cluster_names.get(cluster, "frequent_low_spend")
            for cluster in range(N_CLUSTERS)
        ]

    def assign(
        self, scored_df: DataFrame, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``cluster`` and ``cluster_name`` via a 64-entry lookup table. Both are null for unseen triples."""
        lookup_table = np.full((_N_SCORE_LEVELS,) * 3, None)
        lookup_table[tuple(self.points.triples.T - 1)] = self.membership.tolist()
        flat_index = expr(
            f"((r_score - 1) * {_N_SCORE_LEVELS} + f_score - 1) * {_N_SCORE_LEVELS} + m_score - 1"
        )
        clustered_df = scored_df.withColumn(
            "cluster", get(array_literal(lookup_table.ravel(), "int"), flat_index)
        )
        return clustered_df.withColumn(
            "cluster_name", decode_category("cluster", names or self.names())
        )

    def point_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per score triple with its ``n_rows``, weighted coordinates and ``cluster``."""
        points = self.points
        columns = {
            **dict(zip(SCORES, points.triples.T.astype(np.int32))),
            "n_rows": points.counts,
            **dict(
                zip(("r_weighted", "f_weighted", "m_weighted"), points.coordinates.T)
            ),
            "cluster": self.membership,
        }
        return spark.createDataFrame(pa.table(columns))


def _run_weighted_kmeans(
    points: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the inertia and labels.

    The inertia is infinite if a cluster becomes empty or the run does not converge.
    """

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    seed_indices = [rng.choice(len(points), p=counts / counts.sum())]
    while len(seed_indices) < k:
        sampling_weights = counts * squared_distances(points[seed_indices]).min(axis=1)
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )

    labels = squared_distances(points[seed_indices]).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        member_weights = (labels == np.arange(k)[:, None]) * counts
        if not member_weights.any(axis=1).all():
            break
        distances = squared_distances(
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(distances.argmin(axis=1), labels):
            return float(counts @ distances.min(axis=1)), labels
        labels = distances.argmin(axis=1)
    return np.inf, labels


def with_metric_clusters(
    metrics_df: DataFrame, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``cluster`` by running k-means on the standardized raw metrics. Rows with a null metric are dropped.

    Clusters are numbered by descending mean monetary value, then frequency, then ascending recency. MLlib fits
    deduplicated points weighted by row count, so the many inactive customers add almost no cost.
    """
    metrics_df = metrics_df.dropna(subset=list(METRICS))
    scaler = Scaler.fit(metrics_df, METRICS)
    points_df = freeze(count_by(metrics_df, *METRICS).sortWithinPartitions(*METRICS))
    n_clusters = min(k, points_df.count())
    if n_clusters < 2:
        return metrics_df.withColumn("cluster", lit(0))

    vector = array_to_vector(
        array(*(expr(scaler.scaled(metric, metric)) for metric in METRICS))
    )
    points_df = points_df.withColumn("_vector", vector)
    mean_exprs = [
        expr(f"sum(double({metric}) * n_rows) / sum(n_rows) AS {metric}")
        for metric in METRICS
    ]
    kmeans = KMeans(
        featuresCol="_vector",
        predictionCol="cluster",
        weightCol="n_rows",
        k=n_clusters,
        initSteps=4,
    )
    for attempt in range(_N_INIT):
        model = (
            kmeans.setMaxIter(_MAX_ITERATIONS).setSeed(seed + attempt).fit(points_df)
        )
        profiles = collect_small(
            model.transform(points_df).groupBy("cluster").agg(*mean_exprs), "clusters"
        )
        if len(profiles) == n_clusters:
            ranking = [
                p.cluster
                for p in sorted(
                    profiles, key=lambda p: (-p.monetary, -p.frequency, p.recency)
                )
            ]
            clustered_df = model.transform(metrics_df.withColumn("_vector", vector))
            return clustered_df.withColumn(
                "cluster", encode_category("cluster", ranking)
            ).drop("_vector")
    raise RuntimeError(f"k-means left a cluster empty in each of {_N_INIT} attempts")
