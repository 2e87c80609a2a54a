from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from segmentry.feature_sets import STATIC_FEATURE_SETS
from segmentry.operators.clustering import ScorePoints, with_metric_clusters
from segmentry.operators.rfm import METRICS, SCORES
from segmentry.plans import clusters, cohorts
from segmentry.reporting import read_report
from tests.support import create_df, read_pandas, session_setting, collect_sorted_tuples

RFM_COUNTS_SCHEMA = "r_score int, f_score int, m_score int, n_rows long"


def standardize(pdf, columns):
    values = pdf[list(columns)].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def within_cluster_sum_of_squares(points, labels):
    groups = [points[labels == cluster] for cluster in np.unique(labels)]
    return sum(len(group) * group.var(axis=0).sum() for group in groups)


def nearest_centroid_agreement(points, labels):
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    return np.mean(
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    )


def test_kmeans_matches_brute_force_optimum():
    score_counts = [
        (1, 1, 1, 900),
        (1, 2, 1, 5),
        (2, 2, 3, 40),
        (3, 1, 4, 7),
        (4, 3, 2, 60),
        (4, 4, 4, 300),
        (4, 4, 3, 1),
    ]
    points = ScorePoints.from_counts(create_df(RFM_COUNTS_SCHEMA, *score_counts))
    samples = np.repeat(points.coordinates, points.counts, axis=0)

    def compute_inertia(labels):
        sample_labels = np.repeat(labels, points.counts)
        return within_cluster_sum_of_squares(samples, sample_labels)

    assert points.cluster(3).inertia == pytest.approx(
        min(map(compute_inertia, product(range(3), repeat=len(score_counts))))
    )
    assert points.cluster(1).inertia == pytest.approx(3 * len(samples))
    assert points.cluster(7).inertia == 0


def test_fewer_points_than_clusters_yields_unnamed_singleton_clusters():
    counts_df = create_df(RFM_COUNTS_SCHEMA, (2, 1, 2, 5), (2, 2, 1, 5), (2, 4, 4, 1))
    clustered_df = ScorePoints.from_counts(counts_df).cluster().assign(counts_df)
    assert collect_sorted_tuples(
        clustered_df.select("f_score", "cluster"), "cluster"
    ) == [(4, 0), (1, 1), (2, 2)]
    assert clustered_df.where("cluster_name IS NOT NULL").count() == 0
    assert (
        ScorePoints.from_counts(create_df(RFM_COUNTS_SCHEMA))
        .cluster()
        .assign(create_df(RFM_COUNTS_SCHEMA))
        .count()
        == 0
    )


def test_five_clusters_are_named_by_rfm_profile():
    counts_df = create_df(
        RFM_COUNTS_SCHEMA,
        (4, 4, 4, 1),
        (3, 3, 4, 1),
        (3, 4, 1, 1),
        (4, 1, 1, 1),
        (1, 1, 1, 1),
    )
    assert ScorePoints.from_counts(counts_df).cluster().names() == [
        "vip",
        "loyal",
        "frequent_low_spend",
        "new",
        "churned",
    ]


def test_score_clusters_converge_and_match_elbow_curve(spark, data_dir):
    clustered_pdf = clusters.kmeans_clusters(spark, data_dir).toPandas()
    points = standardize(clustered_pdf, SCORES)
    assert len(clustered_pdf) == len(read_pandas(data_dir, "spend_monthly"))
    assert nearest_centroid_agreement(points, clustered_pdf.cluster.to_numpy()) == 1
    assert (
        clustered_pdf.groupby("cluster")[list(SCORES)]
        .mean()
        .sum(axis=1)
        .is_monotonic_decreasing
    )

    elbow_pdf = clusters.kmeans_elbow(spark, data_dir).toPandas().set_index("k")
    expected_inertia = within_cluster_sum_of_squares(
        points, clustered_pdf.cluster.to_numpy()
    )
    assert elbow_pdf.inertia[5] == pytest.approx(expected_inertia)
    assert elbow_pdf.inertia.is_monotonic_decreasing and len(elbow_pdf) == 10


def test_weights_are_applied_after_standardization(spark, data_dir):
    counts_pdf = clusters.kmeans_weighted(spark, data_dir).toPandas()
    expanded_pdf = counts_pdf.loc[counts_pdf.index.repeat(counts_pdf.n_rows)]
    weighted_scores = expanded_pdf[
        ["r_weighted", "f_weighted", "m_weighted"]
    ].to_numpy()
    np.testing.assert_allclose(
        weighted_scores, standardize(expanded_pdf, SCORES) * [0.1, 0.2, 0.7]
    )
    assert (
        nearest_centroid_agreement(weighted_scores, expanded_pdf.cluster.to_numpy())
        == 1
    )


def test_raw_metric_clusters(spark, data_dir):
    clustered_pdf = clusters.kmeans_raw_metrics(spark, data_dir).toPandas()
    assert sorted(clustered_pdf.cluster.unique()) == [0, 1, 2, 3, 4]
    assert (
        nearest_centroid_agreement(
            standardize(clustered_pdf, METRICS), clustered_pdf.cluster.to_numpy()
        )
        >= 0.99
    )
    assert clustered_pdf.groupby("cluster").monetary.mean().is_monotonic_decreasing


def test_raw_metrics_with_fewer_points_than_clusters():
    df = create_df(
        "recency int, frequency long, monetary long",
        (1, 5, 9),
        (1, 5, 9),
        (1, 7, 9),
        (None, 1, 1),
    )
    assert collect_sorted_tuples(
        with_metric_clusters(df).select("frequency", "cluster"), "cluster"
    ) == [(7, 0), (5, 1), (5, 1)]


def test_cluster_report_totals_reconcile_with_source(spark, data_dir):
    december_pdf = read_pandas(data_dir, "spend_monthly").query(
        "base_month == '201812'"
    )
    segments = december_pdf.merge(
        read_pandas(data_dir, "member_monthly").drop_duplicates()
    ).segment
    report_pdf = clusters.rfm_cluster_report(spark, data_dir).toPandas()
    assert sorted(report_pdf.window_months) == [6] * 25 + [12] * 25
    for _, window_pdf in report_pdf.groupby("window_months"):
        assert window_pdf.drop_duplicates("cluster").cluster_rows.sum() == len(
            december_pdf
        )
        assert (
            window_pdf.groupby("segment").n_rows.sum().to_dict()
            == segments.value_counts().to_dict()
        )
        np.testing.assert_allclose(
            window_pdf.groupby("cluster").share_of_cluster.sum(), 1
        )
        np.testing.assert_allclose(
            window_pdf.groupby("segment").share_of_segment.sum(), 1
        )


class TestVipCohort:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        return tmp_path_factory.mktemp("vip")

    @pytest.fixture(scope="class")
    @classmethod
    def export(cls, spark, data_dir, folder):
        month_pdf = cohorts.vip_cohort_export(spark, data_dir, str(folder)).toPandas()
        return month_pdf, pd.concat(
            map(pd.read_csv, folder.glob("vip_cohort.csv/*.csv"))
        )

    def test_export_contains_exactly_the_top_cluster(self, export):
        month_pdf, csv_pdf = export
        assert (month_pdf.exported == (month_pdf.cluster == 0)).all()
        assert month_pdf.groupby(list(SCORES)).exported.nunique().max() == 1
        exported_pdf = month_pdf[month_pdf.exported]
        assert sorted(zip(csv_pdf.id, csv_pdf.monetary)) == sorted(
            zip(exported_pdf.id, exported_pdf.monetary)
        )
        assert exported_pdf.m_score.min() == 4 and csv_pdf.segment.isna().any()

    def test_reports_contain_cluster_and_segment_shares(self, spark, folder, export):
        labeled_pdf = export[0][export[0].segment.isin(list("ABCDE"))]
        cluster_shares_pdf = read_report(
            spark, str(folder), "cluster_shares"
        ).toPandas()
        expected = pd.crosstab(
            labeled_pdf.segment, labeled_pdf.cluster, normalize="index"
        )
        np.testing.assert_allclose(
            cluster_shares_pdf.pivot(
                index="segment", columns="cluster", values="share"
            ),
            expected,
        )
        segment_shares = dict(
            collect_sorted_tuples(
                read_report(spark, str(folder), "cohort_segments").select(
                    "segment", "share"
                )
            )
        )
        assert segment_shares == pytest.approx(
            labeled_pdf[labeled_pdf.exported]
            .segment.value_counts(normalize=True)
            .to_dict()
        )

    def test_spend_profile_matches_exported_rows(self, spark, data_dir, export):
        profile_pdf = cohorts.vip_spend_profile(spark, data_dir).toPandas()
        assert len(profile_pdf) == 35
        for stats in profile_pdf.itertuples():
            values = export[1].loc[export[1].segment == stats.segment, stats.feature]
            assert (stats.n_values, stats.n_missing) == (
                values.count(),
                values.isna().sum(),
            )
            assert stats.median == pytest.approx(values.median(), nan_ok=True)

    def test_member_and_balance_profiles_match_exported_cohort(
        self, spark, data_dir, export
    ):
        members_pdf = read_pandas(data_dir, "member_monthly")
        balances_pdf = read_pandas(data_dir, "balance_monthly").sort_values("loaded_at")
        for job, source_pdf, feature in (
            (cohorts.vip_member_profile, members_pdf, "tenure_months"),
            (cohorts.vip_balance_profile, balances_pdf, "avg_bal_6m"),
        ):
            latest_pdf = source_pdf.query("base_month == '201812'").drop_duplicates(
                "id", keep="last"
            )[["id", feature]]
            expected = (
                export[1]
                .merge(latest_pdf, on="id")
                .groupby("segment")[feature]
                .median()
            )
            actual = (
                job(spark, data_dir)
                .toPandas()
                .query("feature == @feature")
                .set_index("segment")["median"]
            )
            assert actual.to_dict() == pytest.approx(expected.to_dict(), nan_ok=True)


def test_large_cohort_file_is_split_into_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "cohort.csv").write_text(
        "id,segment\n" + "".join(f"{customer_id},A\n" for customer_id in range(20_000))
    )
    (tmp_path / "features.csv").write_text(
        ",".join(["id", *STATIC_FEATURE_SETS["ab"]]) + "\n"
    )
    monkeypatch.setattr(cohorts, "profile_cohort", lambda df, *_: df)
    with session_setting("spark.sql.files.maxPartitionBytes", "40k"):
        cohort_df = cohorts.profile_cohort_files(
            spark, f"{tmp_path}/cohort.csv", f"{tmp_path}/features.csv", "ab"
        )
        partition_sizes = [
            n_rows
            for _, n_rows in collect_sorted_tuples(
                cohort_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert len(partition_sizes) > 2 and sum(partition_sizes) == 20_000
