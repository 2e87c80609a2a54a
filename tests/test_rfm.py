from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from segmentry.operators import rfm
from segmentry.operators.rules import LIFECYCLE_RULES, TENURE_TYPE_RULES, TIER_RULES
from segmentry.plans import rfm as jobs
from segmentry.reporting import read_report
from tests.support import create_df, get_physical_plan, collect_sorted_tuples

SPEC = rfm.RfmSpec(["months"], ["uses"], ["paid", "refunded"])


def create_snapshots_df(values):
    rows = (("201807", 0, value, value + 4, -4) for value in values)
    return create_df(
        "base_month string, months int, uses long, paid long, refunded long", *rows
    )


def test_recency_score_thresholds():
    recency_df = create_df(
        "recency double",
        *((value,) for value in (0.0, 1.0, 2.0, 8.0, 9.0, -1.0, 2.5, None)),
    )
    assert [row[0] for row in recency_df.select(rfm.recency_score()).collect()] == [
        4,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("by", [["base_month"], []])
def test_scores_with_ties_match_pandas_qcut(by):
    values = [0, 1, 1, 1, 2, 2, 2, 3, 3, 5, 8, 9]
    scored = (
        rfm.with_scores(create_snapshots_df(values), SPEC, by, strict=True)
        .orderBy("uses")
        .toPandas()
    )
    assert (
        scored.f_score.tolist()
        == scored.m_score.tolist()
        == list(pd.qcut(values, 4, labels=[1, 2, 3, 4]))
    )


def test_duplicate_quartiles_skip_scores_or_raise_when_strict():
    df = create_snapshots_df([-10, 0, 0, 0, 5])
    assert collect_sorted_tuples(
        rfm.with_scores(df, SPEC).select("monetary", "m_score"), "monetary"
    ) == [(0, 1)] * 4 + [(5, 4)]
    with pytest.raises(ValueError, match="coincide"):
        rfm.with_scores(df, SPEC, strict=True)


def test_fitted_scorer_scores_new_rows_against_reference_population():
    scorer = rfm.FrozenScorer.from_document(
        rfm.FrozenScorer.fit(
            create_snapshots_df([0, 10, 20, 30, 40]), SPEC
        ).to_document()
    )
    assert collect_sorted_tuples(
        scorer.transform(create_snapshots_df([10, 11, 999])).select("f_score")
    ) == [(1,), (2,), (4,)]
    assert (
        rfm.FrozenScorer.fit(create_snapshots_df([]), SPEC)
        .transform(create_snapshots_df([1]))
        .first()
        .f_score
        is None
    )


@pytest.mark.parametrize(
    ("rules", "cells"),
    [
        (TIER_RULES, [1, 3, 8, 8, 4, 22, 6, 12]),
        (LIFECYCLE_RULES, [1, 5, 18, 2, 9, 14, 3, 12]),
        (TENURE_TYPE_RULES, [2, 14, 8, 4, 19, 17]),
    ],
)
def test_label_counts_across_all_64_score_combinations(rules, cells):
    scores_df = create_df(
        "r_score int, f_score int, m_score int", *product(range(1, 5), repeat=3)
    )
    label_counts = Counter(row[0] for row in scores_df.select(rules.label()).collect())
    assert [label_counts[label] for label in rules.labels] == cells


def test_reports_raise_on_missing_columns(spark, tiny_dir):
    spend_df = spark.read.parquet(f"{tiny_dir}/spend_monthly.parquet")
    with pytest.raises(ValueError, match="amt_cash_r12m"):
        jobs.build_lifecycle_report(spend_df.drop("amt_cash_r12m"), spend_df)
    with pytest.raises(ValueError, match="segment"):
        jobs.build_tier_report(spend_df, spend_df)


def test_reports_count_all_rows_per_score_and_label(spark, tiny_dir, out):
    labels = jobs.rfm_labels(spark, tiny_dir).toPandas()
    for job, name, period in (
        (jobs.rfm_tier_report, "tier", "6m"),
        (jobs.rfm_lifecycle_report, "lifecycle", "12m"),
    ):
        job(spark, tiny_dir, out)
        assert (
            dict(collect_sorted_tuples(read_report(spark, out, f"rows_per_{name}")))
            == labels[name].value_counts().to_dict()
        )
        expected = Counter(
            pair
            for triple in labels[f"scores_{period}"]
            for pair in zip("rfm", map(int, triple))
        )
        actual = {
            (metric, score): n_rows
            for metric, score, n_rows in collect_sorted_tuples(
                read_report(spark, out, "rows_per_score")
            )
        }
        assert len(actual) == 12 and Counter(actual) == expected


def test_approx_scores_are_within_rank_error(spark, data_dir):
    for _, month_pdf in (
        jobs.rfm_scores_approx(spark, data_dir).toPandas().groupby("base_month")
    ):
        rank_error, quartiles = jobs.SKETCH_RANK_ERROR + 1 / len(month_pdf), np.array(
            [0.25, 0.5, 0.75]
        )
        for metric, score_col in rfm.SIX_MONTH_SPEC.ranked.items():
            values = month_pdf[metric].to_numpy()
            low, high = (
                np.quantile(values, np.clip(quartiles + shift, 0, 1))
                for shift in (-rank_error, rank_error)
            )
            assert (
                month_pdf[score_col]
                .between(
                    1 + np.searchsorted(high, values), 1 + np.searchsorted(low, values)
                )
                .all()
            )


def test_scoring_plan_prunes_columns_and_has_no_shuffle_or_python_udf(spark, tiny_dir):
    plan = get_physical_plan(jobs.rfm_scores(spark, tiny_dir))
    assert (
        "hashpartitioning" not in plan and "r12m" not in plan and "Python" not in plan
    )
