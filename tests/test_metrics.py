import numpy as np
import pytest

from segmentry.operators import metrics
from segmentry.plans import evaluation
from tests.support import create_df, get_physical_plan, collect_sorted_tuples


def test_f1_averages_for_majority_class_baseline():
    confusion_df = metrics.confusion_counts(
        create_df("label int, prediction int", (0, 0), (0, 0), (0, 0), (1, 0))
    )
    assert tuple(metrics.f1_averages(confusion_df).first()) == pytest.approx(
        (4, 3 / 7, 3 / 4, 9 / 14)
    )
    assert collect_sorted_tuples(metrics.class_metrics(confusion_df), "label")[1] == (
        1,
        1,
        0,
        0,
        0.0,
        0.0,
        0.0,
    )


def test_conversion_candidates_push_down_filter_and_limit_before_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(evaluation.conversion_candidates(spark, tiny_dir))
    assert "row_number(), 100, Partial" in plan and "EqualTo(model,boost)" in plan
