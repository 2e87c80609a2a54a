import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from segmentry.operators import splits
from segmentry.operators.rebalance import oversample, smote
from segmentry.reporting import read_report
from tests.support import create_df, get_physical_plan, collect_sorted_tuples


def test_validation_quotas_use_largest_remainder_method():
    assert splits.validation_quotas({"a": 10, "b": 40}) == {"a": 2, "b": 8}
    assert splits.validation_quotas({"a": 2, "b": 2, "c": 2}) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }
    assert splits.validation_quotas({"a": 1, "b": 14}) == {"a": 0, "b": 3}
    assert splits.validation_quotas({}) == {}


def test_folds_are_balanced_within_and_across_classes():
    quotas = np.array(
        list(splits.fold_quotas({"a": 1, "b": 4, "c": 7, "d": 10}, 3).values())
    )
    assert quotas.sum(axis=1).tolist() == [1, 4, 7, 10]
    assert np.ptp(quotas, axis=1).max() == 1 and np.ptp(quotas.sum(axis=0)) == 1


def test_split_is_independent_of_row_order_and_has_no_shuffle(spark):
    df = spark.range(1_001).selectExpr(
        "id", "CASE WHEN id = 0 THEN 'lone' WHEN id < 300 THEN 'a' ELSE 'b' END AS c"
    )
    split_df = splits.with_split(df, "c")
    assert collect_sorted_tuples(split_df, "id") == collect_sorted_tuples(
        splits.with_split(df.orderBy(desc("id")).repartition(3), "c"), "id"
    )
    assert collect_sorted_tuples(split_df, "id") != collect_sorted_tuples(
        splits.with_split(df, "c", seed=1), "id"
    )
    assert "Exchange" not in get_physical_plan(split_df)
    assert splits.with_split(df.limit(0), "c").count() == 0


def test_single_row_classes_are_assigned_to_splits_and_folds():
    df = create_df("id int, c string", (1, "a"), (2, "b"))
    assert collect_sorted_tuples(splits.with_split(df, "c"), "id") == [
        (1, "a", "validation"),
        (2, "b", "train"),
    ]
    assert collect_sorted_tuples(splits.with_folds(df, "c", 3), "id") == [
        (1, "a", 0),
        (2, "b", 1),
    ]


def assert_growth_is_reported(spark, out, before, after):
    expected = [
        (segment, sum(before.segment == segment), sum(after.segment == segment))
        for segment in "ABCDE"
    ]
    assert (
        collect_sorted_tuples(read_report(spark, out, "segment_sizes"), "segment")
        == expected
    )


def test_oversampling_skips_large_and_absent_classes():
    df = create_df("id int, c string", (1, "a"), (2, "a"), (3, "b"))
    oversampled_df = oversample(df, "c", {"a": 1, "b": 3, "absent": 5})
    assert sorted(collect_sorted_tuples(oversampled_df.select("id", "is_copy"))) == [
        (1, False),
        (2, False),
        (3, False),
        (3, True),
        (3, True),
    ]


def make_edge_case_points():
    """Generate labeled points with heavy tails, many duplicates, and large values that differ only in their last digits."""
    rng = np.random.default_rng(3)
    heavy_tailed = np.round(
        rng.lognormal(8, 1.5, (900, 1)) * rng.lognormal(0, 0.4, (900, 6))
    )
    points = np.vstack(
        [heavy_tailed, np.zeros((500, 6)), 1e12 + rng.integers(0, 9, (100, 6))]
    )
    return points, np.append(rng.integers(0, 2, len(points) - 3), [2, 2, 2]).astype(
        np.int32
    )


def create_labeled_df(spark, points, labels):
    table = pa.table(
        {"label": labels, "number": np.arange(len(points)), "features": points.tolist()}
    )
    return spark.createDataFrame(table)


def test_smote_handles_tiny_classes_and_is_independent_of_partitioning():
    rows = [
        (0, 0, [0.0]),
        (1, 1, [1.0]),
        (2, 1, [2.0]),
        *((n, 2, [9.0]) for n in range(3, 9)),
    ]
    examples = create_df("id long, label int, features array<double>", *rows)
    balanced_df = smote(examples)
    synthetic_rows = balanced_df.where("synthetic").collect()
    assert [row.label for row in synthetic_rows] == [1] * 4
    assert all(
        {row.id, row.neighbour_id} == {1, 2} and 1 <= row.features[0] <= 2
        for row in synthetic_rows
    )
    assert collect_sorted_tuples(balanced_df, "id", "draw") == collect_sorted_tuples(
        smote(examples.repartition(4)), "id", "draw"
    )
