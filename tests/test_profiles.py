import numpy as np
import pandas as pd

from segmentry.operators import counts, profile
from segmentry.plans import profiles
from tests.rough_data import INFINITY, NAN
from tests.support import create_df, read_pandas, collect_sorted_tuples


def test_box_stats_match_known_values():
    rows = [("a", value) for value in (1.0, 2.0, 3.0, 4.0, 100.0, NAN)] + [
        ("b", None),
        ("b", INFINITY),
        (None, 1.0),
    ]
    stats = profile.box_stats(create_df("g string, x double", *rows), ["x"], ["g"])
    assert collect_sorted_tuples(
        profile.fill_missing_box_stats(stats, "g", "abc", ["x"]), "g"
    ) == [
        ("a", "x", 5, 1, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
        ("b", "x", 0, 2, None, None, None, None, None, 0),
        ("c", "x", 0, 0, None, None, None, None, None, 0),
    ]


def test_crosstab_with_totals_matches_pandas():
    pairs = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "x"), (None, "y"), ("b", None)]
    counts_df = counts.count_by(create_df("r string, c string", *pairs), "r", "c")
    actual = counts.crosstab(
        counts_df, "r", "c", ["y", "unused", "x"], totals=True
    ).toPandas()
    expected = pd.crosstab(*map(pd.Series, zip(*pairs[:4])), margins=True)
    assert actual.set_index(["r", "c"]).n_rows.to_dict() == expected.stack().to_dict()
    assert (
        actual.set_index(["r", "c"]).share.to_dict()
        == expected.div(expected["All"], axis=0).stack().to_dict()
    )
    assert dict(zip(actual.c, actual.c_order)) == {"y": 1, "x": 3, "All": 4}


def test_wide_crosstab_total_includes_unlisted_categories():
    df = create_df("k string, c string", ("", "B"), ("", "Z"), ("", None), (None, "A"))
    assert collect_sorted_tuples(counts.wide_crosstab(df, ["k"], "c", "BA")) == [
        ("", 1, 0, 2, 0.5, 0.0)
    ]


def test_approx_box_stats_are_within_rank_error_and_consistent(spark, data_dir):
    members = read_pandas(data_dir, "member_monthly").drop_duplicates()
    panel = read_pandas(data_dir, "spend_monthly").merge(
        members[members.segment.isin(list("ABCDE"))]
    )
    groups = dict(iter(panel.groupby(["base_month", "segment"])))
    stats = profiles.box_stats_approx(spark, data_dir).toPandas()
    assert set(zip(stats.base_month, stats.segment)) == set(groups)
    for box in stats.itertuples():
        values = groups[box.base_month, box.segment][box.feature].dropna()
        rank_error, quartiles = profiles.SKETCH_RANK_ERROR + 1 / len(values), np.array(
            [0.25, 0.5, 0.75]
        )
        low, high = (
            np.quantile(values, np.clip(quartiles + shift, 0, 1))
            for shift in (-rank_error, rank_error)
        )
        assert np.all(
            (low <= [box.q1, box.median, box.q3])
            & ([box.q1, box.median, box.q3] <= high)
        )
        inliers = values[
            values.between(
                box.q1 - 1.5 * (box.q3 - box.q1), box.q3 + 1.5 * (box.q3 - box.q1)
            )
        ]
        assert (box.n_values, box.n_outliers) == (
            len(values),
            len(values) - len(inliers),
        )
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())
