"""Tests for quantiles, ranking and joins, with thresholds lowered so small inputs exercise the large-table code paths."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from segmentry.operators import materialize, reshape
from segmentry.operators.joins import find_hot_keys, get_latest_per_key, lookup_join
from segmentry.operators.quantiles import (
    exact_quantiles,
    order_statistics,
    approx_quantiles,
)
from segmentry.operators.ranking import with_row_index, top_n_per_group
from tests.rough_data import INFINITY, NAN
from tests.support import (
    create_df,
    get_physical_plan,
    session_setting,
    collect_sorted_tuples,
)

_FLOAT_STRATEGY = (
    st.none()
    | st.floats(-1e300, 1e300)
    | st.sampled_from([0.0, -0.0, 1.0, NAN, INFINITY, 5e-324])
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), _FLOAT_STRATEGY), min_size=12, max_size=60
    )
)
def test_exact_quantiles_match_numpy(rows):
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    actual = exact_quantiles(
        create_df("g string, x double", *rows), ["x"], ["g"], probabilities
    ).collect()
    finite_pdf = pd.DataFrame(
        [row for row in rows if row[1] is not None and np.isfinite(row[1])],
        columns=["g", "x"],
    )
    expected = {
        group: pytest.approx(np.quantile(values, probabilities))
        for group, values in finite_pdf.groupby("g").x
    }
    assert {row.g: row.quantiles for row in actual} == expected


def test_order_statistics_refine_oversized_buckets(spark):
    rng = np.random.default_rng(0)
    groups = {
        "closer than doubles can tell": 2**62 + rng.integers(0, 3_000, 6_000),
        "a third are equal": np.concatenate(
            [np.full(2_000, 10**6), 10**6 + rng.integers(-999, 999, 4_000)]
        ),
        "whole range": np.append(
            rng.integers(-(2**63), 2**63 - 1, 5_998), [-(2**63), 2**63 - 1]
        ),
    }
    values_df = spark.createDataFrame(pd.DataFrame(groups).melt(var_name="g"))
    result_df = order_statistics(
        values_df, ["g"], "array(0, 17, n_values DIV 2, n_values - 1)", sortable_rows=3
    )
    for row in result_df.collect():
        assert row.by_rank == {
            rank: np.sort(groups[row.g])[rank] for rank in (0, 17, 3_000, 5_999)
        }
    assert result_df.count() == 3


def test_exact_quantiles_when_group_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(materialize, "SMALL_ROWS", 10)
    df = spark.range(2_020).selectExpr("id % 20 AS g", "1000 + id DIV 20 AS x")
    assert [row.quantiles for row in exact_quantiles(df, ["x"], ["g"]).collect()] == [
        [1025, 1050, 1075]
    ] * 20


def test_approx_quantiles_stay_within_rank_error(spark):
    result = approx_quantiles(
        spark.range(100_000, numPartitions=7), ["id"], rank_error=0.01
    ).first()
    assert result.n_values == 100_000
    assert result.quantiles == pytest.approx([25_000, 50_000, 75_000], abs=1_000)


def test_broadcast_and_collect_respect_row_limit(spark, monkeypatch):
    monkeypatch.setattr(materialize, "SMALL_ROWS", 10)
    with session_setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        small_df, large_df = (
            spark.range(99).join(materialize.broadcast_if_small(spark.range(n)), "id")
            for n in (10, 11)
        )
        assert "Broadcast" in get_physical_plan(
            small_df
        ) and "Broadcast" not in get_physical_plan(large_df)
        assert (small_df.count(), large_df.count()) == (10, 11)
    with pytest.raises(ValueError, match="more than 10 things"):
        materialize.collect_small(spark.range(11), "things")


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(3_000).selectExpr("id", "if(id % 10 = 0, 'rare', 'common') AS g")
    with session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        indexed_pdf = (
            with_row_index(df, ["g"], [desc("id")], "n")
            .toPandas()
            .sort_values("id", ascending=False)
        )
    assert indexed_pdf.n.tolist() == indexed_pdf.groupby("g").cumcount().tolist()
    assert len(indexed_pdf) == 3_000


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group(spark, limit):
    top_df = top_n_per_group(
        spark.range(4_000).selectExpr("id", "id % 2 AS g"), ["g"], [desc("id")], limit
    )
    assert collect_sorted_tuples(
        top_df.where("g = 1").select("place", "id"), "place"
    ) == [(n + 1, 3_999 - 2 * n) for n in range(limit)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    fact_df = spark.range(9_000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_dfs = [
        spark.range(0, 5_000, step).selectExpr("id AS k", f"-id AS v{step}")
        for step in (1, 7)
    ]
    assert [
        row.k
        for row in find_hot_keys(fact_df.dropna(), ["k"], rows_per_salt=250).collect()
    ] == [7]
    with session_setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        with session_setting("spark.sql.adaptive.enabled", "false"):
            salted_df = lookup_join(fact_df, lookup_dfs, ["k"], how, rows_per_salt=250)
            assert collect_sorted_tuples(salted_df, "k") == collect_sorted_tuples(
                fact_df.join(lookup_dfs[0], "k", how).join(lookup_dfs[1], "k", how), "k"
            )
            partition_pdf = salted_df.select(
                "k", spark_partition_id().alias("task")
            ).toPandas()
    assert partition_pdf[partition_pdf.k == 7].task.value_counts().max() <= 1_000


def test_lookup_join_does_not_auto_broadcast_feature_vectors(spark):
    vectors_df = spark.range(9).selectExpr(
        "id", "array_repeat(double(id), 200) AS features"
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(9), [vectors_df], ["id"], "inner")
    )


def test_lookup_join_rejects_duplicate_column_names():
    fact_df = create_df("k int, amount int", (1, 2))
    with pytest.raises(ValueError, match="amount"):
        lookup_join(fact_df, [fact_df.withColumnRenamed("amount", "Amount")], ["k"])


def test_get_latest_per_key_preserves_nulls():
    versions_df = create_df(
        "v int, k int, x int", (1, 1, 5), (2, 1, None), (2, 1, None), (1, 2, 7)
    )
    assert collect_sorted_tuples(
        get_latest_per_key(versions_df, ["k"], ["v"]), "k"
    ) == [(2, 1, None), (1, 2, 7)]


def test_stack_unions_by_name_and_widens_types():
    dfs = [
        create_df("id int, a long", (1, 2)),
        create_df("b string, a double, id int", ("x", 0.5, 2)),
        create_df("id int", (3,)),
    ]
    for ordered_dfs in (dfs, dfs[::-1]):
        union_df = reshape.stack(ordered_dfs).select("id", "a", "b")
        assert dict(union_df.dtypes)["a"] == "double"
        assert collect_sorted_tuples(union_df, "id") == [
            (1, 2.0, None),
            (2, 0.5, "x"),
            (3, None, None),
        ]


def test_select_deduplicate_and_cast_columns():
    df = create_df("a int, b boolean, c int", (2, True, 3), (1, False, 4))
    assert reshape.select_columns(df, ["c", "a"], ["a", "b"]).columns == ["c", "a", "b"]
    assert collect_sorted_tuples(
        reshape.drop_repeated_columns(df.toDF("a", "b", "a")), "a"
    ) == [(1, False), (2, True)]
    assert collect_sorted_tuples(
        reshape.preview(reshape.cast_columns(df, {"b": "int", "c": "string"}), ["a"], 1)
    ) == [(1, 0, "4")]
    with pytest.raises(ValueError, match="x, y"):
        reshape.select_columns(df, ["x", "a", "y"])
