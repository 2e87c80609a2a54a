from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr, lit

from segmentry.functions import categories, decisions, draws, months, numeric
from segmentry.functions.columns import array_literal, double_literal, finite_sql
from tests.rough_data import INFINITY, NAN
from tests.support import create_df, session_setting


def evaluate(schema, rows, expression):
    return [row[0] for row in create_df(schema, *rows).select(expression).collect()]


def test_row_min_and_sum_skip_nulls():
    schema = "a int, b int, c int"
    rows = [(None, 3, 2), (None, None, None), (2**31 - 1, 1, 0)]
    assert evaluate(schema, rows, numeric.row_min("a", "b", "c")) == [2, None, 0]
    assert evaluate(schema, rows, numeric.row_min("b")) == [3, None, 1]
    assert evaluate(schema, rows, numeric.row_sum("a", "b", "c")) == [5, 0, 2**31]


def test_clamp_zero_preserves_nulls():
    assert evaluate("x long", [(-4,), (3,), (None,)], numeric.clamp_zero("x")) == [
        0,
        3,
        None,
    ]


def test_safe_div_and_finite_ratio_handle_nulls_differently():
    pairs = [(6, 3), (6, 0), (None, 0), (None, 3), (6, None)]
    assert evaluate("a long, b long", pairs, numeric.safe_div("a", "b")) == [
        2,
        0,
        0,
        None,
        None,
    ]
    assert evaluate("a long, b long", pairs, numeric.finite_ratio("a", "b")) == [
        2,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(
        "a double, b double",
        [(NAN, 1.0), (INFINITY, 1.0)],
        numeric.finite_ratio("a", "b"),
    ) == [0, 0]


def test_non_finite_values_become_null_with_special_characters_in_column_name():
    column_name = "이용 금액.R6M"
    rows = [(NAN,), (INFINITY,), (-INFINITY,), (None,), (-1.5,)]
    for expression in (
        numeric.finite_or_null(column_name),
        expr(finite_sql(column_name)),
    ):
        assert evaluate(f"`{column_name}` double", rows, expression) == [
            None,
            None,
            None,
            None,
            -1.5,
        ]


def test_metrics_round_half_to_even():
    assert evaluate(
        "x double", [(0.03125,), (0.09375,)], numeric.round_metric("x")
    ) == [0.0312, 0.0938]


@pytest.mark.parametrize("value", [0.1 + 0.2, -1e-300, 5e22, None])
def test_literals_preserve_full_precision(spark, value):
    row = (
        spark.range(1)
        .select(expr(double_literal(value)), array_literal([value], "double")[0])
        .first()
    )
    assert list(row) == [value, value]


def test_categories_match_exactly():
    rows = [("b",), ("b ",), ("B",), (None,)]
    assert evaluate("t string", rows, categories.membership_flag("t", ["a", "b"])) == [
        1,
        0,
        0,
        0,
    ]
    assert evaluate("t string", rows, categories.lookup("t", {"b": 2**40})) == [
        2**40,
        None,
        None,
        None,
    ]
    assert evaluate("t string", rows, categories.encode_category("t", ["a", "b"])) == [
        1,
        None,
        None,
        None,
    ]
    assert evaluate(
        "c int", [(1,), (-1,), (2,), (None,)], categories.decode_category("c", "ab")
    ) == ["b", None, None, None]


def test_month_prefix_and_index_parsing():
    file_names = [("201812_a",), ("201900_a",), ("20181",), ("２０１８１２",)]
    assert evaluate("n string", file_names, months.extract_month_prefix("n")) == [
        "201812",
        None,
        None,
        None,
    ]
    month_strings = [("201812",), ("201901",), ("201812\n",)]
    december, january, invalid = evaluate(
        "m string", month_strings, months.month_index("m")
    )
    assert (january - december, invalid) == (1, None)


def test_utc_month_ignores_session_time_zone():
    year_end_rows = [(datetime(2018, 12, 31, 23, 59, tzinfo=UTC),)]
    with session_setting("spark.sql.session.timeZone", "Asia/Seoul"):
        assert evaluate("at timestamp", year_end_rows, months.utc_month("at")) == [
            "201812"
        ]


def test_random_fraction_is_uniform_and_uncorrelated_across_salts(spark):
    samples_pdf = (
        spark.range(20_000)
        .select(*(draws.random_fraction(42, salt, "id").alias(salt) for salt in "ab"))
        .toPandas()
    )
    assert 0 <= samples_pdf.a.min() and samples_pdf.a.max() < 1
    assert samples_pdf.a.quantile([0.1, 0.5, 0.9]).tolist() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.02
    )
    assert abs(samples_pdf.a.corr(samples_pdf.b)) < 0.03


@pytest.mark.parametrize(
    ("thresholds", "expected"),
    [((0.6, 0.3, 0.1), 1), ((0.9, 0.9, 0.9), 0), ((0.5, 0.1, 0.1), 0)],
)
def test_argmax_applies_per_class_thresholds(thresholds, expected):
    prediction = decisions.argmax_with_thresholds("p", thresholds)
    assert evaluate("p array<double>", [([0.5, 0.3, 0.2],)], prediction) == [expected]


def test_ties_resolve_to_lowest_class_index():
    rows = [([0.2, 0.4, 0.4 + 1e-15],), ([0.4, 0.2, 0.4],)]
    assert evaluate("p array<double>", rows, decisions.most_probable("p")) == [2, 0]
    assert evaluate("p array<double>", rows, decisions.soft_vote("p", 3)) == [1, 0]
    assert evaluate(
        "p array<double>", rows, decisions.argmax_excluding("p", lit(0))
    ) == [2, 2]
    votes = [(2, 1, 1), (0, 1, 1), (2, 1, 0)]
    assert evaluate(
        "a int, b int, c int", votes, decisions.hard_vote("abc", [3, 2, 1], 3)
    ) == [1, 0, 2]


def test_resolve_segment_code_follows_stage_precedence():
    stage_predictions = [
        (4, 0, 2),
        (0, 1, 3),
        (0, None, 3),
        (0, None, None),
        (1, 0, 2),
        (None, 7, 1),
    ]
    assert evaluate(
        "e int, ab int, cd int",
        stage_predictions,
        decisions.resolve_segment_code("e", "ab", "cd"),
    ) == [4, 1, 3, -1, 0, -1]
