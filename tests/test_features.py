import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from segmentry.feature_sets import resolve_feature_set
from segmentry.operators import encoding
from segmentry.operators.bands import map_bands
from segmentry.operators.encoding import LabelEncoder
from segmentry.operators.imputation import Imputer
from segmentry.operators.preparation import Preparation
from segmentry.operators.scaling import Scaler
from segmentry.segments import with_segment_label
from tests.rough_data import INFINITY, NAN
from tests.support import create_df, read_pandas, collect_sorted_tuples


def test_feature_set_sizes_column_order_and_validation(tiny_dir):
    columns = list(read_pandas(tiny_dir, "train_features"))
    expected_sizes = {
        "base": 219,
        "ab": 30,
        "cde": 26,
        "broad": 45,
        "e": 78,
        "cd_base": 59,
        "cd": 17,
    }
    assert {
        name: len(resolve_feature_set(name, columns)) for name in expected_sizes
    } == expected_sizes
    assert resolve_feature_set("e", columns) == sorted(
        resolve_feature_set("e", columns), key=columns.index
    )
    assert resolve_feature_set("cd", columns)[-2:] == [
        "paid_to_billed",
        "lump_to_balance",
    ]
    with pytest.raises(ValueError, match="unknown feature set"):
        resolve_feature_set("nope", columns)
    with pytest.raises(ValueError, match="amt_lodging"):
        resolve_feature_set("ab", [name for name in columns if name != "amt_lodging"])


def test_with_segment_label_accepts_letters_or_codes():
    letters_df = create_df("segment string", ("B",), ("b",), (None,))
    codes_df = create_df("segment long", (1,), (5,), (None,))
    assert (
        collect_sorted_tuples(with_segment_label(letters_df))
        == collect_sorted_tuples(with_segment_label(codes_df))
        == [("B", 1)]
    )


def test_map_bands_skips_missing_columns_and_is_idempotent():
    schema = "region string, band_spend string, band_pc_days_r6m string"
    df = create_df(
        schema, ("인천", "?", "80회 이상"), ("서울 ", "04.10만원+", "1회 이상")
    )
    assert collect_sorted_tuples(map_bands(map_bands(df, strict=True)), "region") == [
        (0, 20, 1),
        (1, None, 80),
    ]


def test_strict_map_bands_raises_even_if_column_is_pruned():
    df = create_df("id int, band_discounts_b0m string", (1, "50회 이상"))
    with pytest.raises(PySparkException, match="band_discounts_b0m"):
        map_bands(df, strict=True).select("id").collect()


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_label_encoder_encodes_and_decodes_after_reload(
    spark, out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(encoding, "SMALL_ROWS", broadcast_limit)
    LabelEncoder.fit(
        create_df("t string", ("b",), ("a",), (None,), ("z",)), ["t"]
    ).save(out)
    encoder = LabelEncoder.load(spark, out)
    encoded_df = encoder.transform(
        create_df(
            "id int, t string", *enumerate(["b", "a", None, "z", "nan", "new", "B"])
        )
    )
    assert [code for _, code in collect_sorted_tuples(encoded_df, "id")] == [
        1,
        0,
        2,
        3,
        2,
        4,
        4,
    ]
    assert [
        label for _, label in collect_sorted_tuples(encoder.decode(encoded_df), "id")
    ] == ["b", "a", "nan", "z", "nan", None, None]


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("mean", 4.5), ("median", 2.5), ("mode", 1.0), ("constant", 0.0)],
)
def test_imputer_strategies(spark, out, strategy, fill):
    df = create_df(
        "id int, x int, empty double",
        *((n, x, NAN) for n, x in enumerate([None, 1, 1, 2, 3, 10, 10])),
    )
    Imputer.fit(df, ["x", "empty"], strategy).save(spark, f"{out}/fills.json")
    assert collect_sorted_tuples(
        Imputer.load(spark, f"{out}/fills.json").transform(df), "id"
    )[:2] == [(0, fill, 0.0), (1, 1.0, 0.0)]


def test_scaler_uses_population_stddev(spark, out):
    schema = "x double, constant double, empty double"
    train_df = create_df(
        schema, (1.0, 0.1, None), (3.0, 0.1, None), (INFINITY, 0.1, None)
    )
    Scaler.fit(train_df, train_df.columns).save(spark, f"{out}/scaler.json")
    scaled_df = Scaler.load(spark, f"{out}/scaler.json").transform(
        create_df(schema, (1.0, 0.1, 5.0), (None, 2.1, None))
    )
    assert collect_sorted_tuples(scaled_df) == [(-1.0, 0.0, None), (None, 2.0, None)]


def test_reloaded_preprocessor_adds_features_and_preserves_input_columns(spark, out):
    schema = "id int, x long, job string, region string, paid_b5m long, billed_b5m long"
    train_df = create_df(schema, (1, 1, "a", "서울", 4, 1), (2, 3, "b", None, None, 1))
    Preparation.fit(
        train_df, ["x", "job", "region", "paid_to_billed"], standardize=True
    ).save(spark, out)
    result = (
        Preparation.load(spark, out)
        .with_features(create_df(schema, (3, None, "unseen", "경기", 9, 2)))
        .first()
    )
    assert (result.x, result.job, result.features) == (
        None,
        "unseen",
        [0.0, 3.0, 1.0, 1.0],
    )
    with pytest.raises(ValueError, match="billed_b5m"):
        Preparation.load(spark, out).with_features(train_df.drop("billed_b5m"))
