"""Preprocessing of raw customer tables into imputed numeric features, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from segmentry.functions.columns import finite_sql, quoted
from segmentry.operators.bands import map_bands
from segmentry.operators.encoding import LabelEncoder
from segmentry.operators.imputation import Imputer
from segmentry.operators.moments import compute_column_moments
from segmentry.operators.ratios import SPENDING_RATIOS, with_spending_ratios
from segmentry.operators.reshape import (
    drop_repeated_columns,
    require_columns,
    select_columns,
    text_columns,
)
from segmentry.operators.scaling import Scaler
from segmentry.sources import files

_CODE_SUFFIX = "__code"


def _with_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Derive the ratios listed in ``features`` and map region and band columns to numbers. Idempotent."""
    df = drop_repeated_columns(df)
    missing_ratios = [
        name for name in SPENDING_RATIOS if name in features and name not in df.columns
    ]
    df = with_spending_ratios(df, missing_ratios) if missing_ratios else df
    require_columns(df, features)
    return map_bands(df, only=features)


def select_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``features``, deriving ratio features and mapping region and band columns to numbers."""
    return select_columns(_with_numeric_features(df, features), keep, features)


@dataclass(frozen=True)
class Preparation:
    """Preprocessing steps fitted on training data: label encoding, mean imputation and optional scaling."""

    features: Sequence[str]
    imputer: Imputer
    scaler: Scaler | None = None
    encoder: LabelEncoder | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], standardize: bool = False
    ) -> Preparation:
        """Fit on training data only. The imputer and the scaler are fitted in the same pass."""
        input_df = _with_numeric_features(train_df, features)
        string_cols = [name for name in text_columns(input_df) if name in features]
        encoder = LabelEncoder.fit(input_df, string_cols) if string_cols else None
        moments = compute_column_moments(
            encoder.transform(input_df) if encoder else input_df, features
        )
        imputed_moments = {
            name: stats.after_mean_fill() for name, stats in moments.items()
        }
        imputer = Imputer({name: stats.mean for name, stats in imputed_moments.items()})
        return cls(
            list(features),
            imputer,
            Scaler.from_moments(imputed_moments) if standardize else None,
            encoder,
        )

    def transform(self, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return the ``keep`` columns and the features as non-null doubles. Raises if a required column is missing."""
        feature_exprs = (
            f"{self._prepared(name)} AS {quoted(name)}" for name in self.features
        )
        return self._inputs(df).selectExpr(*map(quoted, keep), *feature_exprs)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the preprocessed features as the ``features`` array column that models take as input.

        Fitted steps never overwrite the input columns, so another model can apply its own preprocessing to them.
        """
        feature_array = expr(f"array({', '.join(map(self._prepared, self.features))})")
        result_df = self._inputs(df).withColumn("features", feature_array)
        return (
            result_df.drop(*(name + _CODE_SUFFIX for name in self.encoder.vocabularies))
            if self.encoder
            else result_df
        )

    def _inputs(self, df: DataFrame) -> DataFrame:
        numeric_df = _with_numeric_features(df, self.features)
        return (
            self.encoder.transform(numeric_df, _CODE_SUFFIX)
            if self.encoder
            else numeric_df
        )

    def _prepared(self, name: str) -> str:
        is_encoded = self.encoder and name in self.encoder.vocabularies
        imputed_expr = self.imputer.filled(
            name, finite_sql(name + _CODE_SUFFIX if is_encoded else name)
        )
        return self.scaler.scaled(name, imputed_expr) if self.scaler else imputed_expr

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save all fitted steps to ``directory``."""
        self.imputer.save(spark, files.child(directory, "fill_values.json"))
        if self.scaler:
            self.scaler.save(spark, files.child(directory, "scaler.json"))
        if self.encoder:
            self.encoder.save(directory)
        metadata = {
            "features": list(self.features),
            "scaled": bool(self.scaler),
            "encoded": bool(self.encoder),
        }
        files.write_json(spark, files.child(directory, "preparation.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Preparation:
        """Load a preprocessor written by ``save``."""
        metadata = files.read_json(spark, files.child(directory, "preparation.json"))
        return cls(
            metadata["features"],
            Imputer.load(spark, files.child(directory, "fill_values.json")),
            (
                Scaler.load(spark, files.child(directory, "scaler.json"))
                if metadata["scaled"]
                else None
            ),
            LabelEncoder.load(spark, directory) if metadata["encoded"] else None,
        )
