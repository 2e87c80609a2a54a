"""Training and validation datasets built from labelled customers, without leakage from held-out rows."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from segmentry.feature_sets import Features, resolve_feature_set
from segmentry.operators.materialize import freeze
from segmentry.operators.preparation import Preparation
from segmentry.operators.splits import TRAIN, VALIDATION, with_folds, with_split
from segmentry.session import run_concurrently

_LEAST_ROWS_PER_TASK = 500
_MOST_ROWS_PER_TASK = 500_000
_DEFAULT_NUM_TASKS = 8


@dataclass(frozen=True)
class Dataset:
    """``examples`` has columns ``id``, ``segment``, ``label`` (class index), ``split`` and ``features`` (array)."""

    preparation: Preparation
    examples: DataFrame

    @cached_property
    def train(self) -> DataFrame:
        """The training split."""
        return self.examples.filter(col("split") == TRAIN)

    @cached_property
    def validation(self) -> DataFrame:
        """The validation split."""
        return self.examples.filter(col("split") == VALIDATION)


def prepare(
    customers: DataFrame, features: Features, standardize: bool = False
) -> Dataset:
    """Preprocess customers that already have ``label`` and ``split`` columns, fitting on the training split only.

    MLlib samples rows by position, so the examples are materialized with a partitioning and sort order that depend
    only on the data, not on the cluster.
    """
    feature_names = resolve_feature_set(features, customers.columns)
    preprocessor = Preparation.fit(
        customers.filter(col("split") == TRAIN), feature_names, standardize
    )
    examples = preprocessor.with_features(customers).select(
        "id", "segment", "label", "split", "features"
    )
    n_rows = customers.count()
    n_partitions = max(
        min(1 + n_rows // _LEAST_ROWS_PER_TASK, _DEFAULT_NUM_TASKS),
        math.ceil(n_rows / _MOST_ROWS_PER_TASK),
    )
    return Dataset(
        preprocessor,
        freeze(examples.repartition(n_partitions, "id").sortWithinPartitions("id")),
    )


def make_holdout_dataset(
    customers: DataFrame, features: Features, standardize: bool = False
) -> Dataset:
    """Build a dataset with a stratified 20% holdout from customers that have a ``label`` column."""
    return prepare(with_split(customers, "label"), features, standardize)


def make_cv_datasets(
    customers: DataFrame, features: Features, n_folds: int
) -> list[Dataset]:
    """Build one dataset per fold, holding that fold out and fitting imputation values on the other folds."""
    folds_df = with_folds(customers, "label", n_folds)
    split_exprs = (
        when(col("fold") == fold, VALIDATION).otherwise(TRAIN)
        for fold in range(n_folds)
    )
    jobs = [
        partial(prepare, folds_df.withColumn("split", split_expr), features)
        for split_expr in split_exprs
    ]
    return run_concurrently(customers.sparkSession, jobs)
