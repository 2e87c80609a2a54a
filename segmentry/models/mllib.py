"""MLlib classifiers wrapped in the same ``fit`` and ``score`` interface as the boosted trees."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.functions.draws import DEFAULT_SEED
from segmentry.operators.materialize import freeze
from segmentry.sources import files

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "_class",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
    "predictionCol": "_prediction",
}
# MLlib caches a sample count and a node ID per (row, tree) pair. This limit keeps task memory near 200 MB.
_ROW_TREES_PER_TASK = 16_000_000


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib classifier."""

    pipeline: PipelineModel

    def score(self, df: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add a column of class probabilities predicted from ``features``."""
        scored_df = self.pipeline.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        return scored_df.withColumn(output, vector_to_array("_probability")).drop(
            *_COLUMN_PARAMS.values()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` in MLlib's native format."""
        self.pipeline.write().session(spark).save(files.child(folder, "mllib"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MllibModel:
        """Load a model written by ``save``."""
        return cls(
            PipelineModel.read().session(spark).load(files.child(folder, "mllib"))
        )


@dataclass(frozen=True)
class MllibLearner:
    """Adapter for using any probabilistic MLlib classifier in leaderboards and ensembles."""

    estimator: ProbabilisticClassifier

    def fit(self, train_df: DataFrame, n_classes: int) -> MllibModel:
        """Fit on ``label`` and ``features``. Label metadata ensures that absent classes still get a probability."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        vector_df = train_df.select(
            array_to_vector("features").alias("_vector"),
            col("label").cast("double").alias("_class", metadata=label_metadata),
        )
        param_map = {
            self.estimator.getParam(name): column
            for name, column in _COLUMN_PARAMS.items()
        }
        return MllibModel(PipelineModel([self.estimator.fit(vector_df, param_map)]))


@dataclass(frozen=True)
class RandomForest:
    """Hyperparameters for a random forest."""

    trees: int = 300
    depth: int = 10
    seed: int = DEFAULT_SEED

    def fit(self, train_df: DataFrame, n_classes: int) -> MllibModel:
        """Fit on ``label`` and ``features``.

        The input is repartitioned if its partitions are too large for the number of trees. MLlib samples rows by
        position, so the new partitions are keyed and sorted by ``id`` to keep sampling deterministic.
        """
        n_tasks = math.ceil(train_df.count() * self.trees / _ROW_TREES_PER_TASK)
        if n_tasks > train_df.rdd.getNumPartitions():
            input_df = train_df.select("id", "label", "features")
            train_df = freeze(
                input_df.repartition(n_tasks, "id").sortWithinPartitions(
                    *input_df.columns
                )
            )
        forest = RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, seed=self.seed, cacheNodeIds=True
        )
        return MllibLearner(forest).fit(train_df, n_classes)


@dataclass(frozen=True)
class Logistic:
    """Hyperparameters for multinomial logistic regression on features scaled by population standard deviation.

    The objective is the total log loss plus ``l2`` times half the sum of squared weights. Intercepts are not penalized.
    """

    iterations: int = 1_000
    l2: float = 1.0

    def fit(self, train_df: DataFrame, n_classes: int) -> MllibModel:
        """Fit on ``label`` and ``features``."""
        n_rows = train_df.count()
        if not n_rows:
            raise ValueError("there are no training rows")
        # Rescale the penalty because MLlib uses the mean loss and standardizes by the sample standard deviation.
        reg_param = self.l2 / n_rows * (n_rows - 1) / n_rows
        estimator = LogisticRegression(
            family="multinomial", maxIter=self.iterations, regParam=reg_param
        )
        return MllibLearner(estimator).fit(train_df, n_classes)
