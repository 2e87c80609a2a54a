"""A fitted ensemble of boosted trees."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from segmentry.models.trees import Trees, to_probabilities
from segmentry.operators.batches import to_list_array, to_matrix
from segmentry.session import ship_package
from segmentry.sources import files

_MODEL_FILE = "trees.npz"


@dataclass(frozen=True)
class BoostedModel:
    """Trees whose leaf values are added to the ``prior`` margins. Model size depends only on the hyperparameters."""

    prior: np.ndarray
    trees: Trees
    depth: int
    n_features: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of a feature matrix. Intended for use inside Spark tasks."""
        margins = self.trees.margins(
            np.ascontiguousarray(features), self.depth, len(self.prior)
        )
        return to_probabilities(self.prior[:, None] + margins).T

    def score(
        self, examples: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add a column of class probabilities predicted from each row's ``features``."""
        ship_package(examples.sparkSession)

        @arrow_udf("array<double>")
        def boosted_probabilities(features: pa.Array) -> pa.Array:
            return to_list_array(self.predict(to_matrix(features)))

        return examples.withColumn(output_col, boosted_probabilities("features"))

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = np.bincount(self.trees.feature, self.trees.gain, self.n_features)
        return gains / gains.sum() if gains.any() else gains

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` as plain NumPy arrays, so loading it cannot execute arbitrary code."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            prior=self.prior,
            shape=[self.depth, self.n_features],
            **self.trees._asdict(),
        )
        files.write_bytes(spark, files.child(folder, _MODEL_FILE), buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        """Load a model written by ``save``."""
        with np.load(
            io.BytesIO(files.read_bytes(spark, files.child(folder, _MODEL_FILE)))
        ) as arrays:
            return cls(
                arrays["prior"],
                Trees(*(arrays[name] for name in Trees._fields)),
                *arrays["shape"].tolist(),
            )
