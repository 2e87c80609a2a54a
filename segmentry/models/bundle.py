"""A fitted model packaged with everything needed to score a raw customer table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.functions import decisions
from segmentry.models.boosted_model import BoostedModel
from segmentry.models.ensembles import StackedModel, VotingModel
from segmentry.models.learners import Model
from segmentry.models.mllib import MllibModel
from segmentry.operators.preparation import Preparation
from segmentry.operators.rfm import FrozenScorer
from segmentry.sources import files

_MANIFEST_FILE = "bundle.json"
_SINGLE_MODEL_CLASSES = {
    model_cls.__name__: model_cls for model_cls in (BoostedModel, MllibModel)
}


@dataclass(frozen=True)
class Bundle:
    """A model with its feature preprocessor and class ``labels``, ordered by class index.

    A binary model has a ``threshold`` that the positive-class probability must exceed; any model may have
    ``class_thresholds``. ``rfm`` computes the RFM score features. ``origin`` is the training signature, which
    identifies the settings and data used to train the model.
    """

    preparation: Preparation
    model: Model
    labels: Sequence[str]
    threshold: float | None = None
    class_thresholds: Sequence[float] | None = None
    rfm: FrozenScorer | None = None
    origin: str | None = None

    def score(self, customers: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add the class probabilities. Rows are scored independently, so streaming DataFrames are supported."""
        input_df = self.rfm.transform(customers) if self.rfm else customers
        return self.model.score(self.preparation.with_features(input_df), output).drop(
            "features"
        )

    def decision(self, probabilities: str = "probabilities") -> Column:
        """Return the predicted class index, applying this bundle's thresholds."""
        if self.threshold is not None:
            return (col(probabilities)[1] > self.threshold).cast("int")
        if self.class_thresholds is not None:
            return decisions.argmax_with_thresholds(
                probabilities, self.class_thresholds
            )
        return decisions.most_probable(probabilities)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this bundle to ``path``, superseding any existing bundle.

        Artifacts are written to a new subdirectory and ``bundle.json`` is written last. An interrupted save
        therefore leaves the previous bundle active and never mixes the two versions.
        """
        artifacts_dir_name = f"parts-{uuid.uuid4().hex}"
        artifacts_path = files.child(files.ensure_dir(spark, path), artifacts_dir_name)
        self.preparation.save(spark, artifacts_path)
        manifest = {
            "parts": artifacts_dir_name,
            "model": _save_model(
                spark, self.model, files.child(artifacts_path, "model")
            ),
            "labels": self.labels,
            "threshold": self.threshold,
            "class_thresholds": self.class_thresholds,
            "rfm": self.rfm and self.rfm.to_document(),
            "origin": self.origin,
        }
        files.write_json(spark, files.child(path, _MANIFEST_FILE), manifest)

    @staticmethod
    def is_saved(spark: SparkSession, path: str, origin: str | None = None) -> bool:
        """Return whether ``path`` contains a complete bundle that matches ``origin``, if one is given."""
        manifest_path = files.child(path, _MANIFEST_FILE)
        return files.exists(spark, manifest_path) and origin in (
            None,
            files.read_json(spark, manifest_path).get("origin"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load the most recently saved bundle from ``path``."""
        manifest = files.read_json(spark, files.child(path, _MANIFEST_FILE))
        artifacts_path = files.child(path, manifest["parts"])
        return cls(
            Preparation.load(spark, artifacts_path),
            _load_model(spark, manifest["model"], files.child(artifacts_path, "model")),
            manifest["labels"],
            manifest["threshold"],
            manifest["class_thresholds"],
            manifest["rfm"] and FrozenScorer.from_document(manifest["rfm"]),
            manifest.get("origin"),
        )


def compute_training_signature(data_fingerprint: str, *settings: object) -> str:
    """Return a signature of the settings and data. It must match for a saved model to be reused without retraining."""
    return f"{', '.join(map(repr, settings))} on {data_fingerprint}"


def _save_model(spark: SparkSession, model: Model, path: str) -> dict:
    """Save a model and return the metadata that ``_load_model`` needs."""
    metadata = {"kind": type(model).__name__}
    if not isinstance(model, (VotingModel, StackedModel)):
        model.save(spark, path)
        return metadata
    members = [
        _save_model(spark, member, files.child(path, f"member{i}"))
        for i, member in enumerate(model.members)
    ]
    metadata |= {"members": members, "n_classes": model.n_classes}
    if isinstance(model, VotingModel):
        return metadata | {"weights": model.weights}
    return metadata | {
        "meta": _save_model(spark, model.meta, files.child(path, "meta"))
    }


def _load_model(spark: SparkSession, metadata: dict, path: str) -> Model:
    if metadata["kind"] in _SINGLE_MODEL_CLASSES:
        return _SINGLE_MODEL_CLASSES[metadata["kind"]].load(spark, path)
    members = [
        _load_model(spark, member, files.child(path, f"member{i}"))
        for i, member in enumerate(metadata["members"])
    ]
    if metadata["kind"] == VotingModel.__name__:
        return VotingModel(members, metadata["weights"], metadata["n_classes"])
    meta_model = _load_model(spark, metadata["meta"], files.child(path, "meta"))
    return StackedModel(members, meta_model, metadata["n_classes"])
