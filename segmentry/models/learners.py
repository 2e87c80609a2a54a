"""Classifier presets and helpers for fitting multiple classifiers concurrently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import fields, replace
from functools import partial
from typing import Any, Protocol

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from segmentry.models.boosting import BoostedTrees, fit_boosted_models
from segmentry.models.mllib import Logistic, MllibLearner, RandomForest
from segmentry.session import run_concurrently

Overrides = Mapping[str, Any]


class Model(Protocol):
    """A fitted classifier."""

    def score(self, examples: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add an array column of class probabilities, computed from the ``features`` array."""


class Learner(Protocol):
    """An unfitted classifier and its hyperparameters."""

    def fit(self, examples: DataFrame, n_classes: int) -> Model:
        """Fit on a DataFrame with ``id``, ``label`` (class index) and ``features`` (array) columns."""


LearnerSpec = str | tuple[str, Learner | Estimator]
"""A preset name, or a custom name paired with a learner or an MLlib classifier."""

LEARNERS: dict[str, Learner] = {
    "boosted_sampled": BoostedTrees(
        rounds=300, rate=0.05, depth=6, row_sample=0.8, feature_sample=0.8
    ),
    "boosted_plain": BoostedTrees(rounds=300, rate=0.05, depth=6),
    "boosted_shallow": BoostedTrees(rounds=300, rate=0.1, depth=4),
    "boosted_tuned": BoostedTrees(
        rounds=591, rate=0.0898, depth=10, row_sample=0.7064, feature_sample=0.7095
    ),
    "random_forest": RandomForest(trees=300, depth=10),
    "logistic": Logistic(iterations=1_000),
}
LEARNER_ALIASES = {
    "xgb": "boosted_sampled",
    "lgbm": "boosted_plain",
    "rf": "random_forest",
    "lr": "logistic",
}


def get_learner(name: str, overrides: Overrides | None = None) -> Learner:
    """Look up a preset by name or alias (case-insensitive) and apply any hyperparameter overrides."""
    canonical_name = LEARNER_ALIASES.get(name.lower(), name.lower())
    if canonical_name not in LEARNERS:
        raise ValueError(
            f"unknown model {name!r}; choose from {', '.join([*LEARNERS, *LEARNER_ALIASES])}"
        )
    valid_settings = [field.name for field in fields(LEARNERS[canonical_name])]
    unknown_settings = [
        setting for setting in overrides or {} if setting not in valid_settings
    ]
    if unknown_settings:
        raise ValueError(
            f"{canonical_name} has no setting {', '.join(unknown_settings)}; it has {', '.join(valid_settings)}"
        )
    return replace(LEARNERS[canonical_name], **(overrides or {}))


def get_learner_name(spec: LearnerSpec) -> str:
    """Return the display name of a learner spec."""
    return spec if isinstance(spec, str) else spec[0]


def get_learners(
    specs: Sequence[LearnerSpec], overrides: Mapping[str, Overrides] | None = None
) -> list[Learner]:
    """Resolve specs to learners. ``overrides`` is keyed by preset name, exactly as it appears in ``specs``."""
    presets = [spec for spec in specs if isinstance(spec, str)]
    unused_overrides = [name for name in overrides or {} if name not in presets]
    if unused_overrides:
        raise ValueError(
            f"there are overrides for {', '.join(unused_overrides)}, but the presets are {', '.join(presets)}"
        )

    def build_learner(spec: LearnerSpec) -> Learner:
        if isinstance(spec, str):
            return get_learner(spec, (overrides or {}).get(spec))
        return MllibLearner(spec[1]) if isinstance(spec[1], Estimator) else spec[1]

    return [build_learner(spec) for spec in specs]


def fit_all(fits: Sequence[tuple[Learner, DataFrame]], n_classes: int) -> list[Model]:
    """Fit each learner on its training data. Boosted trees share passes, while other learners run concurrently."""
    boosted_indices = [
        i for i, (learner, _) in enumerate(fits) if isinstance(learner, BoostedTrees)
    ]

    def fit_boosted() -> dict[int, Model]:
        return dict(
            zip(
                boosted_indices,
                fit_boosted_models([fits[i] for i in boosted_indices], n_classes),
            )
        )

    def fit_one(index: int) -> dict[int, Model]:
        learner, examples = fits[index]
        return {index: learner.fit(examples, n_classes)}

    jobs = [fit_boosted] if boosted_indices else []
    jobs += [partial(fit_one, i) for i in range(len(fits)) if i not in boosted_indices]
    models = {
        i: model
        for result in run_concurrently(fits[0][1].sparkSession, jobs)
        for i, model in result.items()
    }
    return [models[i] for i in range(len(fits))]
