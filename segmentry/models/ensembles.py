"""Voting and stacking ensembles of classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, transform

from segmentry.functions import decisions
from segmentry.models.datasets import Dataset
from segmentry.models.learners import Learner, Model, fit_all
from segmentry.operators.materialize import freeze
from segmentry.operators.reshape import stack
from segmentry.operators.splits import with_folds
from segmentry.session import run_concurrently

VOTING_MODES = ("soft", "hard")
STACKING_FOLDS = 5


def score_models(
    models: Sequence[Model], examples: DataFrame, output: str
) -> DataFrame:
    """Add an array column with each model's probabilities. The models are applied in sequence to avoid a join."""
    temp_cols = [f"_{output}{i}" for i in range(len(models))]
    for model, temp_col in zip(models, temp_cols):
        examples = model.score(examples, temp_col)
    return examples.withColumn(output, array(*temp_cols)).drop(*temp_cols)


def score_out_of_fold(models: Sequence[Model], folds: Sequence[Dataset]) -> DataFrame:
    """Return each row once, with its ``fold`` and the ``probabilities`` from the model fitted without that fold."""
    scored_dfs = (
        model.score(dataset.validation)
        for model, dataset in zip(models, folds, strict=True)
    )
    return stack(
        [df.withColumn("fold", lit(fold)) for fold, df in enumerate(scored_dfs)]
    )


@dataclass(frozen=True)
class VotingModel:
    """A fitted voting ensemble: the base models and their weights."""

    members: Sequence[Model]
    weights: Sequence[float]
    n_classes: int

    def score(self, examples: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add the weighted mean of the base models' probabilities."""
        return self._with_means(examples, output).drop(f"{output}_ballots")

    def vote(self, examples: DataFrame) -> DataFrame:
        """Add the mean ``probabilities``, per-model predictions (``choices``), and ``soft`` and ``hard`` vote results."""
        base_predictions = [col("choices")[i] for i in range(len(self.members))]
        return (
            self._with_means(examples, "probabilities")
            .withColumn(
                "choices", transform("probabilities_ballots", decisions.most_probable)
            )
            .withColumn("soft", decisions.soft_vote("probabilities", self.n_classes))
            .withColumn(
                "hard",
                decisions.hard_vote(base_predictions, self.weights, self.n_classes),
            )
            .drop("probabilities_ballots")
        )

    def _with_means(self, examples: DataFrame, output: str) -> DataFrame:
        base_probabilities = [
            col(f"{output}_ballots")[i] for i in range(len(self.members))
        ]
        means = decisions.mean_probabilities(
            base_probabilities, self.weights, self.n_classes
        )
        return score_models(self.members, examples, f"{output}_ballots").withColumn(
            output, means
        )


@dataclass(frozen=True)
class VotingLearner:
    """A voting ensemble of base learners fitted on the same data, weighted equally unless ``weights`` is given."""

    members: Sequence[Learner]
    weights: Sequence[float] | None = None

    def fit(self, examples: DataFrame, n_classes: int) -> VotingModel:
        """Fit all base learners."""
        weights = (
            [1] * len(self.members) if self.weights is None else list(self.weights)
        )
        if len(weights) != len(self.members) or sum(weights) <= 0 or min(weights) < 0:
            raise ValueError(
                "voting needs one weight per member, none negative and not all 0"
            )
        return VotingModel(
            fit_all([(member, examples) for member in self.members], n_classes),
            weights,
            n_classes,
        )


def _to_meta_features(
    members: Sequence[Model], examples: DataFrame, n_classes: int
) -> DataFrame:
    """Replace ``features`` with the base models' probabilities. Binary models only need the positive class."""
    features_expr = (
        "transform(opinions, member -> member[1])"
        if n_classes == 2
        else "flatten(opinions)"
    )
    return (
        score_models(members, examples, "opinions")
        .withColumn("features", expr(features_expr))
        .drop("opinions")
    )


@dataclass(frozen=True)
class StackedModel:
    """A fitted stacking ensemble: the base models and a meta-model that uses their probabilities as features."""

    members: Sequence[Model]
    meta: Model
    n_classes: int

    def score(self, examples: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add the meta-model's probabilities."""
        backup_col = f"_{output}_features"
        meta_features_df = _to_meta_features(
            self.members,
            examples.withColumn(backup_col, col("features")),
            self.n_classes,
        )
        return (
            self.meta.score(meta_features_df, output)
            .withColumn("features", col(backup_col))
            .drop(backup_col)
        )


@dataclass(frozen=True)
class StackingLearner:
    """A stacking ensemble that fits a ``meta`` learner on the out-of-fold probabilities of its ``members``."""

    members: Sequence[Learner]
    meta: Learner
    n_folds: int = STACKING_FOLDS

    def fit(self, examples: DataFrame, n_classes: int) -> StackedModel:
        """Fit the base learners with each fold held out to train the meta-model, and on all rows for inference.

        Rows are assigned to stratified folds unless a ``fold`` column already exists.
        """
        folds_df = (
            examples
            if "fold" in examples.columns
            else with_folds(examples, "label", self.n_folds)
        )
        train_dfs = [
            *(folds_df.filter(col("fold") != fold) for fold in range(self.n_folds)),
            folds_df,
        ]
        models = fit_all(
            [(member, df) for df in train_dfs for member in self.members], n_classes
        )
        *fold_members, final_members = batched(models, len(self.members))

        def score_fold(fold: int) -> DataFrame:
            return freeze(
                _to_meta_features(
                    fold_members[fold], folds_df.filter(col("fold") == fold), n_classes
                )
            )

        out_of_fold_dfs = run_concurrently(
            examples.sparkSession,
            [partial(score_fold, fold) for fold in range(self.n_folds)],
        )
        meta_features_df = stack(out_of_fold_dfs).coalesce(
            out_of_fold_dfs[0].rdd.getNumPartitions()
        )
        return StackedModel(
            final_members, self.meta.fit(meta_features_df, n_classes), n_classes
        )
