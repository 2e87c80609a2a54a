"""Decision rules that turn class probabilities into a predicted class.

Probabilities are arrays in class order, and class codes are their 0-based indices. Ties go to the lowest code.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    lit,
    transform,
    when,
)

from segmentry.functions.columns import as_column

MEAN_TIE_TOLERANCE = 1e-12
NO_SEGMENT = -1


def most_probable(probabilities: Column | str) -> Column:
    """Return the class with the highest probability, ignoring nulls, or null if all entries are null."""
    probabilities = as_column(probabilities)
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def argmax_excluding(probabilities: Column | str, excluded: Column | str) -> Column:
    """Return the most probable class other than ``excluded``."""
    return most_probable(
        transform(
            as_column(probabilities),
            lambda p, code: when(code != as_column(excluded), p),
        )
    )


def mask_below_thresholds(
    probabilities: Column | str, thresholds: Sequence[float]
) -> Column:
    """Replace each probability that is below its class threshold with null."""
    probabilities = as_column(probabilities)
    return array(
        *(
            when(probabilities[i] >= cutoff, probabilities[i])
            for i, cutoff in enumerate(thresholds)
        )
    )


def argmax_with_thresholds(
    probabilities: Column | str, thresholds: Sequence[float]
) -> Column:
    """Return the most probable class that meets its threshold, falling back to the overall argmax if none does."""
    return coalesce(
        most_probable(mask_below_thresholds(probabilities, thresholds)),
        most_probable(probabilities),
    )


def mean_probabilities(
    model_probs: Sequence[Column | str], weights: Sequence[float], n_classes: int
) -> Column:
    """Compute the weighted mean of several models' probabilities."""

    def weighted_sum(code: int) -> Column:
        terms = (
            as_column(probs)[code] * weight
            for probs, weight in zip(model_probs, weights, strict=True)
        )
        return reduce(operator.add, terms)

    return array(
        *(weighted_sum(code) / float(sum(weights)) for code in range(n_classes))
    )


def soft_vote(mean_probs: Column | str, n_classes: int) -> Column:
    """Return the class with the highest mean probability, treating floating-point differences as ties."""
    mean_probs = as_column(mean_probs)
    threshold = array_max(mean_probs) - MEAN_TIE_TOLERANCE
    return coalesce(
        *(when(mean_probs[code] >= threshold, code) for code in range(n_classes))
    )


def hard_vote(
    predictions: Sequence[Column | str], weights: Sequence[float], n_classes: int
) -> Column:
    """Return the class with the highest weighted vote count across the models' predictions."""

    def sum_votes(code: int) -> Column:
        votes = zip(predictions, weights, strict=True)
        return reduce(
            operator.add,
            (when(as_column(pred) == code, w).otherwise(0) for pred, w in votes),
        )

    return most_probable(array(*(sum_votes(code) for code in range(n_classes))))


def resolve_segment_code(
    pred_e: Column | str, pred_ab: Column | str, pred_cd: Column | str
) -> Column:
    """Combine stage predictions into a segment code by priority: E (4), then A or B (0, 1), then C or D (2, 3).

    A null or invalid prediction falls through to the next stage. Returns ``NO_SEGMENT`` if none is valid.
    """
    stage_codes = ((pred_e, (4,)), (pred_ab, (0, 1)), (pred_cd, (2, 3)))
    valid_preds = (
        when(as_column(pred).isin(*codes), as_column(pred))
        for pred, codes in stage_codes
    )
    return coalesce(*valid_preds, lit(NO_SEGMENT))
