"""Classification metrics, all derived from a single aggregation of predictions into confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmentry.functions.categories import decode_category
from segmentry.operators.counts import count_by
from segmentry.operators.materialize import coalesce_if_small, materialize_summary
from segmentry.reporting import write_report


def rate(numerator: str, denominator: str) -> str:
    """Return a SQL expression for a ratio that is 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n_rows``) per ``by`` group, true ``label`` and ``prediction``. The last two are class codes."""
    return count_by(predictions_df, *by, "label", "prediction")


def class_metrics(
    confusion_df: DataFrame, by: Sequence[str] = (), n_classes: int = 0
) -> DataFrame:
    """Compute classification metrics per group and ``label``.

    The metrics are ``support``, ``n_predicted``, ``n_correct``, ``precision``, ``recall`` and ``f1``.
    A class is included if it occurs as a label or a prediction, or if its code is below ``n_classes``.
    """
    row_exprs = [
        "label, n_rows, 0L, if(label = prediction, n_rows, 0L)",
        "prediction, 0L, n_rows, 0L",
        *(f"{code}, 0L, 0L, 0L" for code in range(n_classes)),
    ]
    count_cols = ("support", "n_predicted", "n_correct")
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)})"
    stacked_df = confusion_df.selectExpr(
        *by, f"{stack_expr} AS (label, {', '.join(count_cols)})"
    )
    per_class_df = stacked_df.groupBy(*by, "label").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_cols)
    )
    return per_class_df.selectExpr(
        "*",
        f"{rate('n_correct', 'n_predicted')} AS precision",
        f"{rate('n_correct', 'support')} AS recall",
        f"{rate('2 * n_correct', 'support + n_predicted')} AS f1",
    )


def f1_averages(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``macro_f1``, ``micro_f1`` (accuracy) and support-weighted ``weighted_f1`` per group."""
    return (
        class_metrics(confusion_df, by)
        .groupBy(*by)
        .agg(
            expr("sum(support) AS n_rows"),
            expr("avg(f1) AS macro_f1"),
            expr("sum(n_correct) / sum(support) AS micro_f1"),
            expr("sum(f1 * support) / sum(support) AS weighted_f1"),
        )
    )


def fold_averages(
    confusion_df: DataFrame, n_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-``fold`` confusion counts into each class's totals and unweighted mean precision and recall."""
    return (
        class_metrics(confusion_df, [*by, "fold"], n_classes)
        .groupBy(*by, "label")
        .agg(
            expr("int(count(*)) AS n_folds"),
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("support", "n_predicted", "n_correct")
            ),
            expr("avg(precision) AS mean_precision"),
            expr("avg(recall) AS mean_recall"),
        )
    )


def write_quality_reports(
    predictions_df: DataFrame, labels: Sequence[str], output_dir: str
) -> None:
    """Write the ``class_quality`` and ``f1_averages`` reports from the ``label`` and ``prediction`` columns."""
    confusion_df = coalesce_if_small(
        materialize_summary(confusion_counts(predictions_df))
    )
    write_report(
        class_metrics(confusion_df).withColumn(
            "label", decode_category("label", labels)
        ),
        output_dir,
        "class_quality",
    )
    write_report(f1_averages(confusion_df), output_dir, "f1_averages")
