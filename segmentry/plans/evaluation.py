"""Jobs that evaluate, threshold and ensemble the logged scores of previously trained models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, desc, expr, size

from segmentry.functions import decisions
from segmentry.functions.categories import encode_category
from segmentry.functions.numeric import is_finite, round_metric
from segmentry.operators import metrics, thresholds
from segmentry.operators.joins import deduplicate_by_key
from segmentry.operators.materialize import (
    broadcast_if_small,
    collect_small,
    coalesce_if_small,
    materialize_summary,
)
from segmentry.operators.ranking import top_n_per_group, with_rank
from segmentry.segments import (
    PROBABILITY_COLUMNS,
    SEGMENTS,
    THRESHOLD_COLUMNS,
    with_segment_label,
    decode_segment,
    array_to_segment_columns,
)
from segmentry.sources.csv_files import write_csv
from segmentry.sources.scratch import resolve_output_dir
from segmentry.sources.summaries import read_summaries, write_summary
from segmentry.sources.tables import read_table

MODEL_WEIGHTS = {"boost": 3, "forest": 2, "linear": 1}
# Lower thresholds for the rare segments offset the models' bias towards the majority classes.
SEGMENT_THRESHOLDS = (0.25, 0.25, 0.375, 0.5, 0.75)


def filter_finite_scores(class_scores: DataFrame) -> DataFrame:
    """Keep the rows whose five class probabilities are all finite."""
    return reduce(DataFrame.where, map(is_finite, PROBABILITY_COLUMNS), class_scores)


def _deduplicate_scores(class_scores: DataFrame, *columns: str) -> DataFrame:
    """Return one row per model and customer, with ``columns`` and a ``probabilities`` array."""
    projected_df = filter_finite_scores(class_scores).select(
        "model", "id", *columns, *PROBABILITY_COLUMNS
    )
    return deduplicate_by_key(projected_df, ["model", "id"]).withColumn(
        "probabilities", array(*PROBABILITY_COLUMNS)
    )


def _load_confusion_counts(
    spark: SparkSession, data_dir: str, by: Sequence[str]
) -> DataFrame:
    """Compute confusion counts. Predicting before deduplication keeps the probabilities out of the shuffle."""
    scores_df = with_segment_label(
        filter_finite_scores(read_table(spark, data_dir, "class_scores"))
    )
    predictions_df = scores_df.withColumn(
        "prediction", decisions.most_probable(array(*PROBABILITY_COLUMNS))
    )
    return metrics.confusion_counts(
        predictions_df.select("id", *by, "label", "prediction").distinct(), by
    )


def _load_valid_stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = read_table(spark, data_dir, "stage_scores").filter(
        col("label").isin(0, 1) & is_finite("probability")
    )
    return deduplicate_by_key(scores_df, ["stage", "id"])


def _label_to_segment(report_df: DataFrame) -> DataFrame:
    return report_df.withColumn("label", decode_segment("label")).withColumnRenamed(
        "label", "segment"
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each logged model and segment."""
    return _label_to_segment(
        metrics.class_metrics(
            _load_confusion_counts(spark, data_dir, ["model"]), ["model"]
        )
    )


def f1_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro, micro and weighted F1 for each logged model, ranked by rounded macro F1."""
    averages_df = metrics.f1_averages(
        _load_confusion_counts(spark, data_dir, ["model"]), ["model"]
    )
    return with_rank(
        averages_df.withColumn("score", round_metric("macro_f1")),
        desc("score"),
        "model",
    )


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each segment's precision and recall over the cross-validation folds of each logged model."""
    averages_df = metrics.fold_averages(
        _load_confusion_counts(spark, data_dir, ["model", "fold"]),
        len(SEGMENTS),
        ["model"],
    )
    return _label_to_segment(averages_df).select(
        "model", "segment", "n_folds", "mean_precision", "mean_recall"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each binary stage at 50 thresholds from 0.1 to 0.9."""
    return thresholds.threshold_curve(
        _load_valid_stage_scores(spark, data_dir), ["stage"]
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each binary stage and apply it to that stage's scores."""
    scores_df = _load_valid_stage_scores(spark, data_dir)
    best_thresholds_df = broadcast_if_small(
        thresholds.best_threshold(scores_df, ["stage"])
    )
    return scores_df.join(best_thresholds_df, "stage").selectExpr(
        "stage",
        "id",
        "label",
        "threshold",
        "best_f1",
        "int(probability > threshold) AS predicted",
    )


def experiment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stage's best threshold and F1 to a JSON summary and a combined CSV, and return the summaries."""
    scores_df = _load_valid_stage_scores(spark, data_dir)
    counts_df = scores_df.groupBy("stage").agg(
        expr("count(*) AS n_rows"), expr("count_if(label = 1) AS n_positive")
    )
    results_df = thresholds.best_threshold(scores_df, ["stage"]).join(
        counts_df, "stage"
    )
    results_df = materialize_summary(
        results_df.withColumnsRenamed(
            {"stage": "model_name", "threshold": "best_threshold"}
        )
    )

    output_path = resolve_output_dir(spark, output_dir, "experiments")
    for row in collect_small(results_df, "stages"):
        extra_fields = {"n_rows": row.n_rows, "n_positive": row.n_positive}
        write_summary(
            spark,
            output_path,
            row.model_name,
            row.best_threshold,
            row.best_f1,
            extra_fields,
        )
    write_csv(
        coalesce_if_small(results_df).orderBy("model_name"),
        output_path,
        "experiment_results",
    )
    return read_summaries(spark, output_path, results_df.schema)


def vote_scores(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Ensemble the logged models with weighted soft and hard voting, for customers scored by every model.

    A single aggregation both pivots the models into columns and deduplicates the scores.
    """
    weights = weights or MODEL_WEIGHTS
    model_cols = [f"member{i}" for i in range(len(weights))]
    vote_weights = list(weights.values())
    n_classes = len(SEGMENTS)
    scores_df = filter_finite_scores(
        read_table(spark, data_dir, "class_scores")
    ).filter(col("model").isin(*weights))
    indexed_df = scores_df.withColumn("member", encode_category("model", list(weights)))

    def build_pivot_sql(model_index: int) -> str:
        return ", ".join(
            f"max(if(member = {model_index}, {name}, NULL))"
            for name in PROBABILITY_COLUMNS
        )

    pivoted_df = indexed_df.groupBy("id").agg(
        *(
            expr(f"array({build_pivot_sql(model_index)}) AS {model_col}")
            for model_index, model_col in enumerate(model_cols)
        )
    )
    complete_df = pivoted_df.filter(
        " AND ".join(f"{model_col}[0] IS NOT NULL" for model_col in model_cols)
    )
    predictions = [decisions.most_probable(model_col) for model_col in model_cols]
    return complete_df.withColumn(
        "means", decisions.mean_probabilities(model_cols, vote_weights, n_classes)
    ).select(
        "id",
        *array_to_segment_columns("means"),
        decode_segment(decisions.soft_vote("means", n_classes)).alias("soft"),
        decode_segment(decisions.hard_vote(predictions, vote_weights, n_classes)).alias(
            "hard"
        ),
    )


def combine_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the logged predictions of the three stage models into one segment per row."""
    votes_df = read_table(spark, data_dir, "stage_votes")
    codes_df = votes_df.select(
        "id",
        decisions.resolve_segment_code("pred_e", "pred_ab", "pred_cd").alias("code"),
    )
    return codes_df.withColumn("segment", decode_segment("code"))


def class_thresholds(
    spark: SparkSession, data_dir: str, bars: Sequence[float] = SEGMENT_THRESHOLDS
) -> DataFrame:
    """Predict the most probable segment that meets its threshold in ``bars``, falling back to the plain argmax."""
    return _deduplicate_scores(read_table(spark, data_dir, "class_scores")).select(
        "model",
        "id",
        size(
            array_compact(decisions.mask_below_thresholds("probabilities", bars))
        ).alias("n_qualified"),
        decode_segment(decisions.most_probable("probabilities")).alias("plain"),
        decode_segment(decisions.argmax_with_thresholds("probabilities", bars)).alias(
            "predicted"
        ),
    )


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the per-segment thresholds to maximize each logged model's macro F1."""
    scores_df = _deduplicate_scores(
        with_segment_label(read_table(spark, data_dir, "class_scores")), "label"
    )
    tuned_df = thresholds.tune_class_thresholds(scores_df, len(SEGMENTS), ["model"])
    return tuned_df.select(
        "model",
        "n_rows",
        *array_to_segment_columns("thresholds", THRESHOLD_COLUMNS),
        "plain_f1",
        "tuned_f1",
    )


def conversion_candidates(
    spark: SparkSession, data_dir: str, model: str = "boost", top: int = 100
) -> DataFrame:
    """Return the ``top`` customers in each segment, ranked by predicted probability, for every other target segment."""
    scores_df = with_segment_label(
        read_table(spark, data_dir, "class_scores").filter(col("model") == model)
    )
    exploded_df = _deduplicate_scores(scores_df, "label").selectExpr(
        "id", "label", "posexplode(probabilities) AS (code, probability)"
    )
    candidates_df = top_n_per_group(
        exploded_df.filter("code != label"),
        ["label", "code"],
        [desc("probability"), "id"],
        top,
    )
    return candidates_df.select(
        decode_segment("label").alias("segment"),
        decode_segment("code").alias("target"),
        "place",
        "id",
        "probability",
    )
