"""Streaming inference of customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.models.bundle import Bundle
from segmentry.plans.classifiers import predict_segments
from segmentry.sources import files
from segmentry.streaming import plumbing
from segmentry.streaming.plumbing import FILES_PER_BATCH


def score_arriving_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    schema: StructType | str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming customers with the five-segment model in ``model_dir`` and append to ``predictions``.

    ``schema`` is the input schema. If omitted, it is inferred from the files already in ``input_dir``.
    """
    schema = schema or spark.read.parquet(input_dir).schema
    stream_df = plumbing.read_parquet_stream(spark, input_dir, schema, files_per_batch)
    predictions_df = predict_segments(Bundle.load(spark, model_dir), stream_df)
    plumbing.await_queries(
        plumbing.start_append_sink(predictions_df, output_dir, "predictions", interval)
    )
    return spark.read.schema(predictions_df.schema).parquet(
        files.child(output_dir, "predictions.parquet")
    )
