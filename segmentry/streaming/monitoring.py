"""Streaming aggregations for monitoring drift in the customer mix and in model errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, current_timestamp, expr
from pyspark.sql.types import StructType

from segmentry.functions.decisions import most_probable
from segmentry.operators.counts import count_by, with_share
from segmentry.operators.rfm import SIX_MONTH_SPEC, FrozenScorer
from segmentry.operators.rules import TIER_RULES
from segmentry.operators.snapshots import filter_by_month
from segmentry.plans.evaluation import filter_finite_scores
from segmentry.segments import PROBABILITY_COLUMNS, filter_by_segments, decode_segment
from segmentry.sources import files, schemas
from segmentry.sources.stored_table import StoredTable
from segmentry.streaming import plumbing
from segmentry.streaming.plumbing import FILES_PER_BATCH

BASELINE_MONTH = "201807"

_CONFUSION_KEYS = ["model", "segment", "predicted"]
_CONFUSION_COUNTS_SCHEMA = (
    "model string, segment string, predicted string, n_rows bigint, last_batch bigint"
)


def _load_or_fit_baseline_scorer(
    spark: SparkSession, snapshots: str, output_dir: str, month: str
) -> FrozenScorer:
    """Load the saved RFM scorer, fitting its quartiles on ``month`` and saving them on the job's first run."""
    path = files.child(output_dir, "frozen_quartiles.json")
    if not files.exists(spark, path):
        baseline_df = filter_by_month(spark.read.parquet(snapshots), month)
        files.write_json(
            spark,
            path,
            FrozenScorer.fit(baseline_df, SIX_MONTH_SPEC, empty_edge=0.0).to_document(),
        )
    return FrozenScorer.from_document(files.read_json(spark, path))


def count_arriving_tiers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    yardstick: str,
    month: str = BASELINE_MONTH,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain row counts and total spend per month and tier, scored against the fixed quartiles of ``month``.

    Scoring each month against its own quartiles would hide drift, so a fixed baseline is used. ``yardstick`` is
    the path of a complete spend table covering the baseline month, so results do not depend on arrival order.
    """
    scorer = _load_or_fit_baseline_scorer(spark, yardstick, output_dir, month)
    scored_df = scorer.transform(
        plumbing.read_parquet_stream(spark, input_dir, schemas.SPEND, files_per_batch)
    )
    totals_df = scored_df.groupBy("base_month", TIER_RULES.label().alias("tier")).agg(
        count("*").alias("n_rows"), F.sum("monetary").alias("monetary")
    )
    table = StoredTable(spark, files.child(output_dir, "tier_counts"), totals_df.schema)
    plumbing.await_queries(
        plumbing.start_totals_sink(
            totals_df, table, output_dir, "tier_counts", interval
        )
    )
    return table.read()


def count_arriving_confusions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each model's confusion matrix from scored customers with a known true segment.

    Duplicates can arrive at any time, so deduplication state for every model and id is kept indefinitely. It is
    partitioned by key across executors; use the RocksDB state store, as ``build_session`` does, to keep it off-heap.
    """
    stream_df = plumbing.read_parquet_stream(
        spark, input_dir, schemas.CLASS_SCORES, files_per_batch
    )
    scores_df = filter_by_segments(filter_finite_scores(stream_df))
    predicted = decode_segment(most_probable(array(*PROBABILITY_COLUMNS))).alias(
        "predicted"
    )
    # Unlike dropDuplicates, an aggregation collapses duplicates before the shuffle. The timestamp is constant
    # within a micro-batch, even on replay, so a customer is new if their first and last timestamps are equal.
    events_df = scores_df.select(
        "id", "model", "segment", predicted, current_timestamp().alias("seen_at")
    )
    customers_df = events_df.groupBy("id", *_CONFUSION_KEYS).agg(
        expr("min(seen_at) = max(seen_at) AS is_new")
    )
    table = StoredTable(
        spark,
        files.child(output_dir, "confusion_counts"),
        StructType.fromDDL(_CONFUSION_COUNTS_SCHEMA),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_by(
            batch_df.filter("is_new"), *_CONFUSION_KEYS, output="n_new"
        ).join(table.read(), _CONFUSION_KEYS, "full")
        total_expr = f"coalesce(n_rows, 0) + if(last_batch <=> {batch_id}, 0, coalesce(n_new, 0))"
        table.replace(
            counts_df.selectExpr(
                *_CONFUSION_KEYS,
                f"{total_expr} AS n_rows",
                f"{batch_id}L AS last_batch",
            )
        )

    plumbing.await_queries(
        plumbing.start_foreach_batch(
            customers_df, update_counts, output_dir, "confusion_counts", interval
        )
    )
    return with_share(table.read().drop("last_batch"), ["model", "segment"])
