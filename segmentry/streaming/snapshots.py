"""Streaming versions of the snapshot loads. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from segmentry.operators.counts import count_by
from segmentry.reporting import write_report
from segmentry.sources import files, schemas
from segmentry.sources.deliveries import parse_delivery_month
from segmentry.sources.stored_table import MergeOnReadTable, StoredTable
from segmentry.sources.tables import read_month_partitions
from segmentry.streaming import plumbing
from segmentry.streaming.plumbing import FILES_PER_BATCH

MERGED_SPEND = StructType([*schemas.SPEND, StructField("stated_month", StringType())])


def merged_spend(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the spend rows merged so far, with each row's original month in ``stated_month``."""
    return read_month_partitions(
        spark, files.child(output_dir, "merged_spend.parquet"), MERGED_SPEND
    )


def refused_files(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of rejected files and their row counts."""
    schema = StructType.fromDDL("file_name string, n_rows bigint")
    return StoredTable(spark, files.child(output_dir, "refused_files"), schema)


def merge_arriving_spend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming spend rows to the merged table, partitioned by the month parsed from ``file_name``.

    Rows from files that are not monthly deliveries are rejected and counted in ``refused_files``. Returns a
    per-month summary of the merged table.
    """
    stream_df = plumbing.read_parquet_stream(
        spark, input_dir, schemas.SPEND, files_per_batch
    )
    parsed_df = stream_df.withColumns(
        {"base_month": parse_delivery_month(), "stated_month": col("base_month")}
    )
    accepted_df = parsed_df.filter("base_month IS NOT NULL")
    rejected_counts_df = count_by(parsed_df.filter("base_month IS NULL"), "file_name")
    rejected_table = refused_files(spark, output_dir)
    plumbing.await_queries(
        plumbing.start_append_sink(
            accepted_df, output_dir, "merged_spend", interval, divided_by=["base_month"]
        ),
        plumbing.start_totals_sink(
            rejected_counts_df, rejected_table, output_dir, "refused_files", interval
        ),
    )
    write_report(rejected_table.read(), output_dir, "refused_files")
    return (
        merged_spend(spark, output_dir)
        .groupBy("base_month")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT file_name) AS n_files"),
            expr("count_if(stated_month != base_month) AS n_restamped"),
            expr("sum(coalesce(amt_lump_r6m, 0)) AS amt_lump_r6m"),
        )
    )


def latest_balances(spark: SparkSession, output_dir: str) -> MergeOnReadTable:
    """Return the table holding each customer's most recent balance."""
    path = files.child(output_dir, "latest_balances")
    return MergeOnReadTable(
        spark, path, schemas.BALANCE, keys=["id"], version=["base_month", "loaded_at"]
    )


def track_latest_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest balance, by month and then load time, from out-of-order snapshots and corrections.

    The stored table is the only state, so executors hold no per-customer data in memory between batches.
    The cost of a micro-batch scales with its own size, not the table's.
    """
    table = latest_balances(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    stream_df = plumbing.read_parquet_stream(
        spark, input_dir, schemas.BALANCE, files_per_batch
    )
    plumbing.await_queries(
        plumbing.start_foreach_batch(
            stream_df, upsert_batch, output_dir, "latest_balances", interval
        )
    )
    return table.read()
