"""Shared streaming utilities: a file source, trigger setup and fault-tolerant sinks.

Each job stores its checkpoints under ``progress`` in its output directory. Restarting it with the same
directory resumes from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from segmentry.sources import files
from segmentry.sources.stored_table import StoredTable

FILES_PER_BATCH = 1_000


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in a directory as a stream, processing each file once."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(directory)
    )


def _start_query(
    writer: DataStreamWriter, output_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "5 minutes"), or else processes available data and stops."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", files.child(output_dir, "progress", name)
    ).start()


def start_append_sink(
    df: DataFrame,
    output_dir: str,
    name: str,
    interval: str | None,
    divided_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to the table ``name``. Spark's file sink logs each batch's files, so replays create no duplicates."""
    writer = df.writeStream.format("parquet").option(
        "path", files.child(output_dir, f"{name}.parquet")
    )
    return _start_query(writer.partitionBy(*divided_by), output_dir, name, interval)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each batch's new or updated rows and its batch id. A restart may replay the last batch."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(handler),
        output_dir,
        name,
        interval,
    )


def start_totals_sink(
    totals_df: DataFrame,
    table: StoredTable,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Overwrite ``table`` with the running totals of a small aggregation after each micro-batch."""
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return _start_query(writer, output_dir, name, interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
