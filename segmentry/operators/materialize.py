"""Helpers to materialize DataFrames for reuse and to check their size before a collect or broadcast."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.sources import scratch

SMALL_ROWS = 100_000
SMALL_TABLE_MAX_BYTES = 32 * 2**20


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, so that it survives executor loss."""
    scratch.get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary as an in-memory local DataFrame if it is small, or as a checkpoint otherwise.

    Call ``isLocal()`` on the result to tell the two cases apart.
    """
    head = summary.limit(SMALL_ROWS + 1).toArrow()
    if head.num_rows > SMALL_ROWS or head.nbytes > SMALL_TABLE_MAX_BYTES:
        return freeze(summary)
    return summary.sparkSession.createDataFrame(head, summary.schema)


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small. A large one uses a shuffle join."""
    materialized_df = materialize_summary(summary)
    return broadcast(materialized_df) if materialized_df.isLocal() else materialized_df


def coalesce_if_small(materialized_df: DataFrame) -> DataFrame:
    """Coalesce a materialized summary to one partition if it is small, so that later steps need no shuffle."""
    return materialized_df.coalesce(1) if materialized_df.isLocal() else materialized_df


def collect_small(summary: DataFrame, what: str) -> list[Row]:
    """Collect fitted statistics to the driver. Raises instead of truncating if they exceed ``SMALL_ROWS`` rows."""
    head = summary.limit(SMALL_ROWS + 1).toArrow()
    if head.num_rows > SMALL_ROWS:
        raise ValueError(f"more than {SMALL_ROWS:,} {what}")
    return [Row(**record) for record in head.to_pylist(maps_as_pydicts="strict")]


def choose_num_partitions(
    spark: SparkSession, n_rows: int, least_rows: int, most_rows: int
) -> int:
    """Return a partition count for ``n_rows`` rows.

    Uses one partition per ``least_rows`` rows, up to one per core, and more if any would exceed ``most_rows``.
    """
    usable_cores = min(
        math.ceil(n_rows / least_rows), spark.sparkContext.defaultParallelism
    )
    return max(1, usable_cores, math.ceil(n_rows / most_rows))


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer. Otherwise return the input without a shuffle."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def create_small_df(
    spark: SparkSession, lines: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with the given ``schema`` from driver-side rows, such as a report on fitted statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in lines]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
