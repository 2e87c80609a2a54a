"""List and read monthly snapshot deliveries, whose names start with their month: ``201807_spend.parquet``."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, split, substring, when
from pyspark.sql.types import StructType

from segmentry.functions.months import MONTH_PATTERN, extract_month_prefix
from segmentry.operators.materialize import create_small_df
from segmentry.operators.reshape import stack
from segmentry.session import run_concurrently
from segmentry.sources import files

EXTENSION = ".parquet"


@dataclass(frozen=True)
class DeliveryListing:
    """Directory entries: accepted deliveries, rejected Parquet files with no month prefix, and skipped others."""

    accepted: tuple[str, ...]
    rejected: tuple[str, ...]
    skipped: tuple[str, ...]


def parse_delivery_month(file_name_col: str = "file_name") -> Column:
    """Parse the month from a delivery's file name, or return null if it is not a valid delivery name."""
    return when(
        col(file_name_col).endswith(EXTENSION), extract_month_prefix(file_name_col)
    )


def list_deliveries(spark: SparkSession, directory: str) -> DeliveryListing:
    """Classify a directory's entries by name, without opening them."""
    accepted, rejected, skipped = [], [], []
    for name in files.list_dir(spark, directory):
        if not name.endswith(EXTENSION):
            skipped.append(name)
        else:
            (accepted if re.match(MONTH_PATTERN, name) else rejected).append(name)
    return DeliveryListing(tuple(accepted), tuple(rejected), tuple(skipped))


def read_deliveries(
    spark: SparkSession,
    directory: str,
    names: Sequence[str],
    expected_schema: StructType | str | None = None,
) -> DataFrame:
    """Read the given deliveries, each a Parquet file or a directory of part files, and union them by column name.

    ``file_name`` and ``base_month`` are derived from the delivery's name and overwrite any values in the data.
    The columns of ``expected_schema`` come first and are present even if no delivery contains them.
    """
    template_dfs = (
        [create_small_df(spark, [], expected_schema)] if expected_schema else []
    )
    if not names:
        if not template_dfs:
            raise ValueError(f"{directory} holds no monthly deliveries")
        return template_dfs[0]
    paths = [files.child(directory, files.escape_glob(name)) for name in names]
    path_components = split(
        regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?/", ""), "/"
    )
    file_name = files.decode_file_name(path_components[files.depth(spark, directory)])
    union_df = stack(
        template_dfs
        + [
            df.withColumn("file_name", file_name)
            for df in _scan_by_schema(spark, paths)
        ]
    )
    return union_df.withColumn("base_month", substring("file_name", 1, 6))


def _scan_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read all paths in a single scan, falling back to one scan per schema if column types conflict."""
    try:
        return [spark.read.parquet(*paths, mergeSchema=True)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    schemas = run_concurrently(
        spark, [lambda path=path: spark.read.parquet(path).schema for path in paths]
    )
    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, schemas):
        paths_by_schema[schema].append(path)
    return [
        spark.read.schema(schema).parquet(*schema_paths)
        for schema, schema_paths in paths_by_schema.items()
    ]
