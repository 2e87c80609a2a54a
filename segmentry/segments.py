"""The five customer segments and their associated column names.

A is the VIP segment, B high-risk, C stable, D balanced and E low-activity. Their codes are 0 to 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from segmentry.functions.categories import encode_category, decode_category

SEGMENTS = ("A", "B", "C", "D", "E")
PROBABILITY_COLUMNS = tuple(f"p_{segment.lower()}" for segment in SEGMENTS)
THRESHOLD_COLUMNS = tuple(f"t_{segment.lower()}" for segment in SEGMENTS)


def filter_by_segments(df: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Keep the rows whose segment exactly matches one of ``segments``; padded or lowercase values do not match.

    An integer-encoded ``segment`` column is decoded to letters first.
    """
    if "segment" not in df.columns:
        raise ValueError("the table lacks the column segment")
    if isinstance(df.schema["segment"].dataType, IntegralType):
        df = df.withColumn("segment", decode_segment("segment"))
    return df.filter(col("segment").isin(*segments))


def with_segment_label(df: DataFrame) -> DataFrame:
    """Keep the rows with a known segment and add its code as ``label``."""
    return filter_by_segments(df).withColumn(
        "label", encode_category("segment", SEGMENTS)
    )


def decode_segment(code: Column | str) -> Column:
    """Decode a segment code to its letter, or null if the code is unknown."""
    return decode_category(code, SEGMENTS)


def array_to_segment_columns(
    array_col: str, output_cols: Sequence[str] = PROBABILITY_COLUMNS
) -> list[Column]:
    """Expand an array column with one element per segment into named columns."""
    return [col(array_col)[code].alias(name) for code, name in enumerate(output_cols)]
