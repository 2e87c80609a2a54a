"""Read and write CSV exchange files: UTF-8 with a header row, and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from segmentry.functions.columns import as_column
from segmentry.operators.reshape import require_columns, select_columns, text_columns
from segmentry.sources import files

# Spark's writer trims fields by default, which would turn the unknown segment "D " into D.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader parses both unquoted empty fields and fields equal to nullValue as null. Using a sentinel
# that never occurs in the data preserves quoted empty fields as empty strings.
_NULL_SENTINEL = "\x00null\x00"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, directory: str, name: str) -> str:
    """Overwrite ``name.csv``, a directory of CSV part files that each have a header, and return its path.

    Nulls are written as empty fields and empty strings as ``""``, so both round-trip through ``read_csv``.
    """
    path = files.child(directory, f"{name}.csv")
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT
    ).csv(path)
    return path


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string column contains a line break, so that its CSV must be read with ``multiline``."""
    return not df.filter(
        concat_ws("", *map(as_column, text_columns(df))).rlike(r"[\r\n]")
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the columns of ``schema``, matched by name, from CSV with or without a byte order mark.

    The files may contain extra columns, in any order. A missing column or a type mismatch fails the read.
    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """

    def build_reader():
        return spark.read.options(
            **_CSV_OPTIONS,
            multiLine=multiline,
            nullValue=_NULL_SENTINEL,
            mode="FAILFAST",
        )

    if schema is None:
        return build_reader().csv(path, inferSchema=True)
    header_df = build_reader().csv(path)
    require_columns(header_df, schema.names, path)
    file_fields = [
        schema[field.name] if field.name in schema.names else field
        for field in header_df.schema
    ]
    return select_columns(
        build_reader().csv(path, schema=StructType(file_fields), enforceSchema=False),
        schema.names,
    )
