"""Parse raw CSV extracts from upstream systems, preserving malformed lines for auditing.

Spark's CSV reader is too permissive here: it accepts "1e3", "NaN" and non-ASCII digits as numbers.
Lines are therefore read as text and validated against the declared schema with regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from segmentry.functions.numeric import finite_or_null
from segmentry.sources import files

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_SENTINEL_SEPARATOR = "\x1f\x1e\x1f"


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's ".csv" files as ``file_name`` and ``line``, dropping headers and byte order marks."""
    lines_df = spark.read.csv(
        directory,
        schema="line string",
        header=True,
        sep=_SENTINEL_SEPARATOR,
        quote="",
        pathGlobFilter="*.csv",
    )
    return lines_df.select(
        files.decode_file_name(col("_metadata.file_name")).alias("file_name"), "line"
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, required_fields: Sequence[str] = ("id",)
) -> DataFrame:
    """Parse each non-empty ``line`` into ``file_name``, ``valid``, the schema's fields and ``bad_line``.

    A line is valid if its field count matches the schema, none of ``required_fields`` is empty, and every
    number is in plain decimal notation and fits its type. Empty fields become null and other strings are
    unchanged. Invalid lines have null fields and are preserved verbatim in ``bad_line``.
    """
    is_well_formed = col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    split_df = lines_df.filter(col("line") != "").withColumn(
        "texts", when(is_well_formed, transform(raw_fields, _unquote))
    )

    values = struct(
        *(_cast_field(col("texts")[index], field) for index, field in enumerate(schema))
    )
    is_valid = col("texts").isNotNull()
    for index, field in enumerate(schema):
        is_parsed = col("values")[field.name].isNotNull()
        is_valid &= (
            is_parsed
            if field.name in required_fields
            else is_parsed | col("texts")[index].isNull()
        )

    validated_df = split_df.withColumn("values", values).withColumn("valid", is_valid)
    return validated_df.select(
        "file_name",
        "valid",
        *(when(col("valid"), col("values")[name]).alias(name) for name in schema.names),
        when(~col("valid"), col("line")).alias("bad_line"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's type, returning null if it is empty or not a plain number of that type."""
    data_type = field.dataType
    if isinstance(data_type, StringType):
        value = text
    elif isinstance(data_type, IntegralType):
        value = when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    elif isinstance(data_type, FractionalType):
        value = when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    else:
        raise TypeError(
            f"extracts hold text and numbers, but {field.name} is {data_type.simpleString()}"
        )
    return value.alias(field.name)
