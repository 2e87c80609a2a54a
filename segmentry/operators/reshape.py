"""Helpers to select, validate and reshape columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import DataType, NumericType, StringType

from segmentry.functions.categories import decode_category
from segmentry.functions.columns import as_column, double_array, quoted
from segmentry.functions.numeric import finite_or_null


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the table"
) -> None:
    """Fail fast with a ``ValueError`` that lists every required column missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in dict.fromkeys(names) if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{description} lacks the columns {', '.join(missing_cols)}")


def _columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Sequence[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns in schema order."""
    return _columns_of_type(df, StringType, exclude)


def select_columns(df: DataFrame, *name_lists: Iterable[str]) -> DataFrame:
    """Select the columns named in all lists, deduplicated and in order of first occurrence."""
    names = list(dict.fromkeys(name for names in name_lists for name in names))
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    require_columns(df, expressions)
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types."""
    return replace_columns(
        df,
        {
            name: f"CAST({quoted(name)} AS {sql_type})"
            for name, sql_type in types.items()
        },
    )


def drop_repeated_columns(df: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, keeping the first occurrence."""
    names = df.columns
    first_indices = {name: names.index(name) for name in names}
    if len(first_indices) == len(names):
        return df
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(names))))
    return renamed_df.selectExpr(
        *(f"c{index} AS {quoted(name)}" for name, index in first_indices.items())
    )


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name.

    Missing columns are filled with nulls, and numeric columns are widened to a common type.
    """
    if not dfs:
        raise ValueError("there are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return stack(dfs[:middle]).unionByName(
        stack(dfs[middle:]), allowMissingColumns=True
    )


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows in the given order. Spark runs this as a top-k query, without a full sort."""
    return df.orderBy(*order_by).limit(n_rows)


def melt(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, the index into ``features`` as ``slot``, and the ``value``.

    Values are doubles, with NaN and infinities replaced by null. Long format lets one small aggregation handle
    any number of features, and an index is cheaper to group by than a name; ``with_feature_names`` restores the names.
    """
    id_cols = [as_column(name) for name in keep]
    long_df = df.select(
        *id_cols, posexplode(double_array(features)).alias("slot", "value")
    )
    return long_df.withColumn("value", finite_or_null("value"))


def with_feature_names(summary_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``slot`` index column produced by ``melt`` with the ``feature`` name."""
    return summary_df.withColumn(
        "slot", decode_category("slot", features)
    ).withColumnRenamed("slot", "feature")
