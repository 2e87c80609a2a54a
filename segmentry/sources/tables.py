"""Read and write Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from segmentry.operators.reshape import cast_columns, require_columns, select_columns
from segmentry.sources import files
from segmentry.sources.csv_files import read_csv


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as the file or directory ``name.parquet`` in ``data_dir``."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def read_by_extension(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a ".parquet" or ".csv" path. Without a ``schema``, CSV needs an extra pass for schema inference."""
    normalized_path = str(path).rstrip("/")
    if normalized_path.endswith(".parquet"):
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            normalized_path
        )
    if normalized_path.endswith(".csv"):
        return read_csv(spark, normalized_path, schema, multiline)
    raise ValueError(f"{path} is neither a .parquet nor a .csv path")


def read_customer_file(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read customers from Parquet or CSV. Integer ids are cast to bigint so seeded sampling matches across formats."""
    df = read_by_extension(
        spark,
        path,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        multiline,
    )
    require_columns(df, ["id"], path)
    return (
        cast_columns(df, {"id": "bigint"})
        if isinstance(df.schema["id"].dataType, IntegralType)
        else df
    )


def read_customers(
    spark: SparkSession, source: str, name: str = "train_features"
) -> DataFrame:
    """Read customers from ``source``: a ".parquet" or ".csv" path, or a data directory containing table ``name``."""
    if str(source).rstrip("/").endswith((".parquet", ".csv")):
        return read_customer_file(spark, source)
    return read_table(spark, source, name)


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of the table's contents that is independent of row order."""
    return df.selectExpr(
        "concat_ws(':', count(*), sum(CAST(xxhash64(*) AS DECIMAL(28))))"
    ).first()[0]


def write_table(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``directory`` and return it read back from storage."""
    path = files.child(directory, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_month_partitions(
    df: DataFrame, directory: str, name: str, keep_other_months: bool = True
) -> DataFrame:
    """Write a table partitioned by ``base_month`` and return the full table read back from storage.

    Overwrites only the months present in ``df``, or the whole table if ``keep_other_months`` is false. The write
    is idempotent: rerunning it, even after a partial failure, neither loses nor duplicates rows.
    """
    path = files.child(directory, f"{name}.parquet")
    overwrite_mode = "dynamic" if keep_other_months else "static"
    df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy("base_month").parquet(path)
    return read_month_partitions(df.sparkSession, path, df.schema)


def read_month_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table partitioned by ``base_month``, keeping the month as a string and the columns in schema order.

    Partition paths do not distinguish an empty string from null. Months are never null, so null is read as empty.
    """
    return select_columns(spark.read.schema(schema).parquet(path), schema.names).fillna(
        {"base_month": ""}
    )
