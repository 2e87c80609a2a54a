"""Label encoding for string columns, fitted on training data and reused on new data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
)

from segmentry.functions.categories import decode_category
from segmentry.functions.columns import as_column, quoted
from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import (
    SMALL_TABLE_MAX_BYTES,
    SMALL_ROWS,
    collect_small,
)
from segmentry.operators.ranking import with_row_index
from segmentry.operators.reshape import require_columns
from segmentry.sources.tables import read_table, write_table

NULL_PLACEHOLDER = "nan"
_CODES_TABLE = "category_codes"


class VocabularyStats(NamedTuple):
    """The number of distinct values in a column and their total size in bytes."""

    n_codes: int = 0
    n_bytes: int = 0


def _as_string_sql(name: str) -> str:
    return f"coalesce(string({quoted(name)}), '{NULL_PLACEHOLDER}')"


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each value as its 0-based index among the column's distinct training values, sorted by code point.

    Null gets the same code as the string "nan", and all unseen values get the next unused code.
    ``codes`` (``column_name``, ``category``, ``code``) stays distributed because free-text columns can have nearly
    one distinct value per row. MLlib's ``StringIndexer`` would have to hold them all in one process.
    """

    codes: DataFrame
    vocabularies: Mapping[str, VocabularyStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LabelEncoder:
        """Index the distinct values of all ``columns`` in one pass."""
        require_columns(df, columns)
        long_df = df.selectExpr(
            f"posexplode(array({', '.join(map(_as_string_sql, columns))})) AS (slot, category)"
        )
        codes_df = with_row_index(long_df.distinct(), ["slot"], ["category"], "code")
        return cls._of(
            codes_df.select(
                decode_category("slot", columns).alias("column_name"),
                "category",
                "code",
            ),
            columns,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LabelEncoder:
        """Load an encoder written by ``save``."""
        return cls._of(read_table(spark, folder, _CODES_TABLE))

    @classmethod
    def _of(cls, codes_df: DataFrame, columns: Sequence[str] = ()) -> LabelEncoder:
        sizes_df = codes_df.groupBy("column_name").agg(
            count("*"), F.sum(octet_length("category"))
        )
        stats = {
            name: VocabularyStats(*size)
            for name, *size in sorted(collect_small(sizes_df, "encoded columns"))
        }
        return cls(codes_df, dict.fromkeys(columns, VocabularyStats()) | stats)

    def save(self, folder: str) -> None:
        """Write the code mappings to the ``category_codes`` table."""
        write_table(self.codes, folder, _CODES_TABLE)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace categories with their codes, or add the codes as new columns if ``suffix`` is set."""
        require_columns(df, self.vocabularies)
        for name, vocabulary in self.vocabularies.items():
            joined_df = self._look_up(
                df.withColumn("_category", expr(_as_string_sql(name))),
                name,
                "_category",
            )
            code_type = "int" if vocabulary.n_codes < 2**31 else "bigint"
            code = coalesce("_code", lit(vocabulary.n_codes)).cast(code_type)
            df = joined_df.withColumn(name + suffix, code).drop("_category", "_code")
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their categories. The code for unseen values decodes to null."""
        require_columns(df, self.vocabularies)
        for name in self.vocabularies:
            joined_df = self._look_up(
                df.withColumn("_code", as_column(name).cast("bigint")), name, "_code"
            )
            df = joined_df.withColumn(name, col("_category")).drop("_category", "_code")
        return df

    def _look_up(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Left join a column's code table: broadcast it if small, otherwise shuffle and salt hot keys such as null."""
        lookup_df = self.codes.filter(col("column_name") == name).selectExpr(
            "category AS _category", "code AS _code"
        )
        n_codes, n_bytes = self.vocabularies[name]
        if n_codes <= SMALL_ROWS and n_bytes <= SMALL_TABLE_MAX_BYTES:
            return df.join(broadcast(lookup_df), key, "left")
        return lookup_join(df, [lookup_df], [key])
