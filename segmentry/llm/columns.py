"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_RANK = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words matching ``pattern``. By default, words are separated by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text without materializing them."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. All-ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, divisor)


def document_key_columns(rank: Column | None = None) -> dict[str, Column]:
    """Return two non-null key columns that identify and order documents: id or ``rank`` (nulls last), then text hash.

    Rows with equal keys are duplicates of the same document.
    """
    rank = col("doc_id") if rank is None else rank
    return {
        "rank": coalesce(rank.cast("long"), lit(NULL_RANK)),
        "text_hash": xxhash64(text_or_empty()),
    }


def row_hash() -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return xxhash64(struct("*").cast("string"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A separate projection does not guarantee this: the optimizer may inline its expression into a lambda or a filter,
    where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def pack_columns(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into the struct ``row`` to avoid name collisions with the added ``working_cols``."""
    return input_df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_columns(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse ``pack_columns`` and add ``result_cols``, replacing any input columns of the same name."""
    row = col("row")
    columns = {
        name.lower(): row[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns.update({name: column.alias(name) for name, column in result_cols.items()})
    return packed_df.select(*columns.values())
