"""Categorical encoding and decoding. Strings match exactly, without trimming or case folding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, map_from_arrays, try_element_at, when

from segmentry.functions.columns import array_literal, as_column


def membership_flag(value: Column | str, members: Sequence) -> Column:
    """Return 1 if the value is in ``members``, otherwise 0 (also for null)."""
    return when(as_column(value).isin(*members), 1).otherwise(0)


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(array_literal(mapping), array_literal(mapping.values())),
        as_column(key),
    )


def encode_category(value: Column | str, categories: Sequence) -> Column:
    """Return the 0-based index of the value in ``categories``, or null if it is not listed."""
    return lookup(value, {category: code for code, category in enumerate(categories)})


def decode_category(code: Column | str, categories: Sequence[str]) -> Column:
    """Return the category at the 0-based index ``code``, or null if it is out of range."""
    return get(array_literal(categories, "string"), as_column(code).cast("int"))
