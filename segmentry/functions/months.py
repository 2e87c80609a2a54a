"""Column expressions for months formatted as YYYYMM strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lpad,
    substring,
    unix_seconds,
    when,
    year,
)

from segmentry.functions.columns import as_column

MONTH_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"
_SECONDS_PER_DAY = 86_400


def is_valid_month(month: Column | str) -> Column:
    """Check whether the entire string is a valid YYYYMM month."""
    return as_column(month).rlike(rf"\A{MONTH_PATTERN}\z")


def extract_month_prefix(file_name: Column | str) -> Column:
    """Extract the YYYYMM prefix of a file name, or return null if it does not start with a valid month."""
    prefix = substring(as_column(file_name), 1, 6)
    return when(is_valid_month(prefix), prefix)


def month_index(month: Column | str) -> Column:
    """Convert a month to a sequential index that increases by one per month, or null if the month is invalid."""
    month = as_column(month)
    return when(
        is_valid_month(month),
        month.substr(1, 4).try_cast("int") * 12 + month.substr(5, 2).try_cast("int"),
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC calendar month of a timestamp, regardless of the session time zone."""
    day = date_from_unix_date(
        floor(unix_seconds(as_column(timestamp)) / _SECONDS_PER_DAY).cast("int")
    )
    return lpad((year(day) * 100 + F.month(day)).cast("string"), 6, "0")
