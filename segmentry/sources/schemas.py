"""Schemas and column groups of the issuer's tables. Streaming and CSV sources need an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from segmentry.segments import PROBABILITY_COLUMNS


def _fields(data_type: DataType, names: Iterable[str]) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_ID = StructField("id", LongType())
_BASE_MONTH = StructField("base_month", StringType())
_LOADED_AT = StructField("loaded_at", TimestampType())
_SEGMENT = StructField("segment", StringType())

SNAPSHOT_KEYS = ("id", "base_month")
# The month covered by the wide modelling tables, and the default for single-month jobs.
ANALYSIS_MONTH = "201812"

RECENCY_COLUMNS = ("months_since_credit", "months_since_debit", "months_since_loan")
FREQUENCY_PRODUCTS = ("credit", "debit")
MONETARY_PRODUCTS = ("lump", "inst", "cash", "debit", "loan")
BILLING_MEASURES = (
    "prepaid_r6m",
    "amt_inst3_r12m",
    "amt_loan_total",
    "paid_overdue_b0m",
    "paid_early_b2m",
    "billed_b2m",
    "billed_b5m",
)
SPEND_MEASURES = (
    *(
        f"cnt_{product}_r{months}m"
        for product in FREQUENCY_PRODUCTS
        for months in (6, 12)
    ),
    *(
        f"amt_{product}_r{months}m"
        for product in MONETARY_PRODUCTS
        for months in (6, 12)
    ),
    *BILLING_MEASURES,
)
BALANCE_MEASURES = (
    "overdue_recent",
    "bal_sold_b1m",
    "cnt_rv_carry_r6m",
    "avg_bal_6m",
    *(
        f"avg_bal_{product}_6m"
        for product in ("lump", "rv", "rv_lump", "inst", "cash", "loan")
    ),
)

SPEND = StructType(
    [
        _ID,
        _BASE_MONTH,
        StructField("file_name", StringType()),
        _LOADED_AT,
        *_fields(IntegerType(), RECENCY_COLUMNS),
        *_fields(LongType(), SPEND_MEASURES),
    ]
)
BALANCE = StructType(
    [_ID, _BASE_MONTH, _LOADED_AT, *_fields(LongType(), BALANCE_MEASURES)]
)
CLASS_SCORES = StructType(
    [
        _ID,
        StructField("model", StringType()),
        StructField("fold", IntegerType()),
        _SEGMENT,
        *_fields(DoubleType(), PROBABILITY_COLUMNS),
    ]
)
ROSTER = StructType([_ID, _SEGMENT])
EXTRACT = StructType(
    [
        _ID,
        *_fields(StringType(), ("region", "employer")),
        *_fields(LongType(), ("amt_credit_b1m", "cnt_credit_b1m")),
        StructField("util_b1m", DoubleType()),
    ]
)


def feature_file_schema(features: Iterable[str]) -> StructType:
    """Build the schema of an exchange file with an id and numeric feature columns."""
    return StructType([_ID, *_fields(DoubleType(), features)])
