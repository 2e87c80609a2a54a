"""Numeric encoding of the region column and the Korean range labels (bands)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, concat, lit, when

from segmentry.functions.categories import lookup, membership_flag
from segmentry.operators.reshape import text_columns

# Seoul, Gyeonggi and Incheon.
CAPITAL_AREA = ("서울", "경기", "인천")


def _build_frequency_bands(max_count: int) -> dict[str, int]:
    """Map "N times or more" labels to N, for N = 1 and each multiple of 10 up to ``max_count``."""
    return {f"{count}회 이상": count for count in (1, *range(10, max_count + 1, 10))}


# Label-to-value mapping for each band column. Spend bands map to midpoints in units of 10,000 won.
BANDS = {
    "band_spend": {
        "09.미사용": 0,
        "05.10만원-": 5,
        "04.10만원+": 20,
        "03.30만원+": 40,
        "02.50만원+": 75,
        "01.100만원+": 150,
    },
    "band_fee_cards": {"0개": 0, "1개이상": 1},
    "band_limit_raises": {"0회": 0, "1회이상": 1},
    "band_discounts_b0m": _build_frequency_bands(40),
    "band_discounts_r3m": _build_frequency_bands(40),
    "band_pc_visits_r6m": _build_frequency_bands(80),
    "band_app_visits_r6m": _build_frequency_bands(80),
    "band_pc_days_r6m": _build_frequency_bands(80),
}
OPTIONAL_BANDS = ("band_spend",)


def map_bands(
    df: DataFrame,
    strict: bool = False,
    validity_col: str | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Replace ``region`` with a capital-area flag and band labels with numbers. Unknown labels become null.

    Columns that are missing, already numeric or not listed in ``only`` are skipped, so the mapping is
    idempotent. A row is valid if all its required bands have known labels. ``validity_col`` names an output
    column for that flag, and ``strict`` fails the job on the first invalid row.
    """
    string_cols = [name for name in text_columns(df) if only is None or name in only]
    exprs: dict[str, Column] = {
        name: lookup(name, mapping)
        for name, mapping in BANDS.items()
        if name in string_cols
    }
    invalid_names = (
        when(value.isNull(), name)
        for name, value in exprs.items()
        if name not in OPTIONAL_BANDS
    )
    first_invalid = coalesce(*invalid_names, lit(None).cast("string"))

    if strict:
        # Assert in a filter, because Spark would prune the check from an unused projection.
        check = assert_true(
            first_invalid.isNull(),
            concat(lit("unknown or missing text in "), first_invalid),
        )
        df = df.filter(check.isNull())
    if "region" in string_cols:
        exprs["region"] = membership_flag("region", CAPITAL_AREA)
    if validity_col:
        exprs[validity_col] = first_invalid.isNull()
    return df.withColumns(exprs) if exprs else df
