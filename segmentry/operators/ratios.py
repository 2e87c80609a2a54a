"""Derived ratio features that describe card usage patterns independently of spending volume."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from segmentry.functions.categories import membership_flag
from segmentry.functions.columns import finite_sql
from segmentry.functions.numeric import finite_ratio, safe_div
from segmentry.operators.bands import CAPITAL_AREA
from segmentry.operators.reshape import require_columns


class Ratio(NamedTuple):
    """Definition of a ratio feature: its input columns and the formula applied to them."""

    inputs: tuple[str, ...]
    formula: Callable[..., Column]


def _smoothed_ratio(part: Column, whole: Column) -> Column:
    return safe_div(part, whole + 1)


SPENDING_RATIOS = {
    "offline_surge": Ratio(
        ("amt_offline_b0m", "amt_offline_r6m"),
        lambda current, total_6m: safe_div(current, total_6m / 6),
    ),
    "lump_recency": Ratio(("amt_lump_b0m", "max_amt_lump_r12m"), _smoothed_ratio),
    "avg_to_max_spend": Ratio(
        ("amt_credit_r3m", "max_amt_lump_r12m"),
        lambda total_3m, max_12m: _smoothed_ratio((total_3m + 1) / 3, max_12m),
    ),
    "billing_recency": Ratio(("billed_b0m", "billed_b5m"), _smoothed_ratio),
    "util_gap": Ratio(
        ("util_sales_r6m", "util_sales_cash_r6m"),
        lambda sales, sales_and_cash: sales - sales_and_cash,
    ),
    "card_concentration": Ratio(
        ("amt_top_card", "amt_credit_r3m", "amt_credit_debit_r3m"),
        lambda top_card, credit, credit_and_debit: _smoothed_ratio(
            top_card, credit + credit_and_debit
        ),
    ),
    "paid_to_billed": Ratio(("paid_b5m", "billed_b5m"), _smoothed_ratio),
    "lump_to_balance": Ratio(("amt_lump_b0m", "avg_bal_lump_6m"), _smoothed_ratio),
    "avg_rate": Ratio(
        ("rate_revolving", "rate_cash"), lambda revolving, cash: (revolving + cash) / 2
    ),
}
MEMBER_RATIOS = ("in_capital", "card_use_ratio", "partner_fee_ratio")


def with_spending_ratios(
    df: DataFrame, names: Iterable[str] = tuple(SPENDING_RATIOS)
) -> DataFrame:
    """Add the named spending and billing ratios. NaN and infinite inputs are treated as null."""
    ratios = {name: SPENDING_RATIOS[name] for name in names}
    require_columns(
        df, (column for ratio in ratios.values() for column in ratio.inputs)
    )
    return df.withColumns(
        {
            name: formula(*map(expr, map(finite_sql, inputs)))
            for name, (inputs, formula) in ratios.items()
        }
    )


def with_member_ratios(members_df: DataFrame) -> DataFrame:
    """Add the capital-area flag, the used-to-valid card ratio and the partner-to-basic fee ratio, all non-null."""
    return members_df.withColumns(
        {
            "in_capital": membership_flag("region", CAPITAL_AREA),
            "card_use_ratio": finite_ratio("cards_used_credit", "cards_valid_credit"),
            "partner_fee_ratio": finite_ratio("fee_partner", "fee_basic"),
        }
    )
