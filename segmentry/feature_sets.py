"""Named feature sets for the wide modelling tables.

A resolved set lists its stored columns in table order, followed by its derived ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from segmentry.operators.ratios import SPENDING_RATIOS

# A feature set name or an explicit list of features.
Features = str | Sequence[str]

# First and last column (inclusive) of the range used by the baseline model.
_BASE_COLUMN_RANGE = ("region", "chg_bal_loan")

_BILLING_FEATURES = "billed_b0m billed_b2m billed_b5m paid_b0m paid_b2m paid_b5m invoice_b0m invoice_r3m invoice_r6m"

# Features that separate segments A and B: instalments, travel and rewards.
_AB_FEATURES = f"""
    amt_inst3_r12m amt_inst3_free_r12m amt_inst_r12m amt_lump_r12m
    amt_inst_free_r3m amt_inst_free_r6m amt_inst_free_r12m amt_offline_r3m amt_offline_r6m
    amt_lodging amt_top_card amt_top_industry max_amt_lump_r12m
    cnt_inst_free_r12m cnt_inst3_free_r12m cnt_declined_typo_r3m {_BILLING_FEATURES}
    miles_earned_r3m miles_converted_b0m bal_inst_b0m bal_inst_free_b0m avg_bal_lump_abroad_6m
"""

# Features that separate segments C, D and E: spend amount and transaction frequency.
_CDE_FEATURES = f"""
    amt_lump_b0m amt_lump_r3m amt_lump_r6m amt_lump_r12m amt_offline_b0m amt_offline_r3m amt_offline_r6m
    amt_credit_r3m amt_credit_debit_r3m amt_top_card max_amt_lump_r12m
    cnt_credit_r12m cnt_sales_r12m cnt_lump_r12m cnt_credit_r6m cnt_offline_b0m cnt_merchants {_BILLING_FEATURES}
"""

# Columns with the largest loadings on the leading principal components.
_BROAD_FEATURES = """
    band_spend is_lump_only_eligible months_since_app app_visits_b0m app_days_b0m app_days_r6m app_months_r6m
    web_finance_r3m web_finance_r6m web_prepay_r3m web_prepay_r6m
    rate_cash rate_revolving rate_rv_cash rate_loan rate_rv_min_pay
    amt_credit_r3m amt_credit_debit_r3m amt_lump_b0m amt_loan_total amt_last_loan
    billed_b0m billed_b2m billed_b5m invoice_b0m invoice_r3m invoice_r6m bal_lump_b0m bal_lump_b1m bal_lump_b2m
    bal_loan_b0m bal_loan_b1m bal_loan_b2m bal_loan_b3m bal_loan_b4m bal_loan_b5m bal_rv_lump_b0m
    avg_bal_lump_3m avg_bal_lump_6m avg_bal_rv_lump_3m avg_bal_rv_lump_6m avg_bal_loan_3m avg_bal_loan_6m
    avg_bal_rv_3m avg_bal_inst_3m
"""

# Candidate features for separating C and D: card usage, rates, credit utilization and balances.
_CD_BASE_FEATURES = f"""
    {_CDE_FEATURES} band_spend rate_cash rate_revolving
    util_sales_r3m util_sales_r6m util_max_sales_r3m util_max_sales_r6m util_sales_cash_r6m
    amt_loan_total amt_last_loan bal_lump_b0m bal_lump_b1m bal_lump_b2m bal_inst_b0m bal_inst_b1m bal_inst_b2m
    bal_loan_b0m bal_loan_b1m bal_loan_b2m bal_loan_b3m bal_loan_b4m bal_loan_b5m bal_rv_lump_b0m bal_inst_free_b0m
    avg_bal_lump_3m avg_bal_lump_6m avg_bal_rv_lump_3m avg_bal_rv_lump_6m avg_bal_inst_3m avg_bal_inst_6m
    avg_bal_loan_3m avg_bal_loan_6m avg_bal_rv_3m
"""

# Candidates selected for the C-vs-D model, plus the ratios that replace the rest.
_CD_FEATURES = """
    amt_credit_debit_r3m amt_offline_r6m max_amt_lump_r12m cnt_merchants billed_b5m paid_b5m
    avg_bal_lump_6m util_sales_cash_r6m rate_revolving
    offline_surge lump_recency avg_to_max_spend billing_recency util_gap card_concentration
    paid_to_billed lump_to_balance
"""

STATIC_FEATURE_SETS = {
    name: tuple(dict.fromkeys(columns.split()))
    for name, columns in {
        "ab": _AB_FEATURES,
        "cde": _CDE_FEATURES,
        "broad": _BROAD_FEATURES,
        "e": _AB_FEATURES + _CDE_FEATURES + _BROAD_FEATURES,
        "cd_base": _CD_BASE_FEATURES,
        "cd": _CD_FEATURES,
    }.items()
}


def resolve_feature_set(
    feature_set: Features, table_columns: Sequence[str]
) -> list[str]:
    """Resolve a named feature set against a table's columns. An explicit list is deduplicated and kept in order.

    Raises ``ValueError`` for an unknown set name, or for a feature that is neither a column nor a derived ratio.
    """
    columns = list(table_columns)
    if not isinstance(feature_set, str):
        return _validate_features(list(dict.fromkeys(feature_set)), columns)
    if feature_set == "base":
        first, last = map(
            columns.index, _validate_features(list(_BASE_COLUMN_RANGE), columns)
        )
        return columns[first : last + 1]
    if feature_set not in STATIC_FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {feature_set!r}; choose from base, {', '.join(STATIC_FEATURE_SETS)}"
        )
    features = _validate_features(list(STATIC_FEATURE_SETS[feature_set]), columns)
    stored_cols = [
        name for name in columns if name in features and name not in SPENDING_RATIOS
    ]
    return stored_cols + [name for name in features if name in SPENDING_RATIOS]


def _validate_features(features: list[str], columns: Sequence[str]) -> list[str]:
    missing = [
        name for name in features if name not in columns and name not in SPENDING_RATIOS
    ]
    if missing:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")
    return features
