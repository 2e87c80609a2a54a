"""DuckDB SQL equivalents of the feature engineering jobs."""

from segmentry.feature_sets import STATIC_FEATURE_SETS
from segmentry.plans.profiles_sql import NUMERIC_FEATURES, cells

_ALL_CUSTOMERS = """(
    SELECT 'train' AS source, * FROM train_features
    UNION ALL BY NAME SELECT 'scoring' AS source, * FROM scoring_features)"""
_IN_CAPITAL = "coalesce(region IN ('서울', '경기', '인천'), false)::INT"

MEMBER_RATIO_COLUMNS = f"""
    {_IN_CAPITAL} AS in_capital,
    coalesce(cards_used_credit / nullif(cards_valid_credit, 0), 0) AS card_use_ratio,
    coalesce(fee_partner / nullif(fee_basic, 0), 0) AS partner_fee_ratio"""

MEMBER_RATIOS = f"SELECT id, base_month, {MEMBER_RATIO_COLUMNS} FROM member_monthly"


def _parse_count_band_sql(column: str, max_tens_digit: int) -> str:
    return f"try_cast(regexp_extract({column}, '^(1|[1-{max_tens_digit}]0)회 이상$', 1) AS INT) AS {column}"


MAP_BANDS = f"""
SELECT *, band_fee_cards + band_limit_raises + band_discounts_b0m + band_discounts_r3m + band_pc_visits_r6m
          + band_app_visits_r6m + band_pc_days_r6m IS NOT NULL AS valid
FROM (
    SELECT id, {_IN_CAPITAL} AS region,
           CASE band_spend WHEN '09.미사용' THEN 0 WHEN '05.10만원-' THEN 5 WHEN '04.10만원+' THEN 20
                WHEN '03.30만원+' THEN 40 WHEN '02.50만원+' THEN 75 WHEN '01.100만원+' THEN 150 END AS band_spend,
           CASE band_fee_cards WHEN '0개' THEN 0 WHEN '1개이상' THEN 1 END AS band_fee_cards,
           CASE band_limit_raises WHEN '0회' THEN 0 WHEN '1회이상' THEN 1 END AS band_limit_raises,
           {_parse_count_band_sql("band_discounts_b0m", 4)}, {_parse_count_band_sql("band_discounts_r3m", 4)}, {_parse_count_band_sql("band_pc_visits_r6m", 8)},
           {_parse_count_band_sql("band_app_visits_r6m", 8)}, {_parse_count_band_sql("band_pc_days_r6m", 8)}
    FROM train_features)
"""


def _safe_div_sql(numerator: str, denominator: str) -> str:
    return f"if(({denominator}) = 0, 0, ({numerator}) / ({denominator}))"


def _finite_or_null_sql(column: str) -> str:
    return f"if(isfinite({column}), {column}, NULL)"


_RATIO_COLUMNS = f"""
    {_safe_div_sql("amt_offline_b0m", "amt_offline_r6m / 6")} AS offline_surge,
    {_safe_div_sql("amt_lump_b0m", "max_amt_lump_r12m + 1")} AS lump_recency,
    {_safe_div_sql("(amt_credit_r3m + 1) / 3", "max_amt_lump_r12m + 1")} AS avg_to_max_spend,
    {_safe_div_sql("billed_b0m", "billed_b5m + 1")} AS billing_recency,
    {_finite_or_null_sql("util_sales_r6m")} - {_finite_or_null_sql("util_sales_cash_r6m")} AS util_gap,
    {_safe_div_sql("amt_top_card", "amt_credit_r3m + amt_credit_debit_r3m + 1")} AS card_concentration,
    {_safe_div_sql("paid_b5m", "billed_b5m + 1")} AS paid_to_billed,
    {_safe_div_sql("amt_lump_b0m", "avg_bal_lump_6m + 1")} AS lump_to_balance,
    ({_finite_or_null_sql("rate_revolving")} + {_finite_or_null_sql("rate_cash")}) / 2 AS avg_rate"""

DERIVED_RATIOS = f"SELECT id, {_RATIO_COLUMNS} FROM train_features"


def _train_quartile_score_sql(metric: str) -> str:
    quartiles = (
        f"quantile_cont({metric}, {p}) FILTER (source = 'train') OVER ()"
        for p in (0.25, 0.5, 0.75)
    )
    return "1 + " + " + ".join(
        f"({metric} > {quartile})::INT" for quartile in quartiles
    )


FINAL_FEATURES = f"""
SELECT source, id, recency, frequency, monetary, {_train_quartile_score_sql("recency")} AS r_score,
       {_train_quartile_score_sql("frequency")} AS f_score, {_train_quartile_score_sql("monetary")} AS m_score, {_RATIO_COLUMNS}
FROM (
    SELECT *, tenure_months AS recency, greatest(list_sum([cnt_credit_r6m, amt_inst_r6m]), 0)::BIGINT AS frequency,
           greatest(list_sum([amt_lump_r6m, amt_inst_r6m, amt_cash_r6m, amt_debit_r6m, amt_loan_r6m]), 0)::BIGINT
               AS monetary
    FROM {_ALL_CUSTOMERS})
"""


def _label_encode_sql(column: str) -> str:
    categories_sql = (
        f"(SELECT DISTINCT coalesce({column}, 'nan') AS text FROM train_features)"
    )
    codes_sql = f"(SELECT text, row_number() OVER (ORDER BY text) - 1 AS code FROM {categories_sql})"
    return f"""coalesce((SELECT code FROM {codes_sql} WHERE text = coalesce(customer.{column}, 'nan')),
                        (SELECT count(*) FROM {categories_sql}))::INT AS {column}"""


LABEL_ENCODE = f"""
SELECT source, id, {_label_encode_sql("age_group")}, {_label_encode_sql("top_industry")}, {_label_encode_sql("employer")} FROM {_ALL_CUSTOMERS} customer
"""

IMPUTE_MISSING = f"""
WITH long_rows AS ({cells(f"SELECT id, {NUMERIC_FEATURES} FROM train_features", "id")}),
averages AS (SELECT feature, avg(value) AS mean, median(value) AS median FROM long_rows GROUP BY ALL),
modes AS (
    SELECT feature, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT feature, value, count(*) AS n FROM long_rows WHERE value IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT id, feature, coalesce(mean, 0) AS by_mean, coalesce(median, 0) AS by_median, coalesce(mode, 0) AS by_mode,
       0::DOUBLE AS by_constant
FROM long_rows JOIN averages USING (feature) LEFT JOIN modes USING (feature) WHERE value IS NULL
"""


def feature_set_columns_sql(name: str) -> str:
    """Return a ``COLUMNS`` expression that selects a static feature set, in table order."""
    return f"COLUMNS('^({'|'.join(STATIC_FEATURE_SETS[name])})$')"


STANDARDIZE = f"""
SELECT source, id,
       ({feature_set_columns_sql("cde")} - avg({feature_set_columns_sql("cde")}) FILTER (source = 'train') OVER ())
       / coalesce(nullif(stddev_pop({feature_set_columns_sql("cde")}) FILTER (source = 'train') OVER (), 0), 1) AS '\\1'
FROM {_ALL_CUSTOMERS}
"""
