"""DuckDB SQL equivalents of the RFM jobs."""

from segmentry.plans.snapshots_sql import IS_LABELLED, MEMBERS

RECENCY = "least(months_since_credit, months_since_debit, months_since_loan)"
RECENCY_SCORE = "CASE WHEN recency = 0 THEN 4 WHEN recency = 1 THEN 3 WHEN recency BETWEEN 2 AND 8 THEN 2 ELSE 1 END"

TIER_NAMES = "['vip', 'excellent', 'loyal', 'potential_loyal', 'new', 'needs_attention', 'at_risk', 'other']"
TIER_ORDER = """CASE
    WHEN r_score = 4 AND f_score = 4 AND m_score = 4 THEN 1
    WHEN r_score = 4 AND f_score >= 3 AND m_score >= 3 THEN 2
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 2 THEN 3
    WHEN r_score >= 3 AND f_score <= 3 AND m_score >= 3 THEN 4
    WHEN r_score = 4 AND f_score <= 2 AND m_score <= 2 THEN 5
    WHEN r_score >= 2 AND (f_score >= 2 OR m_score >= 2) THEN 6
    WHEN r_score <= 3 AND f_score <= 2 AND m_score <= 2 THEN 7
    ELSE 8 END"""

_LIFECYCLE_NAMES = "['vip', 'loyal', 'potential_loyal', 'needs_attention', 'about_to_sleep', 'at_risk', 'churned', 'other', 'All']"
_LIFECYCLE_ORDER = """CASE
    WHEN r_score = 4 AND f_score = 4 AND m_score = 4 THEN 1
    WHEN r_score >= 2 AND f_score >= 3 AND m_score = 4 THEN 2
    WHEN r_score >= 3 AND f_score <= 3 AND m_score <= 3 THEN 3
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 4
    WHEN r_score = 2 AND f_score <= 3 AND m_score <= 3 THEN 5
    WHEN r_score <= 3 AND f_score >= 2 AND m_score >= 2 THEN 6
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 7
    ELSE 8 END"""

_TYPE_NAMES = "['vip', 'loyal', 'at_risk', 'new', 'needs_attention', 'other']"
_TYPE_ORDER = """CASE
    WHEN r_score >= 3 AND f_score = 4 AND m_score = 4 THEN 1
    WHEN least(f_score, m_score) >= 3 THEN 2
    WHEN r_score >= 3 AND greatest(f_score, m_score) <= 2 THEN 3
    WHEN r_score = 1 AND greatest(f_score, m_score) <= 2 THEN 4
    WHEN least(f_score, m_score) = 1 THEN 5
    ELSE 6 END"""


def _frequency_sql(months: int) -> str:
    return f"coalesce(cnt_credit_r{months}m, 0) + coalesce(cnt_debit_r{months}m, 0)"


def _monetary_sql(months: int) -> str:
    return " + ".join(
        f"coalesce(amt_{product}_r{months}m, 0)"
        for product in ("lump", "inst", "cash", "debit", "loan")
    )


def _quartile_score_sql(metric: str) -> str:
    quartiles = (
        f"quantile_cont({metric}, {p}) OVER (PARTITION BY base_month)"
        for p in (0.25, 0.5, 0.75)
    )
    return "1 + " + " + ".join(
        f"({metric} > {quartile})::INT" for quartile in quartiles
    )


def metrics_sql(months: int) -> str:
    """Return SQL for the RFM metrics used in scoring, with frequency and monetary value floored at zero."""
    return f"""
    SELECT id, base_month, {RECENCY} AS recency, greatest({_frequency_sql(months)}, 0) AS frequency,
           greatest({_monetary_sql(months)}, 0) AS monetary
    FROM spend_monthly"""


def _scores_sql(source_sql: str, r_score: str = RECENCY_SCORE) -> str:
    return f"""
    SELECT *, {r_score} AS r_score, {_quartile_score_sql("frequency")} AS f_score, {_quartile_score_sql("monetary")} AS m_score
    FROM ({source_sql})"""


def _segment_report_sql(
    scores_sql: str,
    label_col: str,
    order_sql: str,
    labels_sql: str,
    totals: bool = False,
) -> str:
    grouping = "CUBE (segment, place)" if totals else "segment, place"
    return f"""
    WITH placed AS (
        SELECT base_month, segment, {order_sql} AS place
        FROM ({scores_sql}) JOIN {MEMBERS} USING (id, base_month) WHERE {IS_LABELLED}),
    counted AS (SELECT base_month, segment, place, count(*) AS n FROM placed GROUP BY base_month, {grouping}),
    cells AS (SELECT base_month, coalesce(segment, 'All') AS segment, coalesce(place, 9) AS place, n FROM counted),
    segments AS (SELECT base_month, segment, sum(n) FILTER (place < 9) AS total FROM cells GROUP BY ALL)
    SELECT base_month, segment, {labels_sql}[place] AS {label_col}, place AS {label_col}_order, coalesce(n, 0) AS n_rows,
           coalesce(n, 0) / total AS share
    FROM segments JOIN (SELECT DISTINCT base_month, place FROM cells) USING (base_month)
    LEFT JOIN cells USING (base_month, segment, place)"""


RFM_METRICS = f"""
SELECT id, base_month, {RECENCY} AS recency, {_frequency_sql(6)} AS frequency_6m, {_monetary_sql(6)} AS monetary_6m,
       {_frequency_sql(12)} AS frequency_12m, {_monetary_sql(12)} AS monetary_12m
FROM spend_monthly
"""

RFM_SCORES = _scores_sql(metrics_sql(6))

RFM_LABELS = f"""
WITH both_windows AS (
    SELECT id, base_month, {RECENCY_SCORE} AS r_score,
           {_quartile_score_sql("greatest(frequency_6m, 0)")} AS f_score,
           {_quartile_score_sql("greatest(monetary_6m, 0)")} AS m_score,
           {_quartile_score_sql("greatest(frequency_12m, 0)")} AS f_12m,
           {_quartile_score_sql("greatest(monetary_12m, 0)")} AS m_12m
    FROM ({RFM_METRICS})),
tiered AS (
    SELECT * EXCLUDE (f_score, m_score), concat(r_score, f_score, m_score) AS scores_6m,
           {TIER_NAMES}[{TIER_ORDER}] AS tier
    FROM both_windows)
SELECT id, base_month, scores_6m, tier, concat(r_score, f_score, m_score) AS scores_12m,
       {_LIFECYCLE_NAMES}[{_LIFECYCLE_ORDER}] AS lifecycle
FROM (SELECT *, f_12m AS f_score, m_12m AS m_score FROM tiered)
"""

RECENCY_SHARES = f"""
SELECT base_month, recency, count(*) AS n_rows, count(*) / sum(count(*)) OVER month AS share,
       sum(count(*)) OVER (month ORDER BY recency) / sum(count(*)) OVER month AS cumulative_share
FROM ({RFM_METRICS}) WHERE recency IS NOT NULL
GROUP BY base_month, recency WINDOW month AS (PARTITION BY base_month)
"""

OTHER_TIER_HISTOGRAMS = f"""
SELECT base_month, metric, score,
       count(*) FILTER (score = CASE metric WHEN 'r' THEN r_score WHEN 'f' THEN f_score ELSE m_score END) AS n_rows
FROM ({RFM_SCORES}), unnest(['r', 'f', 'm']) metrics(metric), unnest([1, 2, 3, 4]) scores(score)
WHERE {TIER_ORDER} = 8 GROUP BY ALL
"""

TIER_MIGRATION = f"""
WITH monthly AS (
    SELECT id, base_month, base_month[:4]::INT * 12 + base_month[5:]::INT AS month, min({TIER_ORDER}) AS tier
    FROM ({RFM_SCORES}) WHERE regexp_full_match(base_month, '[0-9]{{4}}(0[1-9]|1[0-2])') GROUP BY ALL),
moves AS (
    SELECT later.base_month, {TIER_NAMES}[earlier.tier] AS from_tier, {TIER_NAMES}[later.tier] AS to_tier,
           count(*) AS n_customers
    FROM monthly earlier JOIN monthly later ON earlier.id = later.id AND later.month = earlier.month + 1
    GROUP BY ALL)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY base_month, from_tier) AS share FROM moves
"""

RFM_TENURE_SCORES = _scores_sql(
    f"""SELECT id, base_month, tenure_months AS recency,
               greatest(coalesce(cnt_credit_r6m, 0) + coalesce(amt_inst_r6m, 0), 0) AS frequency,
               greatest({_monetary_sql(6)}, 0) AS monetary
        FROM spend_monthly LEFT JOIN {MEMBERS} USING (id, base_month)""",
    r_score=_quartile_score_sql("recency"),
)

RFM_TIER_REPORT = _segment_report_sql(RFM_SCORES, "tier", TIER_ORDER, TIER_NAMES)
RFM_LIFECYCLE_REPORT = _segment_report_sql(
    _scores_sql(metrics_sql(12)), "lifecycle", _LIFECYCLE_ORDER, _LIFECYCLE_NAMES, True
)
RFM_TENURE_TYPES = _segment_report_sql(
    RFM_TENURE_SCORES, "customer_type", _TYPE_ORDER, _TYPE_NAMES
)
