"""DuckDB SQL equivalents of the profiling jobs."""

from segmentry.plans.snapshots_sql import IS_LABELLED, MEMBERS

_COLUMN_POSITIONS = (
    "(SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE train_features))"
)
IN_BASE_SET = f"""feature IN (
    SELECT column_name FROM {_COLUMN_POSITIONS}
    WHERE place BETWEEN (SELECT place FROM {_COLUMN_POSITIONS} WHERE column_name = 'region')
                    AND (SELECT place FROM {_COLUMN_POSITIONS} WHERE column_name = 'chg_bal_loan'))"""
_TEXT_COLUMNS_PATTERN = "segment|region|band_.*|age_group|top_industry|employer"
NUMERIC_FEATURES = (
    f"COLUMNS(lambda name: NOT regexp_full_match(name, 'id|{_TEXT_COLUMNS_PATTERN}'))"
)


def cells(source_sql: str, id_cols: str) -> str:
    """Return SQL that unpivots all columns except ``id_cols`` to ``feature`` and ``value``, nulling non-finite values."""
    return f"""
    SELECT {id_cols}, feature, if(isfinite(value), value, NULL) AS value
    FROM (SELECT {id_cols}, COLUMNS(* EXCLUDE ({id_cols}))::DOUBLE FROM ({source_sql}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE ({id_cols}))))"""


def box_stats_sql(unpivoted_sql: str) -> str:
    """Return SQL that computes box plot statistics per ``segment`` and ``feature``."""
    return f"""
    WITH long_rows AS ({unpivoted_sql}),
    box AS (
        SELECT segment, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, 1.5::DOUBLE * (q3 - q1) + 1e-9 AS reach
        FROM long_rows GROUP BY segment, feature),
    fenced AS (
        SELECT *, value BETWEEN q1 - reach AND q3 + reach AS inside FROM long_rows JOIN box USING (segment, feature))
    SELECT segment, feature, count(value) AS n_values, count(*) - count(value) AS n_missing, q1, median, q3,
           min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY ALL"""


_BASE_FEATURES_LONG = f"""
SELECT * FROM ({cells(f"SELECT segment, {NUMERIC_FEATURES} FROM train_features WHERE {IS_LABELLED}", "segment")})
WHERE {IN_BASE_SET}
"""

BOX_STATS = box_stats_sql(_BASE_FEATURES_LONG)

SEGMENT_PROFILE = f"""
SELECT segment, feature, count(value) AS n_values, avg(value) AS mean, median(value) AS median,
       avg((value <> 0)::INT) AS nonzero_share
FROM ({_BASE_FEATURES_LONG}) GROUP BY ALL
"""

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS n_rows, (count(*) OVER ())::INT AS n_columns,
           count(*) - count(text) AS n_null,
           count(*) FILTER (column_type = 'DOUBLE' AND NOT isfinite(try_cast(text AS DOUBLE))) AS n_not_finite
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
    JOIN (DESCRIBE {table}) USING (column_name)
    GROUP BY column_name""" for table in ("train_features", "scoring_features"))

VALUE_COUNTS = f"""
WITH counted AS (
    SELECT column_name, category, count(*) AS n_rows
    FROM (SELECT COLUMNS('^({_TEXT_COLUMNS_PATTERN})$') FROM train_features) UNPIVOT (category FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS place
FROM counted
"""

CROSSTAB_COUNTS = f"""
SELECT base_month, region,
       {", ".join(f"count(*) FILTER (segment = '{segment}') AS n_{segment.lower()}" for segment in "ABCDE")},
       count(*) AS n_all, {", ".join(f"n_{segment} / n_all AS share_{segment}" for segment in "abcde")}
FROM {MEMBERS} WHERE region IS NOT NULL AND segment IS NOT NULL GROUP BY base_month, region
"""
