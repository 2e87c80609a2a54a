"""DuckDB SQL equivalents of the correlation and categorical feature screening jobs."""

from segmentry.plans.features_sql import MAP_BANDS
from segmentry.plans.profiles_sql import IN_BASE_SET, NUMERIC_FEATURES, cells
from segmentry.plans.snapshots_sql import IS_LABELLED

_ENCODED_TRAIN_FEATURES = f"""
SELECT * EXCLUDE (id, valid)
FROM (SELECT id, ascii(segment) - ascii('A') AS code, {NUMERIC_FEATURES} FROM train_features WHERE {IS_LABELLED})
JOIN ({MAP_BANDS}) USING (id)
"""

CORRELATION_SCREEN = f"""
SELECT feature, count(value) AS n_pairs,
       if(count(DISTINCT value) > 1 AND count(DISTINCT code) FILTER (value IS NOT NULL) > 1, corr(value, code), NULL)
           AS correlation,
       coalesce(abs(correlation) < 0.1, true) AS weak
FROM ({cells(_ENCODED_TRAIN_FEATURES, "code")}) WHERE {IN_BASE_SET} GROUP BY feature
"""

CATEGORICAL_SCREEN = f"""
WITH texts AS (
    UNPIVOT (SELECT segment, coalesce(COLUMNS('^(region|band_.*|age_group|top_industry|employer)$'), 'nan')
             FROM train_features WHERE {IS_LABELLED})
    ON COLUMNS(* EXCLUDE segment) INTO NAME feature VALUE category
), cells AS (
    SELECT feature, category, segment, coalesce(n, 0) AS observed, n_rows, per_category * per_segment / n_rows AS chance
    FROM (SELECT feature, category, count(*) AS per_category FROM texts GROUP BY ALL)
    JOIN (SELECT feature, segment, count(*) AS per_segment FROM texts GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, count(*) AS n_rows FROM texts GROUP BY ALL) USING (feature)
    LEFT JOIN (SELECT *, count(*) AS n FROM texts GROUP BY ALL) USING (feature, category, segment)
), tested AS (
    SELECT feature, n_rows, count(DISTINCT category) AS k, count(DISTINCT segment) AS s,
           sum((observed - chance) ** 2 / chance) AS chi_square
    FROM cells GROUP BY feature, n_rows
)
SELECT feature, n_rows, k AS n_categories, chi_square,
       sqrt(greatest(0, chi_square * (n_rows - 1) / n_rows - (k - 1) * (s - 1))
            / nullif(least((k - 1) * (n_rows - k), (s - 1) * (n_rows - s)), 0)) AS association,
       coalesce(association < 0.1, true) AS weak
FROM tested
"""
