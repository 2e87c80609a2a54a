"""DuckDB SQL reference implementations of the evaluation jobs."""

from segmentry.plans.snapshots_sql import IS_LABELLED

_SEGMENTS_ARRAY = "['A', 'B', 'C', 'D', 'E']"


def _argmax_segment_sql(array_sql: str) -> str:
    return f"{_SEGMENTS_ARRAY}[list_position({array_sql}, list_max({array_sql}))]"


PREDICTIONS = f"""(
    SELECT DISTINCT *, [p_a, p_b, p_c, p_d, p_e] AS p, {_argmax_segment_sql("p")} AS predicted FROM class_scores
    WHERE isfinite(p_a) AND isfinite(p_b) AND isfinite(p_c) AND isfinite(p_d) AND isfinite(p_e))"""


def _segment_metrics_sql(group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, letter AS segment, support, n_predicted, n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
           coalesce(n_correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * n_correct / nullif(support + n_predicted, 0), 0) AS f1
    FROM (
        SELECT {group_cols}, letter, count(*) FILTER (segment = letter) AS support,
               count(*) FILTER (predicted = letter) AS n_predicted,
               count(*) FILTER (segment = letter AND predicted = letter) AS n_correct
        FROM {PREDICTIONS}, unnest({_SEGMENTS_ARRAY}) letters(letter) WHERE {IS_LABELLED} GROUP BY ALL)"""


CLASS_REPORT = f"{_segment_metrics_sql('model')} WHERE support + n_predicted > 0"

F1_SUMMARY = f"""
SELECT *, (row_number() OVER (ORDER BY score DESC, model))::INT AS place
FROM (
    SELECT model, sum(support)::BIGINT AS n_rows, avg(f1) AS macro_f1, sum(n_correct) / n_rows AS micro_f1,
           sum(f1 * support) / n_rows AS weighted_f1, round_even(macro_f1, 4) AS score
    FROM ({CLASS_REPORT}) GROUP BY model)
"""

FOLD_REPORT = f"""
SELECT model, segment, count(*)::INT AS n_folds, avg(precision) AS mean_precision, avg(recall) AS mean_recall
FROM ({_segment_metrics_sql("model, fold")}) GROUP BY ALL
"""

_VALID_STAGE_SCORES = "(SELECT DISTINCT * FROM stage_scores WHERE label IN (0, 1) AND isfinite(probability))"

THRESHOLD_CURVE = f"""
WITH grid AS (
    SELECT step::INT AS step, if(step = 49, 0.9::DOUBLE, 0.1::DOUBLE + step * 0.8::DOUBLE / 49) AS threshold
    FROM range(50) steps(step))
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT stage, step, threshold, count(*) FILTER (probability > threshold AND label = 1) AS tp,
           count(*) FILTER (probability > threshold AND label = 0) AS fp,
           count(*) FILTER (probability <= threshold AND label = 1) AS fn
    FROM {_VALID_STAGE_SCORES}, grid GROUP BY ALL)
"""

_BEST_THRESHOLD_PER_STAGE = f"""(
    SELECT stage, if(f1 > 0, threshold, 0.5) AS threshold, f1 AS best_f1 FROM ({THRESHOLD_CURVE})
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY f1 DESC, step) = 1)"""

BEST_THRESHOLD = f"""
SELECT stage, id, label, threshold, best_f1, (probability > threshold)::INT AS predicted
FROM {_VALID_STAGE_SCORES} JOIN {_BEST_THRESHOLD_PER_STAGE} USING (stage)
"""

EXPERIMENT_SUMMARY = f"""
SELECT stage AS model_name, threshold AS best_threshold, best_f1, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive
FROM {_VALID_STAGE_SCORES} JOIN {_BEST_THRESHOLD_PER_STAGE} USING (stage) GROUP BY ALL
"""

VOTE_SCORES = f"""
WITH weighted AS (
    SELECT * FROM {PREDICTIONS}
    JOIN (VALUES ('boost', 3), ('forest', 2), ('linear', 1)) weights(model, weight) USING (model)),
combined AS (
    SELECT id, {", ".join(f"sum(weight * p_{segment}) / 6 AS p_{segment}" for segment in "abcde")},
           [{", ".join(f"sum(weight * (predicted = '{segment}')::INT)" for segment in "ABCDE")}] AS votes
    FROM weighted GROUP BY id HAVING count(*) = 3)
SELECT * EXCLUDE (votes),
       {_argmax_segment_sql("[mean >= greatest(p_a, p_b, p_c, p_d, p_e) - 1e-12 FOR mean IN [p_a, p_b, p_c, p_d, p_e]]")} AS soft,
       {_argmax_segment_sql("votes")} AS hard
FROM combined
"""

COMBINE_STAGES = f"""
SELECT id, CASE WHEN pred_e = 4 THEN 4 WHEN pred_ab IN (0, 1) THEN pred_ab WHEN pred_cd IN (2, 3) THEN pred_cd
                ELSE -1 END AS code,
       {_SEGMENTS_ARRAY}[code + 1] AS segment
FROM stage_votes
"""

CLASS_THRESHOLDS = f"""
SELECT model, id, list_count(passing)::INT AS n_qualified, predicted AS plain,
       coalesce(if(n_qualified > 0, {_argmax_segment_sql("passing")}, NULL), predicted) AS predicted
FROM (
    SELECT *, [if(p[i] >= [0.25, 0.25, 0.375, 0.5, 0.75][i], p[i], NULL) FOR i IN [1, 2, 3, 4, 5]] AS passing
    FROM {PREDICTIONS})
"""

CONVERSION_CANDIDATES = f"""
SELECT segment, target, (row_number() OVER (PARTITION BY segment, target ORDER BY probability DESC, id))::INT AS place,
       id, probability
FROM (
    SELECT segment, id, unnest({_SEGMENTS_ARRAY}) AS target, unnest(p) AS probability
    FROM {PREDICTIONS} WHERE model = 'boost' AND {IS_LABELLED})
WHERE target <> segment QUALIFY place <= 100
"""
