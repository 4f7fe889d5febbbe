"""DuckDB reference SQL for the queries in `evaluation`."""

from riskloom.plans.inputs_sql import (
    ACCURACY,
    PRECISION_RECALL_F1,
    SCREENINGS,
    VALID_SCORES,
    evaluate_scores_sql,
    safe_divide_sql,
)

_HOLDOUT_METRICS = evaluate_scores_sql(VALID_SCORES, "scorer, split_name")
_SCORES_WITH_RECORDS = f"(FROM {VALID_SCORES} LEFT JOIN (SELECT * EXCLUDE (label) FROM {SCREENINGS}) USING (record_id))"

CLASSIFICATION_METRICS = f"SELECT scorer, split_name, tn, fp, fn, tp, {ACCURACY}, {PRECISION_RECALL_F1} FROM {_HOLDOUT_METRICS}"

ROC_AUC_EXACT = (
    f"SELECT scorer, split_name, positives, negatives, roc_auc FROM {_HOLDOUT_METRICS}"
)

CLINIC_MODEL_METRICS = f"""
SELECT scorer, clinic_id, positives + negatives AS row_count, positives, {PRECISION_RECALL_F1}, roc_auc
FROM {evaluate_scores_sql(_SCORES_WITH_RECORDS, "scorer, clinic_id")}
"""

BOUNDARY_ERROR_REVIEW = f"""
SELECT score_id, scorer, record_id, if(p >= 0.5, 'false_positive', 'false_negative') AS error_kind,
    round(abs(p - 0.5), 9) AS distance,
    row_number() OVER (PARTITION BY scorer ORDER BY distance, score_id) AS review_no,
    age, bmi, hba1c_level, blood_glucose_level
FROM {_SCORES_WITH_RECORDS} WHERE split_name = 'test' AND p BETWEEN 0.4 AND 0.6 AND (p >= 0.5)::INT != label
"""

ERROR_RATES_BY_FEATURE = f"""
SELECT scorer, field_name, floor(value / width) * width AS band_start, count(*) AS row_count,
    count(*) FILTER (label = 0 AND p >= 0.5) AS false_positives,
    count(*) FILTER (label = 1 AND p < 0.5) AS false_negatives,
    (false_positives + false_negatives) / row_count AS error_rate
FROM (
    SELECT *, unnest(['age', 'bmi', 'hba1c_level', 'blood_glucose_level']) AS field_name,
        unnest([age, bmi, hba1c_level, blood_glucose_level]) AS value, unnest([10, 5, 0.5, 20]) AS width
    FROM {_SCORES_WITH_RECORDS}
) GROUP BY 1, 2, 3
"""

THRESHOLD_CURVE = f"""
SELECT DISTINCT scorer, split_name, p AS threshold,
    sum(label) OVER (whole ORDER BY p DESC)::BIGINT AS tp, sum(1 - label) OVER (whole ORDER BY p DESC)::BIGINT AS fp,
    tp / (tp + fp) AS "precision", {safe_divide_sql("tp", "sum(label) OVER whole")} AS recall,
    {safe_divide_sql("fp", "sum(1 - label) OVER whole")} AS false_positive_rate
FROM {VALID_SCORES} WINDOW whole AS (PARTITION BY scorer, split_name)
"""

_VALIDATION_CURVE = f"""(
    SELECT *, max(tp) OVER (PARTITION BY scorer) AS positives FROM ({THRESHOLD_CURVE}) WHERE split_name = 'validation'
)"""
_TEST_SCORES = f"(FROM {VALID_SCORES} WHERE split_name = 'test')"

COST_SENSITIVE_THRESHOLD = f"""
WITH chosen AS (
    SELECT scorer, miss_cost, threshold, miss_cost * (positives - tp) + fp AS validation_cost
    FROM (SELECT *, unnest([1, 5, 20]) AS miss_cost FROM {_VALIDATION_CURVE})
    QUALIFY row_number() OVER (PARTITION BY scorer, miss_cost ORDER BY validation_cost, threshold) = 1
)
SELECT scorer, miss_cost, threshold, validation_cost, count(*) FILTER (label = 1 AND p < threshold) AS test_fn,
    count(*) FILTER (label = 0 AND p >= threshold) AS test_fp, miss_cost * test_fn + test_fp AS test_cost
FROM chosen LEFT JOIN {_TEST_SCORES} USING (scorer) GROUP BY 1, 2, 3, 4
"""

RECALL_FLOOR_THRESHOLD = f"""
WITH chosen AS (
    SELECT scorer, recall_percent, max(threshold) AS threshold, min(recall) AS validation_recall
    FROM (SELECT *, unnest([80, 90, 95]) AS recall_percent FROM {_VALIDATION_CURVE})
    WHERE positives > 0 AND 100 * tp >= recall_percent * positives GROUP BY 1, 2
)
SELECT scorer, recall_percent, threshold, validation_recall,
    coalesce(avg((p >= threshold)::INT) FILTER (label = 1), 0) AS test_recall,
    coalesce(avg(label) FILTER (p >= threshold), 0) AS test_precision,
    coalesce(avg((p >= threshold)::INT), 0) AS test_flagged_share
FROM chosen LEFT JOIN {_TEST_SCORES} USING (scorer) GROUP BY 1, 2, 3, 4
"""

CALIBRATION_REPORT = f"""
SELECT scorer, split_name, if(p = 1, 9, floor(10 * p))::INT AS bin_no, count(*) AS row_count,
    avg(p) AS mean_probability, avg(label) AS positive_share, avg(pow(p - label, 2)) AS brier
FROM {VALID_SCORES} GROUP BY ALL
"""
