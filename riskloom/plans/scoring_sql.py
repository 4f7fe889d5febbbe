"""DuckDB reference SQL for the queries in `scoring`."""

from riskloom.plans.inputs_sql import (
    ACCURACY,
    FIELDS,
    INTAKE,
    PRECISION_RECALL_F1,
    LABELLED_SCREENINGS,
    RISK_COLUMNS_WITH_NOTE,
    DISPLAY_PROBABILITY,
    evaluate_scores_sql,
    score_records_sql,
    risk_tier_sql,
)

_MISCLASSIFIED_ROWS = (
    f"(FROM {score_records_sql(LABELLED_SCREENINGS)} WHERE (p >= 0.5)::INT != label)"
)

SCORE_BATCH = f"""
SELECT row_number() OVER (ORDER BY record_id) AS sample_id, record_id, {RISK_COLUMNS_WITH_NOTE} FROM {score_records_sql(INTAKE)}
"""

SCORE_BATCH_WITH_FEATURES = f"""
SELECT record_id, patient_id, clinic_id, screened_at, received_at, {FIELDS}, legacy_class AS original_label, remark,
    {RISK_COLUMNS_WITH_NOTE}
FROM intake_records JOIN (SELECT record_id, p FROM {score_records_sql(INTAKE, models="model_name = 'logistic_model'")})
USING (record_id)
"""

RISK_TIER_ASSIGNMENT = f"""
SELECT score_id, {RISK_COLUMNS_WITH_NOTE},
    CASE WHEN p >= 0.5 THEN 'positive' WHEN p < 0.5 THEN 'negative' END AS predicted_label
FROM (SELECT *, if(isfinite(probability) AND probability BETWEEN 0 AND 1, probability, NULL) AS p FROM past_scores)
"""

MONTHLY_TIER_SUMMARY = f"""
SELECT district, date_trunc('month', coalesce(screened_at, received_at))::DATE AS month_start,
    {risk_tier_sql("p")} AS risk_label, count(*) AS row_count, count(DISTINCT patient_id) AS patients, avg(p) AS mean_probability
FROM {score_records_sql(INTAKE)} LEFT JOIN clinics USING (clinic_id) GROUP BY ALL
"""

_LABELLED_INTAKE_SCORES = score_records_sql(
    f"(FROM {INTAKE} WHERE label IS NOT NULL)", models="true"
)

EXTERNAL_VALIDATION = f"""
SELECT model_name, tn, fp, fn, tp, {ACCURACY}, {PRECISION_RECALL_F1}, roc_auc FROM (
    SELECT model_name, coalesce(COLUMNS(['tn', 'fp', 'fn', 'tp']), 0), roc_auc
    FROM saved_models LEFT JOIN {evaluate_scores_sql(_LABELLED_INTAKE_SCORES, "model_name", "round(p, 9)")} USING (model_name)
)
"""

MODEL_TIER_MIGRATION = f"""
SELECT model_name, {risk_tier_sql("best")} AS current_tier, {risk_tier_sql("p")} AS new_tier, count(*) AS row_count,
    avg(abs(p - best)) AS mean_gap
FROM (
    SELECT *, max(p) FILTER (model_name = 'best_model') OVER (PARTITION BY record_id) AS best
    FROM {score_records_sql(INTAKE, models="true")}
) WHERE model_name != 'best_model' GROUP BY ALL
"""

MISCLASSIFIED_RECORDS = f"""
SELECT record_id, {FIELDS}, if(label = 1, 'positive', 'negative') AS actual_label,
    if(p >= 0.5, 'positive', 'negative') AS predicted_label, {DISPLAY_PROBABILITY}
FROM {_MISCLASSIFIED_ROWS}
"""

CONTRADICTORY_ERROR_REVIEW = f"""
SELECT record_id, age, bmi, hba1c_level, blood_glucose_level, flatten([
        if(hba1c_level >= 6.5 AND blood_glucose_level < 140, ['high_hba1c_normal_glucose'], []),
        if(blood_glucose_level >= 200 AND hba1c_level < 5.7, ['high_glucose_normal_hba1c'], []),
        if((hba1c_level >= 6.5 OR blood_glucose_level >= 200) AND age < 35 AND bmi < 25,
            ['high_sugar_young_and_lean'], []),
        if(hba1c_level < 5.7 AND blood_glucose_level < 140 AND age >= 60 AND bmi >= 30,
            ['normal_sugar_old_and_obese'], [])
    ]) AS contradictions,
    if(p >= 0.5, 'false_positive', 'false_negative') AS error_kind, {DISPLAY_PROBABILITY},
    row_number() OVER (ORDER BY round(abs(positive_probability - label), 4) DESC, record_id) AS review_no
FROM {_MISCLASSIFIED_ROWS} WHERE len(contradictions) > 0
"""
