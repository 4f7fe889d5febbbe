"""DuckDB reference SQL for the queries in `quality`."""

from riskloom.plans.inputs_sql import (
    FIELDS,
    INTAKE,
    LABELLED_SCREENINGS,
    SCREENINGS,
    clean_records_sql,
    unpivot_fields_sql,
)

ANY_FIELD_MISSING = " OR ".join(f"{name} IS NULL" for name in FIELDS.split(", "))
DUPLICATE_ROW_COUNT = f"count(*) - count(DISTINCT ({FIELDS}, diabetes))"

DATASET_VALIDATION_REPORT = f"""
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE screenings))::INT AS column_count,
    count(DISTINCT diabetes) AS distinct_targets, count(*) FILTER (label IS NULL) AS unlabelled_rows,
    count(*) FILTER ({ANY_FIELD_MISSING} OR diabetes IS NULL) AS incomplete_rows, {DUPLICATE_ROW_COUNT} AS repeated_rows,
    count(*) > 0 AND count(DISTINCT diabetes) = 2 AND count(label) = count(*) AS passed
FROM {SCREENINGS}
"""

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT *, missing_count / nullif(row_count, 0) AS missing_share FROM (
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS null_count,
            count(*) - count({column}) AS missing_count
        FROM {clean_records_sql(table)}
    )"""
    for table in ("screenings", "intake_records")
    for column in (*FIELDS.split(", "), "diabetes")
)

DUPLICATE_RECORD_GROUPS = f"""
SELECT min(record_id) AS first_record_id, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives, positives > 0 AND negatives > 0 AS conflicting
FROM {SCREENINGS} GROUP BY {FIELDS} HAVING count(*) > 1
"""

UNEXPECTED_LABELS = f"""
SELECT label_text, row_number() OVER (ORDER BY label_text) AS sort_no, count(*) AS row_count,
    min(record_id) AS first_record_id
FROM (SELECT coalesce(diabetes, '') AS label_text, record_id FROM {SCREENINGS} WHERE label IS NULL)
GROUP BY label_text
"""

DOMAIN_VIOLATIONS = f"""
WITH rules (field_name, rule_name, low, high, step, choices) AS (VALUES
    ('age', 'range', 0, 120, NULL, NULL), ('age', 'step', NULL, NULL, 1e0, NULL),
    ('bmi', 'range', 10, 80, NULL, NULL), ('bmi', 'step', NULL, NULL, 1e-1, NULL),
    ('hba1c_level', 'range', 3, 12, NULL, NULL), ('hba1c_level', 'step', NULL, NULL, 1e-1, NULL),
    ('blood_glucose_level', 'range', 50, 400, NULL, NULL), ('blood_glucose_level', 'step', NULL, NULL, 1e0, NULL),
    ('gender', 'choice', NULL, NULL, NULL, ['Female', 'Male', 'Other']),
    ('hypertension', 'choice', 0, 1, NULL, NULL), ('heart_disease', 'choice', 0, 1, NULL, NULL),
    ('smoking_history', 'choice', NULL, NULL, NULL, ['No Info', 'never', 'former', 'current', 'not current', 'ever'])
), checked AS (
    SELECT *, coalesce(
        number NOT BETWEEN low AND high, abs(number - round(number / step) * step) > 1e-6,
        NOT list_contains(choices, word)
    ) AS violates
    FROM rules LEFT JOIN {unpivot_fields_sql(INTAKE)} USING (field_name)
)
SELECT field_name, rule_name, count(violates) AS checked_rows, count(*) FILTER (violates) AS violations,
    min(record_id) FILTER (violates) AS first_record_id
FROM checked GROUP BY ALL
"""

CLEAN_TRAINING_TABLE = f"SELECT record_id, {FIELDS}, label FROM {LABELLED_SCREENINGS}"

CLINIC_QUALITY_SCORECARD = f"""
SELECT clinic_id, clinic_name, coalesce(total, 0) AS row_count, coalesce(incomplete, 0) AS incomplete_rows,
    coalesce(unlabelled, 0) AS unlabelled_rows, coalesce(repeated, 0) AS repeated_rows, positive_share,
    coalesce(labels = 2, false) AS trainable
FROM clinics FULL JOIN (
    SELECT clinic_id, count(*) AS total, count(*) FILTER ({ANY_FIELD_MISSING}) AS incomplete,
        count(*) - count(label) AS unlabelled, {DUPLICATE_ROW_COUNT} AS repeated, avg(label) AS positive_share,
        count(DISTINCT label) AS labels
    FROM {SCREENINGS} GROUP BY clinic_id
) USING (clinic_id)
"""

UNSEEN_CATEGORY_REPORT = f"""
SELECT field_name, word AS category, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM intake_records) AS row_share, min(record_id) AS first_record_id
FROM {unpivot_fields_sql(INTAKE)} ANTI JOIN {unpivot_fields_sql(LABELLED_SCREENINGS)} USING (field_name, word)
WHERE word IS NOT NULL GROUP BY field_name, word
"""
