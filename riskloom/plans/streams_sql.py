"""DuckDB reference SQL for the results of the queries in `streams` after all input has been processed."""

from riskloom.plans.files_sql import SCORED_UPLOAD_ROWS, UPLOAD_ADMISSION_REPORT
from riskloom.plans.forms_sql import VALID_POST_SCORES
from riskloom.plans.inputs_sql import (
    CONFUSION_COUNTS,
    INTAKE,
    PRECISION_RECALL_F1,
    RISK_COLUMNS,
    SCREENINGS,
    VALID_SCORES,
    score_records_sql,
    risk_tier_sql,
)
from riskloom.plans.quality_sql import ANY_FIELD_MISSING, DUPLICATE_ROW_COUNT
from riskloom.plans.quantization_sql import INT8_INTAKE_SCORES

STREAM_SCORE_FORM_POSTS = VALID_POST_SCORES

STREAM_SCORE_UPLOADS = f"""
SELECT upload_id, status, count(p) AS scored_rows, count(*) FILTER (p >= 0.7) AS high_rows,
    count(*) FILTER (p >= 0.5 AND p < 0.7) AS watch_rows, count(*) FILTER (p < 0.5) AS low_rows
FROM ({UPLOAD_ADMISSION_REPORT}) LEFT JOIN (SELECT upload_id, p FROM {SCORED_UPLOAD_ROWS}) USING (upload_id)
GROUP BY ALL
"""

STREAM_PATIENT_RISK_UPSERT = f"""
SELECT patient_id, record_id, count(*) OVER (PARTITION BY patient_id) AS record_count, {RISK_COLUMNS}
FROM {score_records_sql(INTAKE)} WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY coalesce(screened_at, received_at) DESC, record_id DESC) = 1
"""

STREAM_DAILY_TIER_COUNTS = f"""
SELECT coalesce(screened_at, received_at)::DATE AS visit_day, {risk_tier_sql("p")} AS risk_label, count(*) AS row_count,
    avg(p) AS mean_probability
FROM intake_records JOIN {INT8_INTAKE_SCORES} USING (record_id) GROUP BY ALL
"""

STREAM_VALIDATION_COUNTERS = f"""
SELECT date_trunc('month', coalesce(screened_at, received_at))::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER ({ANY_FIELD_MISSING}) AS incomplete_rows, count(*) - count(label) AS unlabelled_rows,
    count(*) FILTER (label = 1) AS positives, {DUPLICATE_ROW_COUNT} AS repeated_rows
FROM {SCREENINGS} GROUP BY ALL
"""

STREAM_RUNNING_METRICS = f"""
SELECT scorer, date_trunc('month', scored_at)::DATE AS month_start, {CONFUSION_COUNTS}, {PRECISION_RECALL_F1}
FROM {VALID_SCORES} GROUP BY 1, 2
"""
