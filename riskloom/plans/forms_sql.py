"""DuckDB reference SQL for the queries in `forms`."""

from riskloom.plans.inputs_sql import (
    INTAKE,
    RISK_COLUMNS_WITH_NOTE,
    parse_number_sql,
    score_records_sql,
    trim_sql,
)
from riskloom.schema import FIELDS, FORM_CHOICES, FORM_DEFAULTS, NUMERIC_FIELDS

_TRIMMED_POSTS = f"""(
    SELECT DISTINCT post_id, clinic_id, {", ".join(f"coalesce({trim_sql(name)}, '') AS {name}" for name in FIELDS)}
    FROM form_posts
)"""

FORM_RULE_FAILURES = f"""
SELECT post_id, field_name, CASE
    WHEN field_name IN ('hypertension', 'heart_disease') THEN if(given_value IN ('0', '1'), NULL, 'not_a_flag')
    WHEN given_value = '' THEN 'blank'
    WHEN field_name NOT IN ('gender', 'smoking_history') AND {parse_number_sql("given_value")} IS NULL THEN 'not_a_number'
END AS reason, given_value
FROM {_TRIMMED_POSTS} UNPIVOT (given_value FOR field_name IN ({", ".join(FIELDS)}))
WHERE reason IS NOT NULL
"""

_VALID_POSTS = f"""(
    SELECT * REPLACE ({", ".join(f"{parse_number_sql(name)} AS {name}" for name in NUMERIC_FIELDS)})
    FROM {_TRIMMED_POSTS} ANTI JOIN ({FORM_RULE_FAILURES}) USING (post_id)
)"""

VALID_POST_SCORES = f"SELECT post_id, clinic_id, {RISK_COLUMNS_WITH_NOTE} FROM {score_records_sql(_VALID_POSTS, 'post_id')}"

SCORE_FORM_POSTS = f"""
SELECT post_id, arg_min(field_name, list_position({list(FIELDS)}, field_name)) AS failed_field
FROM ({FORM_RULE_FAILURES}) GROUP BY post_id
UNION ALL BY NAME
SELECT * EXCLUDE (clinic_id) FROM ({VALID_POST_SCORES})
"""

FORM_DEFAULTS_OVERLAY = f"""
SELECT DISTINCT post_id, {", ".join(f"coalesce(posts.{name}, '{FORM_DEFAULTS[name]}') AS {name}" for name in FIELDS)},
    flatten([{", ".join(f"if(posts.{name} IS NULL, ['{name}'], [])" for name in FIELDS)}]) AS defaulted_fields
FROM form_posts AS posts
"""

_DISPLAY_LABEL_EXPRS = {
    name: f"(MAP {labels})[records.{name}::VARCHAR]"
    for name, labels in FORM_CHOICES.items()
}

DISPLAY_DECODED_RECORDS = f"""
SELECT record_id, {", ".join(f"coalesce({expr}, records.{name}::VARCHAR) AS {name}" for name, expr in _DISPLAY_LABEL_EXPRS.items())},
    {" + ".join(f"(records.{name} IS NOT NULL AND {expr} IS NULL)::INT" for name, expr in _DISPLAY_LABEL_EXPRS.items())}
    AS unknown_codes
FROM {INTAKE} AS records
"""
