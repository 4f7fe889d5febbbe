"""DuckDB reference SQL for the queries in `quantization`."""

from riskloom.plans.inputs_sql import (
    INTAKE,
    LABELLED_SCREENINGS,
    RISK_COLUMNS_WITH_NOTE,
    model_inputs_sql,
    risk_tier_sql,
)

QUANTIZE_WEIGHTS = """
SELECT model_name, slot,
    coalesce(nullif(max(abs(single)) OVER (PARTITION BY model_name), 0) / 127, 1) AS weight_scale,
    least(greatest(round_even(single / weight_scale, 0), -127), 127)::TINYINT AS weight_int8,
    weight_int8 * weight_scale AS restored_weight, intercept
FROM (SELECT *, weight::FLOAT::DOUBLE AS single FROM model_inputs) JOIN saved_models USING (model_name)
WHERE model_family = 'logistic_regression'
"""

_VALIDATED_ARTIFACTS = """(
    SELECT artifact_name, model_name, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (document ->> 'format') IS DISTINCT FROM 'logistic_int8_v1' THEN 'wrong_format'
        WHEN (
            json_type(document, '$.weight_scale') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(document, '$.intercept') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(document, '$.weights_int8') = 'ARRAY'
            AND len(integers) = json_array_length(document, '$.weights_int8')
        ) IS NOT TRUE THEN 'bad_members'
        WHEN len(integers) IS DISTINCT FROM input_count THEN 'model_mismatch'
        ELSE 'accepted'
    END AS status,
    if(status = 'accepted', [item::INT * scale FOR item IN integers], NULL) AS weights,
    if(status = 'accepted', try_cast(document ->> 'intercept' AS DOUBLE), NULL) AS intercept
    FROM (
        SELECT *, if(json_valid(artifact_json), artifact_json, NULL)::JSON AS document,
            try_cast(document ->> 'weight_scale' AS DOUBLE) AS scale,
            [item FOR item IN json_extract(document, '$.weights_int8[*]')
                IF json_type(item) IN ('BIGINT', 'UBIGINT') AND abs(try_cast(item AS DOUBLE)) <= 127] AS integers
        FROM int8_artifacts
    ) LEFT JOIN (
        SELECT model_name, count(slot) AS input_count FROM saved_models LEFT JOIN model_inputs USING (model_name)
        WHERE model_family = 'logistic_regression' GROUP BY ALL
    ) USING (model_name)
)"""

INT8_ARTIFACT_CHECK = f"SELECT * EXCLUDE (model_name) FROM {_VALIDATED_ARTIFACTS}"


def _artifact_scores_sql(records: str) -> str:
    """Build SQL that scores cleaned records with each accepted artifact (``p``) and its source model (``source_p``)."""
    return f"""(
        SELECT artifact_name, record_id,
            1 / (1 + exp(-(any_value(artifacts.intercept) + sum(weights[slot + 1] * x)))) AS p,
            1 / (1 + exp(-(any_value(saved_models.intercept) + sum(weight * x)))) AS source_p
        FROM {_VALIDATED_ARTIFACTS} AS artifacts JOIN saved_models USING (model_name)
        JOIN {model_inputs_sql(records, "record_id", "true")} USING (model_name)
        WHERE status = 'accepted' GROUP BY ALL
    )"""


INT8_INTAKE_SCORES = (
    f"(FROM {_artifact_scores_sql(INTAKE)} WHERE artifact_name = 'logistic_int8')"
)

SCORE_BATCH_INT8 = f"""
SELECT row_number() OVER (ORDER BY record_id) AS sample_id, record_id, (p >= 0.5)::INT AS predicted_label,
    {RISK_COLUMNS_WITH_NOTE}
FROM {INT8_INTAKE_SCORES}
"""

INT8_QUALITY_REPORT = f"""
SELECT artifact_name, count(record_id) AS row_count, avg(((source_p >= 0.5)::INT = label)::INT) AS source_accuracy,
    avg(((p >= 0.5)::INT = label)::INT) AS int8_accuracy, avg(p) AS int8_mean_probability,
    count(*) FILTER ((p >= 0.5) != (source_p >= 0.5)) AS changed_labels
FROM {_VALIDATED_ARTIFACTS} LEFT JOIN {_artifact_scores_sql(LABELLED_SCREENINGS)} USING (artifact_name)
LEFT JOIN {LABELLED_SCREENINGS} USING (record_id) WHERE status = 'accepted' GROUP BY ALL
"""

INT8_SCORE_COMPARISON = f"""
SELECT record_id, 1 / (1 + exp(-(any_value(intercept) + sum(weight * x)))) AS source_probability,
    1 / (1 + exp(-(any_value(intercept) + sum(restored_weight * x)))) AS int8_probability,
    {risk_tier_sql("source_probability")} AS source_tier, {risk_tier_sql("int8_probability")} AS int8_tier,
    source_tier != int8_tier AS tier_changed
FROM {model_inputs_sql(INTAKE, "record_id", "model_name = 'logistic_model'")}
JOIN ({QUANTIZE_WEIGHTS}) USING (model_name, slot) GROUP BY record_id
"""
