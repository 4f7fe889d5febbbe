"""DuckDB reference SQL for the shared input views. No expressions are reused from the Spark implementation."""

from riskloom.functions.risk import TIER_NOTES

FIELDS = "gender, age, hypertension, heart_disease, smoking_history, bmi, hba1c_level, blood_glucose_level"


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a trimmed string as a finite double, returning null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def risk_tier_sql(prob: str) -> str:
    """Build SQL that maps a probability to its risk tier."""
    return f"CASE WHEN {prob} >= 0.7 THEN 'high' WHEN {prob} >= 0.5 THEN 'watch' WHEN {prob} < 0.5 THEN 'low' END"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def clean_records_sql(table: str) -> str:
    """Build SQL that cleans a table's feature and target columns and adds a ``label`` column."""
    text_exprs = (
        f"nullif({trim_sql(name)}, '') AS {name}"
        for name in ("gender", "smoking_history", "diabetes")
    )
    numeric_exprs = (
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in ("age", "bmi", "hba1c_level")
    )
    return f"""(
        SELECT *, CASE WHEN diabetes IN ('1', 'Positive') THEN 1 WHEN diabetes IN ('0', 'Negative') THEN 0 END AS label
        FROM (SELECT * REPLACE ({", ".join([*text_exprs, *numeric_exprs])}) FROM {table})
    )"""


def unpivot_fields_sql(records: str) -> str:
    """Build SQL that unpivots cleaned records to one row per record and field.

    Adds ``field_no`` and ``field_name``, with the value in ``number`` (numeric) or ``word`` (categorical).
    """
    selects = []
    for index, name in enumerate(FIELDS.split(", ")):
        numeric_expr, text_expr = (
            ("NULL", name) if name in ("gender", "smoking_history") else (name, "NULL")
        )
        selects.append(
            f"SELECT *, {index} AS field_no, '{name}' AS field_name, {numeric_expr}::DOUBLE AS number, {text_expr}::VARCHAR AS word "
            "FROM given"
        )
    return (
        f"(WITH given AS MATERIALIZED (FROM {records}) {' UNION ALL '.join(selects)})"
    )


def model_inputs_sql(records: str, key: str, models: str) -> str:
    """Build SQL for the feature value ``x`` per cleaned record and model input, filtered by the `models` predicate."""
    return f"""(
        SELECT {key}, model_name, slot, weight,
            (coalesce(number, (word = category)::INT, fill_value) - center) / spread AS x
        FROM {unpivot_fields_sql(records)} JOIN model_inputs USING (field_name) WHERE {models}
    )"""


def score_records_sql(
    records: str, key: str = "record_id", models: str = "model_name = 'best_model'"
) -> str:
    """Build SQL that scores cleaned records with each selected model, adding ``model_name`` and probability ``p``."""
    return f"""(
        WITH RECURSIVE to_score AS MATERIALIZED (FROM {records}),
        vectors AS MATERIALIZED (
            SELECT {key}, model_name, list(x ORDER BY slot) AS xs, sum(weight * x) AS linear
            FROM {model_inputs_sql("to_score", key, models)} GROUP BY ALL
        ),
        walk AS (
            SELECT {key}, model_name, xs, tree_no, node_no FROM vectors JOIN model_trees USING (model_name)
            WHERE node_no = 0
            UNION ALL
            SELECT {key}, model_name, xs, tree_no, if(xs[slot + 1] <= threshold, left_node, right_node)
            FROM walk JOIN model_trees USING (model_name, tree_no, node_no) WHERE slot >= 0
        ),
        leaves AS (
            SELECT {key}, model_name, sum(leaf_value) AS leaf_sum, avg(leaf_value) AS leaf_mean
            FROM walk JOIN model_trees USING (model_name, tree_no, node_no) WHERE slot < 0 GROUP BY ALL
        )
        SELECT to_score.*, model_name, CASE model_family
            WHEN 'random_forest' THEN leaf_mean
            WHEN 'gradient_boosting' THEN 1 / (1 + exp(-(intercept + leaf_sum)))
            ELSE 1 / (1 + exp(-(intercept + linear))) END AS p
        FROM to_score JOIN vectors USING ({key}) JOIN saved_models USING (model_name)
        LEFT JOIN leaves USING ({key}, model_name)
    )"""


def evaluate_scores_sql(scores: str, group_by: str, order_by: str = "p") -> str:
    """Build SQL for per-group confusion counts and rank-sum ``roc_auc`` from ``label`` and probability ``p``."""
    return f"""(
        SELECT {group_by}, {CONFUSION_COUNTS}, tp + fn AS positives, tn + fp AS negatives,
            (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {order_by})
                + (count(*) OVER (PARTITION BY {group_by}, {order_by}) - 1) / 2 AS mid_rank
            FROM {scores}
        ) GROUP BY {group_by}
    )"""


SCREENINGS = clean_records_sql("screenings")
INTAKE = clean_records_sql("intake_records")
LABELLED_SCREENINGS = f"(FROM {SCREENINGS} WHERE label IS NOT NULL)"
VALID_SCORES = """(
    SELECT *, true_label AS label, probability AS p FROM past_scores
    WHERE true_label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
)"""

CONFUSION_COUNTS = """count(*) FILTER (label = 0 AND p < 0.5) AS tn, count(*) FILTER (label = 0 AND p >= 0.5) AS fp,
    count(*) FILTER (label = 1 AND p < 0.5) AS fn, count(*) FILTER (label = 1 AND p >= 0.5) AS tp"""
ACCURACY = f"{safe_divide_sql('tp + tn', 'tn + fp + fn + tp')} AS accuracy"
PRECISION_RECALL_F1 = (
    f'{safe_divide_sql("tp", "tp + fp")} AS "precision", {safe_divide_sql("tp", "tp + fn")} AS recall, '
    f"{safe_divide_sql('2 * tp', '2 * tp + fp + fn')} AS f1"
)

DISPLAY_PROBABILITY = "round_even(p * 10000, 0) / 10000 AS positive_probability"
RISK_COLUMNS = f"{risk_tier_sql('p')} AS risk_label, {DISPLAY_PROBABILITY}"
RISK_COLUMNS_WITH_NOTE = f"""{RISK_COLUMNS}, CASE {risk_tier_sql("p")}
    {" ".join(f"WHEN '{tier}' THEN '{note}'" for tier, note in TIER_NOTES.items())} END AS risk_note"""
