"""Quantize logistic regression weights to int8 with one scale per model, and build and validate JSON artifacts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ModelError
from riskloom.frames import aggregate, create_small_dataframe
from riskloom.functions.sql import literal, literals
from riskloom.model import LOGISTIC, RiskModel
from riskloom.schema import CLASS_NAMES
from riskloom.workspace import checkpoint, session_settings

FORMAT_TAG = "logistic_int8_v1"
INT8_LIMIT = 127

_NOTE = "Multiply weights_int8 by weight_scale and apply them to the inputs of the saved model."
_WEIGHTS_SCHEMA = (
    "model_name string, slot int, feature_name string, weight double, intercept double"
)


def linear_weights(models_df: DataFrame, model_inputs_df: DataFrame) -> DataFrame:
    """Return the weights of every logistic model in a model store, in the schema `quantize` expects."""
    logistic_df = model_inputs_df.join(
        models_df.filter(f"model_family = {literal(LOGISTIC)}"), "model_name"
    )
    name_expr = "IF(category = '', 'num__' || field_name, 'cat__' || field_name || '_' || category)"
    return logistic_df.selectExpr(
        "model_name", "slot", f"{name_expr} AS feature_name", "weight", "intercept"
    )


def model_weights(spark: SparkSession, model_name: str, model: RiskModel) -> DataFrame:
    """One model's weights, as `quantize` takes them. Only a linear model has any."""
    if model.family != LOGISTIC:
        raise ModelError(
            f"Only a linear model can be quantised, but {model_name} is a {model.family}"
        )
    inputs = enumerate(zip(model.features, model.weights, strict=True))
    rows = (
        (model_name, slot, feature.name, weight, model.intercept)
        for slot, (feature, weight) in inputs
    )
    return create_small_dataframe(spark, rows, _WEIGHTS_SCHEMA)


def quantize(weights_df: DataFrame) -> DataFrame:
    """Add ``weight_scale``, ``weight_int8`` and the dequantized ``restored_weight``.

    Each model's largest-magnitude weight maps to +/-127.
    """
    weight_fp32 = "double(float(weight))"
    with_max_df = weights_df.selectExpr(
        "*", f"max(abs({weight_fp32})) OVER (PARTITION BY model_name) AS largest"
    )
    return with_max_df.selectExpr(
        *weights_df.columns,
        f"IF(largest = 0, 1D, largest / {INT8_LIMIT}) AS weight_scale",
        f"tinyint(least(greatest(rint({weight_fp32} / weight_scale), -{INT8_LIMIT}), {INT8_LIMIT})) AS weight_int8",
        "weight_int8 * weight_scale AS restored_weight",
    )


def build_artifacts(quantized_df: DataFrame) -> DataFrame:
    """Return ``model_name`` and the artifact fields per model. Feature names are included for validation on load."""
    agg_exprs = {
        "weight_scale": "max(weight_scale)",
        "intercept": "max(intercept)",
        "inputs": "sort_array(collect_list(struct(slot, weight_int8, feature_name)))",
    }
    return aggregate(quantized_df, ["model_name"], agg_exprs).selectExpr(
        "model_name",
        f"{literal(FORMAT_TAG)} AS format",
        "weight_scale",
        "inputs.weight_int8 AS weights_int8",
        "intercept",
        f"array({literals(CLASS_NAMES)}) AS classes",
        "inputs.feature_name AS features",
        f"{literal(_NOTE)} AS note",
    )


def quantize_model(
    spark: SparkSession, model_name: str, model: RiskModel
) -> tuple[RiskModel, dict]:
    """Quantize a model and return a copy with dequantized weights, along with its artifact fields."""
    artifact = (
        build_artifacts(quantize(model_weights(spark, model_name, model)))
        .drop("model_name")
        .first()
        .asDict()
    )
    dequantized_weights = tuple(
        weight * artifact["weight_scale"] for weight in artifact["weights_int8"]
    )
    return replace(model, weights=dequantized_weights), artifact


def parse_artifacts(artifacts_df: DataFrame) -> DataFrame:
    """Replace ``artifact_json`` with ``weights``, ``intercept``, ``features`` and a nullable ``fault`` error code."""
    # The parser stops after the first value, so wrap the JSON in both an array and an object to detect trailing text.
    as_array = "try_parse_json('[' || artifact_json || ']')"
    as_object = "try_parse_json('{\"document\":' || artifact_json || '}')"
    document_expr = f"IF({as_array} IS NOT NULL AND {as_object} IS NOT NULL, try_parse_json(artifact_json), NULL)"

    def get_field(name: str, sql_type: str) -> str:
        return f"try_variant_get(document, '$.{name}', '{sql_type}')"

    def is_number(name: str) -> str:
        return f"schema_of_variant({get_field(name, 'variant')}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"

    quantized_weights = get_field("weights_int8", "array<bigint>")
    has_valid_fields = (
        f"{is_number('weight_scale')} AND {is_number('intercept')} "
        f"AND schema_of_variant({get_field('weights_int8', 'variant')}) IN ('ARRAY<BIGINT>', 'ARRAY<VOID>') "
        f"AND forall({quantized_weights}, item -> item >= -{INT8_LIMIT} AND item <= {INT8_LIMIT})"
    )
    error_expr = f"""CASE
        WHEN startswith(schema_of_variant(document), 'OBJECT') IS NOT TRUE THEN 'unreadable'
        WHEN {get_field("format", "string")} IS DISTINCT FROM {literal(FORMAT_TAG)} THEN 'wrong_format'
        WHEN ({has_valid_fields}) IS NOT TRUE THEN 'bad_members'
    END"""
    select_exprs = (
        *(column for column in artifacts_df.columns if column != "artifact_json"),
        f"{error_expr} AS fault",
        f"transform({quantized_weights}, item -> item * {get_field('weight_scale', 'double')}) AS weights",
        f"{get_field('intercept', 'double')} AS intercept",
        f"{get_field('features', 'array<string>')} AS features",
    )
    # JSON allows duplicate keys; the last value is kept.
    with session_settings(
        artifacts_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return checkpoint(
            artifacts_df.selectExpr("*", f"{document_expr} AS document").selectExpr(
                *select_exprs
            )
        )


def check_artifacts(
    artifacts_df: DataFrame, models_df: DataFrame, model_inputs_df: DataFrame
) -> DataFrame:
    """Return each artifact's ``status``, plus its weights and intercept if it matches the referenced logistic model."""
    logistic_df = models_df.filter(f"model_family = {literal(LOGISTIC)}").join(
        model_inputs_df, "model_name", "left"
    )
    input_counts_df = aggregate(
        logistic_df, ["model_name"], {"input_count": "count(slot)"}
    )
    joined_df = parse_artifacts(artifacts_df).join(
        input_counts_df, "model_name", "left"
    )
    return joined_df.selectExpr(
        "artifact_name",
        "model_name",
        "coalesce(fault, IF(size(weights) = input_count, 'accepted', 'model_mismatch')) AS status",
        "IF(status = 'accepted', weights, NULL) AS weights",
        "IF(status = 'accepted', intercept, NULL) AS intercept",
    )
