"""Queries that generate, validate and apply int8-quantized weights."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.scoring import score_table
from riskloom.operators import comparison, quantization
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.sources.artifacts import INT8_ARTIFACT, load_valid_artifacts
from riskloom.sources.model_store import LOGISTIC_MODEL, load_model, read_store_table
from riskloom.sources.sinks import write_json
from riskloom.sources.tables import read_table, table_path
from riskloom.workspace import make_unique_path


def quantize_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantize each saved logistic model's weights to int8 and write one JSON artifact per model."""
    tables = (
        read_store_table(spark, data_dir, name)
        for name in ("saved_models", "model_inputs")
    )
    quantized = quantization.quantize(quantization.linear_weights(*tables))
    output_dir = output_dir or make_unique_path(spark, "quantize_weights")
    write_json(
        quantization.build_artifacts(quantized),
        output_dir,
        "artifacts",
        folder_per="model_name",
    )
    return quantized.select(
        "model_name",
        "slot",
        "weight_scale",
        "weight_int8",
        "restored_weight",
        "intercept",
    )


def int8_artifact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each artifact's JSON, format tag, required fields and compatibility with its source model."""
    tables = (
        read_store_table(spark, data_dir, name)
        for name in ("int8_artifacts", "saved_models", "model_inputs")
    )
    return quantization.check_artifacts(*tables).drop("model_name")


def score_batch_int8(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score intake records with the int8 artifact and write numbered rows with class, tier, probability and note."""
    return score_table(
        spark,
        table_path(data_dir, "intake_records"),
        data_dir,
        output_dir or make_unique_path(spark, "score_batch_int8"),
        artifact_path=table_path(data_dir, "int8_artifacts"),
        artifact_name=INT8_ARTIFACT,
    ).scores


def int8_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each valid artifact with its source model on labelled records and write the report as JSON."""
    report = comparison.int8_quality(
        read_labelled_screenings(spark, data_dir), load_valid_artifacts(spark, data_dir)
    )
    return write_json(
        report,
        output_dir or make_unique_path(spark, "int8_quality_report"),
        "int8_quality",
    )


def int8_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each intake record's risk tier under the same logistic model before and after quantization."""
    model = load_model(spark, data_dir, LOGISTIC_MODEL)
    int8_model, _ = quantization.quantize_model(spark, LOGISTIC_MODEL, model)
    return comparison.int8_tier_changes(
        read_table(spark, data_dir, "intake_records"), model, int8_model
    )
