"""Streaming queries that process all available data in a table and return the persisted result.

Rerunning a query with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.artifacts import INT8_ARTIFACT, load_int8_model
from riskloom.sources.model_store import load_model
from riskloom.sources.tables import read_stream, table_path
from riskloom.streaming import monitoring, scoring
from riskloom.workspace import make_unique_path


def stream_score_form_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid form posts with the best model and quarantine invalid ones."""
    posts = _read_table_stream(spark, data_dir, "form_posts")
    model = load_model(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "stream_score_form_posts")
    return scoring.score_arriving_posts(posts, model, output_dir).result(spark)


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score uploaded files and return each file's status and row counts per risk tier."""
    uploads = _read_table_stream(spark, data_dir, "uploads")
    model = load_model(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "stream_score_uploads")
    return (
        scoring.score_arriving_uploads(uploads, model, output_dir)
        .result(spark)
        .drop("missing_columns", "row_count")
    )


def stream_patient_risk_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each patient's current risk score from their latest visit."""
    records = _read_table_stream(spark, data_dir, "intake_records")
    model = load_model(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "stream_patient_risk_upsert")
    return scoring.track_patient_risk(records, model, output_dir).result(spark)


def stream_daily_tier_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count records by day and risk tier using the int8 artifact, which is validated before the stream starts."""
    model = load_int8_model(
        spark, data_dir, table_path(data_dir, "int8_artifacts"), INT8_ARTIFACT
    )
    output_dir = output_dir or make_unique_path(spark, "stream_daily_tier_counts")
    return scoring.count_daily_tiers(
        _read_table_stream(spark, data_dir, "intake_records"), model, output_dir
    ).result(spark)


def stream_validation_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incomplete, unlabelled, positive and duplicate training records per month."""
    output_dir = output_dir or make_unique_path(spark, "stream_validation_counters")
    return monitoring.count_faults(
        _read_table_stream(spark, data_dir, "screenings"), output_dir
    ).result(spark)


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly confusion counts, precision, recall and F1 for each scorer."""
    output_dir = output_dir or make_unique_path(spark, "stream_running_metrics")
    return monitoring.track_metrics(
        _read_table_stream(spark, data_dir, "past_scores"), output_dir
    ).result(spark)


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name)
