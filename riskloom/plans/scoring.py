"""Queries that score records with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import lookup_join
from riskloom.frames import aggregate
from riskloom.functions.risk import (
    class_name,
    is_probability,
    predicted_label,
    risk_columns,
    risk_tier,
)
from riskloom.functions.values import VISIT_TIME, month_start
from riskloom.jobs.scoring import score_table
from riskloom.operators import comparison, error_analysis
from riskloom.operators.cleaning import labelled_records
from riskloom.operators.explanation import shapley_contributions
from riskloom.operators.scoring import add_probability
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.sources.model_store import (
    BEST_MODEL,
    LOGISTIC_MODEL,
    load_model,
    load_models,
)
from riskloom.sources.sinks import write_csv, write_metrics
from riskloom.sources.tables import read_table, table_path
from riskloom.workspace import make_unique_path


def score_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score intake records with the best model and write numbered rows with risk tier, probability and note."""
    output_dir = output_dir or make_unique_path(spark, "score_batch")
    return score_table(
        spark, table_path(data_dir, "intake_records"), data_dir, output_dir
    ).scores


def score_batch_with_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score intake records with the logistic model and write the scores with all raw columns except the target."""
    output_dir = output_dir or make_unique_path(spark, "score_batch_with_features")
    input_path = table_path(data_dir, "intake_records")
    return score_table(
        spark,
        input_path,
        data_dir,
        output_dir,
        model_name=LOGISTIC_MODEL,
        keep_columns=True,
    ).scores


def risk_tier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the tier, display value, note and class for each logged probability, or nulls if it is invalid."""
    valid_probability_expr = (
        f"IF({is_probability('probability')}, probability, NULL) AS probability"
    )
    return (
        read_table(spark, data_dir, "past_scores")
        .selectExpr("score_id", valid_probability_expr)
        .selectExpr(
            "score_id",
            *risk_columns(),
            f"{class_name(predicted_label('probability'))} AS predicted_label",
        )
    )


def monthly_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intake records and patients by district, month and risk tier, using the best model."""
    scored = add_probability(
        read_table(spark, data_dir, "intake_records"), load_model(spark, data_dir)
    )
    enriched = lookup_join(
        scored, read_table(spark, data_dir, "clinics"), ["clinic_id"], ["record_id"]
    ).selectExpr(
        "district",
        f"{month_start(VISIT_TIME)} AS month_start",
        f"{risk_tier('probability')} AS risk_label",
        "patient_id",
        "probability",
    )
    aggregations = {
        "row_count": "count(*)",
        "patients": "count(DISTINCT patient_id)",
        "mean_probability": "avg(probability)",
    }
    return aggregate(enriched, ["district", "month_start", "risk_label"], aggregations)


def external_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved model on labelled intake records and write the metrics as JSON."""
    labelled = labelled_records(read_table(spark, data_dir, "intake_records"))
    metrics = comparison.validate_models(labelled, load_models(spark, data_dir))
    return write_metrics(
        metrics, output_dir or make_unique_path(spark, "external_validation")
    )


def model_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how intake records would change risk tier if each other saved model replaced the best model."""
    records = read_table(spark, data_dir, "intake_records")
    return comparison.tier_migration(records, load_models(spark, data_dir), BEST_MODEL)


def misclassified_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled records misclassified by the best model to CSV."""
    scored = add_probability(
        read_labelled_screenings(spark, data_dir), load_model(spark, data_dir)
    )
    output_dir = output_dir or make_unique_path(spark, "misclassified_records")
    return write_csv(error_analysis.misclassified(scored), output_dir, "misclassified")


def contradictory_error_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the best model's misclassifications on records with contradictory measurements, largest error first."""
    contradictory = error_analysis.contradictory_records(
        read_labelled_screenings(spark, data_dir)
    )
    return error_analysis.contradictory_errors(
        add_probability(contradictory, load_model(spark, data_dir))
    )


def shapley_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field Shapley contributions to the best model's log-odds for each intake record.

    The entry form's default values are used as the baseline.
    """
    return shapley_contributions(
        read_table(spark, data_dir, "intake_records"), load_model(spark, data_dir)
    )
