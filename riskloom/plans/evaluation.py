"""Queries for model evaluation, threshold tuning and calibration on logged hold-out scores."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import lookup_join
from riskloom.operators import calibration, error_analysis, evaluation, thresholds
from riskloom.plans.inputs import read_valid_scores
from riskloom.sources.sinks import write_metrics
from riskloom.sources.tables import read_table
from riskloom.workspace import checkpoint, make_unique_path

MISS_COSTS = (1, 5, 20)
RECALL_PERCENTS = (80, 90, 95)

_HOLD_OUT = ("scorer", "split_name")


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per scorer and split, and write them as JSON."""
    metrics = evaluation.confusion_metrics(
        read_valid_scores(spark, data_dir), _HOLD_OUT
    )
    return write_metrics(
        metrics, output_dir or make_unique_path(spark, "classification_metrics")
    )


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per scorer and split."""
    metrics = evaluation.all_metrics(read_valid_scores(spark, data_dir), _HOLD_OUT)
    return metrics.select(*_HOLD_OUT, "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per scorer and split to within 0.001, without shuffling the scores."""
    return evaluation.estimated_auc(read_valid_scores(spark, data_dir), _HOLD_OUT)


def clinic_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and ROC AUC per scorer and clinic."""
    clinic_lookup = read_table(spark, data_dir, "screenings").select(
        "record_id", "clinic_id"
    )
    clinic_scores = lookup_join(
        read_valid_scores(spark, data_dir), clinic_lookup, ["record_id"], ["score_id"]
    )
    group_cols = ["scorer", "clinic_id"]
    return evaluation.all_metrics(
        checkpoint(clinic_scores.select(*group_cols, "label", "probability")),
        group_cols,
    ).selectExpr(
        *group_cols,
        "positives + negatives AS row_count",
        "positives",
        "precision",
        "recall",
        "f1",
        "roc_auc"
    )


def boundary_error_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank misclassified test records near the decision boundary, closest first, with their key measurements."""
    test_scores = read_valid_scores(spark, data_dir).filter("split_name = 'test'")
    return error_analysis.boundary_queue(
        test_scores, read_table(spark, data_dir, "screenings")
    )


def error_rates_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's error rates by binned age, BMI, HbA1c and glucose."""
    return error_analysis.errors_by_band(
        read_valid_scores(spark, data_dir), read_table(spark, data_dir, "screenings")
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves per scorer and split, with one point per distinct threshold."""
    return thresholds.compute_operating_points(
        read_valid_scores(spark, data_dir), _HOLD_OUT
    )


def cost_sensitive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each scorer's minimum-cost threshold when a false negative costs 1, 5 or 20 times a false positive."""
    return thresholds.select_min_cost_threshold(
        read_valid_scores(spark, data_dir), ["scorer"], MISS_COSTS
    )


def recall_floor_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each scorer's highest threshold that achieves at least 80, 90 or 95% recall."""
    return thresholds.select_threshold_for_recall(
        read_valid_scores(spark, data_dir), ["scorer"], RECALL_PERCENTS
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's mean predicted probability with the observed positive rate in ten bins."""
    return calibration.reliability_bins(read_valid_scores(spark, data_dir), _HOLD_OUT)


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator per scorer on the validation split and apply it to the test scores."""
    scores = read_valid_scores(spark, data_dir)
    sigmoids = calibration.fit_sigmoids(scores.filter("split_name = 'validation'"))
    calibrated = calibration.apply_sigmoids(
        scores.filter("split_name = 'test'"), sigmoids
    )
    return calibrated.select("score_id", "scorer", "calibrated_probability")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression of observed outcome on probability for each scorer, using the validation split."""
    return calibration.fit_isotonic_regression(
        read_valid_scores(spark, data_dir).filter("split_name = 'validation'")
    )
