"""Data quality and cleaning queries for the training and scoring tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.jobs.preparation import write_clean_table
from riskloom.operators import quality
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.schema import TEXT_FIELDS, TRAINING_COLUMNS
from riskloom.sources.tables import read_table
from riskloom.workspace import checkpoint, make_unique_path


def dataset_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training table's shape, target, missing values and duplicates.

    A failed validation is reported in the result instead of raising an exception.
    """
    profile = checkpoint(
        quality.dataset_profile(read_table(spark, data_dir, "screenings"))
    )
    quality.warn_of_faults(profile.first())
    return profile.drop("positives", "negatives")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and missing values per column of the training and the scoring table."""
    profiles = (
        quality.missing_values(
            read_table(spark, data_dir, table_name), TRAINING_COLUMNS
        ).selectExpr(f"{literal(table_name)} AS table_name", "*")
        for table_name in ("screenings", "intake_records")
    )
    return reduce(DataFrame.union, profiles)


def duplicate_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of training records with identical features and flag those with conflicting labels."""
    return quality.duplicate_groups(read_table(spark, data_dir, "screenings"))


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target values that map to neither class, in sorted order."""
    return quality.unknown_targets(read_table(spark, data_dir, "screenings"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intake values that violate the entry form's range, step and allowed-value constraints."""
    return quality.form_violations(read_table(spark, data_dir, "intake_records"))


def clean_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trimmed, labelled training table and quarantine unlabelled rows."""
    output_dir = output_dir or make_unique_path(spark, "clean_training_table")
    return write_clean_table(read_table(spark, data_dir, "screenings"), output_dir)


def clinic_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, unlabelled and duplicate training records per clinic."""
    return quality.clinic_scorecard(
        read_table(spark, data_dir, "screenings"),
        read_table(spark, data_dir, "clinics"),
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories that appear in intake records but not in the training data."""
    records = read_table(spark, data_dir, "intake_records")
    return quality.unseen_categories(
        read_labelled_screenings(spark, data_dir), records, TEXT_FIELDS
    )


def approx_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and duplicate training record counts per clinic to within 2%."""
    return quality.estimated_repeats(
        read_table(spark, data_dir, "screenings"), "clinic_id"
    )
