"""Queries over files stored as binary blobs: labelled training exports and uploads for scoring."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import spread
from riskloom.jobs.preparation import load_files
from riskloom.jobs.uploads import (
    export_results,
    preview_uploads,
    score_uploads,
    update_downloads,
)
from riskloom.operators.training_files import (
    infer_column_types,
    build_file_reports,
    parse_training_files,
)
from riskloom.operators.uploads import validate_uploads, parse_uploads
from riskloom.sources.model_store import load_model
from riskloom.sources.tables import read_table
from riskloom.workspace import make_unique_path


def training_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training file's encoding, validation status, and incomplete and duplicate row counts."""
    return build_file_reports(
        parse_training_files(read_table(spark, data_dir, "training_files"))
    )


def load_training_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows of all valid training files to a single typed, labelled table."""
    output_dir = output_dir or make_unique_path(spark, "load_training_files")
    return load_files(read_table(spark, data_dir, "training_files"), output_dir)


def file_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each training file column is numeric or categorical, and count the features it produces."""
    return infer_column_types(
        parse_training_files(read_table(spark, data_dir, "training_files"))
    )


def upload_admission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload for CSV scoring and report the rejection reason, if any."""
    return validate_uploads(parse_uploads(read_table(spark, data_dir, "uploads")))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 scored rows and the total row count of each accepted upload."""
    return preview_uploads(
        read_table(spark, data_dir, "uploads"), load_model(spark, data_dir)
    )


def score_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every row of every accepted CSV upload with the best model, and store the results by upload."""
    output_dir = output_dir or make_unique_path(spark, "score_csv_uploads")
    return score_uploads(
        read_table(spark, data_dir, "uploads"), load_model(spark, data_dir), output_dir
    )


def score_workbook_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the first worksheet of every uploaded workbook, with the same validation and output as CSV uploads."""
    output_dir = output_dir or make_unique_path(spark, "score_workbook_uploads")
    uploads = spread(read_table(spark, data_dir, "workbook_uploads"))
    return score_uploads(
        uploads, load_model(spark, data_dir), output_dir, workbooks=True
    )


def export_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each accepted upload's scores as a Chinese-language CSV file in a spreadsheet-compatible encoding."""
    output_dir = output_dir or make_unique_path(spark, "export_result_files")
    exported_files = export_results(
        read_table(spark, data_dir, "uploads"), load_model(spark, data_dir), output_dir
    )
    return exported_files.selectExpr(
        "upload_id", "row_count", "string(file_bytes) AS file_text"
    )


def latest_upload_download(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the scores of each clinic's latest accepted upload for download."""
    output_dir = output_dir or make_unique_path(spark, "latest_upload_download")
    downloads = update_downloads(
        read_table(spark, data_dir, "uploads"), load_model(spark, data_dir), output_dir
    )
    return downloads.select(
        "clinic_id", "upload_id", "sample_id", "risk_label", "positive_probability"
    )
