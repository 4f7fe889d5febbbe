"""Test the side effects of data quality checks and the accuracy of the approximate duplicate count."""

import pytest
from riskloom.plans import quality as queries
from riskloom.plans.quality_sql import CLINIC_QUALITY_SCORECARD
from riskloom.sources.tables import read_table
from tests.compare import run_sql
from tests.samples import make_record


def test_missing_values_and_duplicates_log_warnings_but_pass_validation(
    spark, data_with, caplog
):
    data_dir = data_with(
        screenings=[
            make_record(1),
            make_record(2, gender="Female "),
            make_record(3, bmi=None, diabetes="1"),
        ]
    )
    report = queries.dataset_validation_report(spark, data_dir).first()
    assert (
        report.row_count,
        report.incomplete_rows,
        report.repeated_rows,
        report.passed,
    ) == (3, 1, 1, True)
    assert "missing values" in caplog.text and "repeat an earlier row" in caplog.text


def test_cleaning_overwrites_only_its_own_output_and_quarantines_raw_targets(
    spark, small_dir, data_with, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    queries.clean_training_table(spark, small_dir, str(tmp_path))
    data_dir = data_with(
        screenings=[make_record(1), make_record(2, diabetes=" pending ")]
    )
    assert [
        row.record_id
        for row in queries.clean_training_table(
            spark, data_dir, str(tmp_path)
        ).collect()
    ] == [1]
    assert [
        row.diabetes for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ] == [" pending "]
    assert (tmp_path / "notes.txt").exists()


def test_approx_duplicate_count_is_within_tolerance_of_exact_count(spark, awkward_dir):
    scorecard = run_sql(awkward_dir, CLINIC_QUALITY_SCORECARD).to_pylist()
    exact_by_clinic = {row["clinic_id"]: row for row in scorecard if row["row_count"]}
    estimates = queries.approx_duplicate_count(spark, awkward_dir).collect()
    assert len(estimates) == len(exact_by_clinic)
    for clinic_id, row_count, distinct_count, duplicate_count in estimates:
        assert (
            row_count
            == exact_by_clinic[clinic_id]["row_count"]
            == distinct_count + duplicate_count
        )
        assert abs(
            duplicate_count - exact_by_clinic[clinic_id]["repeated_rows"]
        ) <= max(2, 0.02 * distinct_count)
