"""Tests for storing and upserting upload results, and for scoring Excel workbook uploads."""

from datetime import timedelta

import pytest
from riskloom.jobs.uploads import (
    UPLOADS_PER_PARTITION,
    read_result_file,
    score_uploads,
    read_upload_results,
)
from riskloom.plans import files as queries
from riskloom.plans.files_sql import LATEST_UPLOAD_DOWNLOAD, SCORE_CSV_UPLOADS
from riskloom.sources.model_store import load_model
from riskloom.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    HEADER,
    LOW_RISK_LINE,
    HIGH_RISK_LINE,
    NOON,
    make_upload,
    workbook,
)


def make_csv(*rows: str) -> str:
    return "\n".join([HEADER, *rows])


def test_rerun_overwrites_only_reprocessed_uploads(spark, data_with, tmp_path):
    other_partition_upload_id = 3 * UPLOADS_PER_PARTITION
    unchanged_uploads = [
        make_upload(2, make_csv(HIGH_RISK_LINE)),
        make_upload(other_partition_upload_id, make_csv(HIGH_RISK_LINE, LOW_RISK_LINE)),
    ]
    rerun_uploads = [
        make_upload(1, make_csv(LOW_RISK_LINE)),
        make_upload(3, make_csv("Male,old")),
        make_upload(4, "x", file_name="a.txt"),
    ]
    queries.score_csv_uploads(
        spark,
        data_with(
            uploads=[
                make_upload(1, make_csv(HIGH_RISK_LINE, HIGH_RISK_LINE)),
                *unchanged_uploads,
            ]
        ),
        str(tmp_path),
    )
    result_df = queries.score_csv_uploads(
        spark, data_with(uploads=rerun_uploads), str(tmp_path)
    )

    assert_same_rows(
        result_df,
        run_sql(
            data_with(uploads=unchanged_uploads + rerun_uploads), SCORE_CSV_UPLOADS
        ),
    )
    upload_scores_df = read_upload_results(
        spark, str(tmp_path), other_partition_upload_id
    ).select("sample_id", "risk_label")
    assert_same_rows(upload_scores_df, [(1, "high"), (2, "low")])
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_uploads").select(
        "upload_id", "status"
    )
    assert_same_rows(rejected_df, [(3, "bad_number"), (4, "unsupported")])


def test_latest_download_is_idempotent_and_order_independent(
    spark, data_with, tmp_path
):
    def make_clinic_upload(
        upload_id: int, clinic_id: int | None, day_offset: int, *rows: str
    ) -> dict:
        return make_upload(
            upload_id,
            make_csv(*rows),
            clinic_id=clinic_id,
            received_at=NOON + timedelta(day_offset),
        )

    first_batch = [
        make_clinic_upload(1, 1, 0, *[HIGH_RISK_LINE] * 3),
        make_clinic_upload(2, 2, 5, HIGH_RISK_LINE),
    ]
    first_batch += [
        make_clinic_upload(3, None, 0, HIGH_RISK_LINE),
        make_clinic_upload(4, 3, 0, HIGH_RISK_LINE),
    ]
    second_batch = [
        make_clinic_upload(5, 1, 1, LOW_RISK_LINE),
        make_clinic_upload(6, 2, 4, LOW_RISK_LINE),
        make_clinic_upload(7, None, 0, LOW_RISK_LINE),
        make_clinic_upload(8, 3, 9),
    ]
    expected = run_sql(
        data_with(uploads=first_batch + second_batch), LATEST_UPLOAD_DOWNLOAD
    )
    assert sorted(expected["upload_id"].to_pylist()) == [2, 4, 5, 7]
    for name, batches in {
        "in_order": (first_batch, second_batch),
        "reversed_and_again": (second_batch, first_batch, second_batch),
    }.items():
        for uploads in batches:
            result_df = queries.latest_upload_download(
                spark, data_with(uploads=uploads), f"{tmp_path}/{name}"
            )
        assert_same_rows(result_df, expected)


def test_workbooks_are_validated_and_scored_like_csv_files(spark, data_with, tmp_path):
    header = HEADER.split(",")
    rows = [
        ["Male", 71, 1, 1, " former ", 36.2, 8.8, 260],
        [],
        ["Female", None, 0, None, "NA", "22.5"],
    ]
    valid_workbook = workbook([header, *rows, []], decoy=[["other"], [1]])
    # The simulated corruption cases are a truncated archive and one with overwritten compressed bytes.
    contents = [
        valid_workbook,
        workbook([header[1:], rows[0][1:]]),
        workbook([header]),
        workbook([header, ["Male", "old"]]),
        workbook([[], header, *rows]),
        make_csv(HIGH_RISK_LINE),
        valid_workbook[:200],
        valid_workbook[:100] + bytes(200) + valid_workbook[300:],
        None,
    ]
    equivalent_csv = make_csv(HIGH_RISK_LINE, ",", "Female,,0,,NA,22.5")
    workbook_uploads = [
        make_upload(i, content, file_name="a.XLSM" if i else "a.xlsx")
        for i, content in enumerate(contents)
    ]
    data_dir = data_with(uploads=[*workbook_uploads, make_upload(20, equivalent_csv)])

    result_df = score_uploads(
        read_table(spark, data_dir, "uploads"),
        load_model(spark, data_dir),
        str(tmp_path),
        True,
    )
    assert_same_rows(
        result_df,
        run_sql(
            data_with(
                uploads=[
                    make_upload(0, equivalent_csv),
                    make_upload(20, equivalent_csv),
                ]
            ),
            SCORE_CSV_UPLOADS,
        ),
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_uploads").select(
        "upload_id", "status"
    )
    reasons = [
        "missing_columns",
        "empty",
        "bad_number",
        "missing_columns",
        *["unreadable"] * 4,
    ]
    assert_same_rows(rejected_df, list(enumerate(reasons, start=1)))


def test_sample_workbooks_are_scored_or_rejected(spark, medium_dir, tmp_path):
    scores = queries.score_workbook_uploads(spark, medium_dir, str(tmp_path)).toPandas()
    rejected = spark.read.parquet(f"{tmp_path}/refused_uploads").toPandas()
    uploads = (
        read_table(spark, medium_dir, "workbook_uploads").select("upload_id").toPandas()
    )
    assert sorted([*scores.upload_id.unique(), *rejected.upload_id]) == sorted(
        uploads.upload_id
    )
    assert len(rejected) < len(uploads) / 2
    assert all(
        sorted(sample_ids) == list(range(1, len(sample_ids) + 1))
        for _, sample_ids in scores.groupby("upload_id").sample_id
    )


@pytest.mark.parametrize(
    "neighbours",
    [[], [make_upload(2, make_csv(HIGH_RISK_LINE))]],
    ids=["alone", "with a neighbour"],
)
def test_status_change_replaces_previous_result_and_preserves_other_rejections(
    spark, data_with, tmp_path, neighbours
):
    corrected_id = UPLOADS_PER_PARTITION
    first_batch = [
        make_upload(1, make_csv(HIGH_RISK_LINE)),
        make_upload(3, make_csv()),
        make_upload(corrected_id, None),
        *neighbours,
    ]
    for uploads in (
        first_batch,
        [
            make_upload(1, make_csv("Male,old")),
            make_upload(corrected_id, make_csv(LOW_RISK_LINE)),
        ],
    ):
        result_df = queries.score_csv_uploads(
            spark, data_with(uploads=uploads), str(tmp_path)
        )
    assert_same_rows(
        result_df.select("upload_id", "risk_label"),
        [(corrected_id, "low"), *[(2, "high")] * len(neighbours)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_uploads").select(
        "upload_id", "status"
    )
    assert_same_rows(rejected_df, [(1, "bad_number"), (3, "empty")])


def test_result_files_are_read_by_upload_id_and_overwritten_on_rerun(
    spark, data_with, tmp_path
):
    first_batch = [
        make_upload(upload_id, make_csv(HIGH_RISK_LINE))
        for upload_id in (1, 2, 3, UPLOADS_PER_PARTITION)
    ]
    for uploads in (
        [],
        first_batch,
        [
            make_upload(3, make_csv(LOW_RISK_LINE, HIGH_RISK_LINE)),
            make_upload(UPLOADS_PER_PARTITION, make_csv()),
        ],
    ):
        result_df = queries.export_result_files(
            spark, data_with(uploads=uploads), str(tmp_path)
        )
    assert_same_rows(
        result_df.select("upload_id", "row_count"), [(1, 1), (2, 1), (3, 2)]
    )
    content = read_result_file(spark, str(tmp_path), 1)
    assert content.startswith(b"\xef\xbb\xbf\xe6")
    assert content.decode() == result_df.where("upload_id = 2").first().file_text
    assert read_result_file(spark, str(tmp_path), UPLOADS_PER_PARTITION) is None
