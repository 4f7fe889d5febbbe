"""Test that streaming results are unaffected by arrival order or a failure between write and commit."""

import shutil
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.errors import ModelError
from riskloom.frames import create_small_dataframe
from riskloom.plans import streams, streams_sql
from riskloom.plans.files_sql import SCORE_CSV_UPLOADS
from riskloom.plans.forms_sql import SCORE_FORM_POSTS
from riskloom.streaming.scoring import post_tables, upload_tables
from riskloom.streaming.tables import AppendOnlyTable, UpsertTable
from tests.compare import assert_same_rows, run_sql
from tests.samples import STATIC_TABLES, artifact

SOURCES = {
    "stream_score_form_posts": "form_posts",
    "stream_score_uploads": "uploads",
    "stream_patient_risk_upsert": "intake_records",
    "stream_daily_tier_counts": "intake_records",
    "stream_validation_counters": "screenings",
    "stream_running_metrics": "past_scores",
}


@pytest.mark.parametrize("name", SOURCES)
def test_results_are_unaffected_by_out_of_order_data_and_batch_replay(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    output_dir = f"{tmp_path}/output"
    for table in STATIC_TABLES:
        shutil.copy(Path(awkward_dir, f"{table}.parquet"), tmp_path)
    rows = pq.read_table(f"{awkward_dir}/{SOURCES[name]}.parquet")
    source_dir = tmp_path / f"{SOURCES[name]}.parquet"
    early_indices, late_indices = np.array_split(
        np.random.default_rng(7).permutation(len(rows)), 2
    )
    source_dir.mkdir()
    pq.write_table(rows.take(early_indices), source_dir / "early.parquet")
    query(spark, str(tmp_path), output_dir)
    pq.write_table(rows.take(late_indices), source_dir / "late.parquet")

    def write_then_fail(
        table, batch_df, batch_id, original_write=AppendOnlyTable.write
    ):
        original_write(table, batch_df, batch_id)
        raise OSError("made-up failure after the write and before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(AppendOnlyTable, "write", write_then_fail)
        query(spark, str(tmp_path), output_dir)

    assert_same_rows(
        query(spark, str(tmp_path), output_dir),
        run_sql(awkward_dir, getattr(streams_sql, name.upper())),
    )
    if name == "stream_score_form_posts":
        rejected_sql = f"SELECT post_id, failed_field FROM ({SCORE_FORM_POSTS}) WHERE failed_field IS NOT NULL"
        quarantine_df = (
            post_tables(output_dir)[1].read(spark).select("post_id", "failed_field")
        )
        assert_same_rows(quarantine_df, run_sql(awkward_dir, rejected_sql))
    if name == "stream_score_uploads":
        assert_same_rows(
            upload_tables(output_dir)[1].read(spark),
            run_sql(awkward_dir, SCORE_CSV_UPLOADS),
        )


def test_counters_persist_when_batch_does_not_update_them(spark, small_dir, tmp_path):
    schema = pq.read_schema(f"{small_dir}/screenings.parquet")
    source_dir = tmp_path / "screenings.parquet"
    visit = {
        "record_id": 1,
        "received_at": datetime(2024, 5, 9),
        "gender": "x" * 10_000,
        "age": 0.0,
        "diabetes": "0",
    }
    batches = [
        [visit, visit | {"diabetes": "1"}, visit | {"diabetes": None}],
        [visit | {"age": -0.0}],
    ]
    source_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), source_dir / f"{batch_id}.parquet"
        )
        counters_df = streams.stream_validation_counters(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_same_rows(counters_df, [(date(2024, 5, 1), 4, 4, 1, 1, 1)])


def test_upsert_table_reads_from_latest_snapshot_and_skips_incomplete_batch(
    spark, tmp_path
):
    table = UpsertTable(
        str(tmp_path), "key int, value string", ["key"], snapshot_every=2
    )
    batches = [
        [(1, "a"), (2, "a"), (None, "a")],
        [(2, None), (3, "b")],
        [(None, "c")],
        [(3, "d")],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(create_small_dataframe(spark, rows, table.schema), batch_id)
    (tmp_path / "batch_id=4").mkdir()
    assert_same_rows(table.read(spark), [(1, "a"), (2, None), (3, "d"), (None, "c")])
    assert_same_rows(
        table.read(spark, before=2), [(1, "a"), (2, None), (3, "b"), (None, "a")]
    )
    assert {Path(file).parent.name for file in table.read(spark).inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }


def test_append_only_table_reads_compacted_batches_once_after_failure_or_replay(
    spark, tmp_path
):
    table = AppendOnlyTable(str(tmp_path), "value int", merge_every=2)
    rows = [(1,), (1,), (None,), (3,), (4,)]

    def write_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            table.write(
                create_small_dataframe(spark, [rows[batch_id]], table.schema), batch_id
            )

    write_batches(0, 1, 1, 2, 3)
    (tmp_path / "merged_through=3" / "_SUCCESS").unlink()
    assert_same_rows(table.read(spark), rows[:4])
    write_batches(3, 4)
    assert_same_rows(table.read(spark), rows)
    input_dirs = sorted(
        Path(file).parent.name for file in table.read(spark).inputFiles()
    )
    assert input_dirs == ["batch_id=4", "merged_through=1", "merged_through=3"]


def test_invalid_artifact_format_tag_prevents_stream_start(spark, data_with, tmp_path):
    row = {
        "artifact_name": "logistic_int8",
        "model_name": "logistic_model",
        "artifact_json": artifact(format="v2"),
    }
    with pytest.raises(ModelError, match="format tag"):
        streams.stream_daily_tier_counts(
            spark, data_with(int8_artifacts=[row], intake_records=[]), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
