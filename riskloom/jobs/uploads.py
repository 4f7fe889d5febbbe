"""Score uploaded files and store the results for later retrieval."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import broadcast_if_small, cached, lookup_join
from riskloom.functions.risk import TIER_THRESHOLDS, risk_columns, risk_tier
from riskloom.functions.sql import literal
from riskloom.model import RiskModel
from riskloom.operators.display import result_files
from riskloom.operators.scoring import add_probability
from riskloom.operators.uploads import (
    IS_ACCEPTED,
    validate_uploads,
    get_latest_upload_per_clinic,
    parse_uploads,
)
from riskloom.schema import FIELDS
from riskloom.sources.sinks import csv_reader, csv_writer, write_table
from riskloom.workspace import checkpoint, exists, get_parallelism

PREVIEW_ROWS = 30

# Partition results by upload id range (the ``shelf`` column); one partition per upload would create many small files.
UPLOADS_PER_PARTITION = 10_000

_ROWS_PER_FILE = 1_000_000
_PARTITION_EXPR = f"upload_id div {UPLOADS_PER_PARTITION}"

# Wrap clinic_id in a struct to make the join key null-safe.
_CLINIC_KEY = "struct(clinic_id) AS _clinic"

_RESULT_SCHEMA = (
    "upload_id bigint, sample_id bigint, risk_label string, positive_probability double, "
    "risk_note string, shelf bigint"
)
_FILE_SCHEMA = "upload_id bigint, row_count bigint, file_bytes binary, shelf bigint"
_DOWNLOAD_SCHEMA = (
    "upload_id bigint, received_at timestamp_ntz, sample_id bigint, risk_label string, "
    "positive_probability double, clinic_id bigint"
)


@contextmanager
def checked_uploads(
    uploads: DataFrame, model: RiskModel, workbooks: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each upload's validation result, with row counts per risk tier, and the scores of accepted uploads.

    Within the ``with`` block, both DataFrames share one cached parse of the files.
    """
    count_conditions = {"scored_rows": "true"}
    count_conditions |= {
        f"{tier}_rows": f"{risk_tier('probability')} = {literal(tier)}"
        for tier in TIER_THRESHOLDS
    }
    with (
        cached(
            add_probability(parse_uploads(uploads, workbooks), model).drop(*FIELDS)
        ) as scored_df,
        cached(validate_uploads(scored_df, count_conditions)) as validation_df,
    ):
        rejected_df = broadcast_if_small(
            validation_df.filter(f"NOT {IS_ACCEPTED}").select("upload_id")
        )
        accepted_df = scored_df.filter("row_no > 0").join(
            rejected_df, "upload_id", "left_anti"
        )
        yield validation_df, accepted_df.selectExpr(
            "upload_id", "row_no AS sample_id", *risk_columns()
        )


def score_uploads(
    uploads: DataFrame, model: RiskModel, output_dir: str, workbooks: bool = False
) -> DataFrame:
    """Write scores for accepted uploads as CSV to ``results``, and rejection reasons to ``refused_uploads``.

    Existing rows for these uploads are replaced in both tables, regardless of their previous or current
    status. Rows for other uploads are preserved. Returns all stored results.
    """
    spark = uploads.sparkSession
    rejected_path = f"{output_dir}/refused_uploads"
    with checked_uploads(uploads, model, workbooks) as (validation_df, scores_df):
        rejected_df = validation_df.filter(f"NOT {IS_ACCEPTED}").select(
            "upload_id", "status", "missing_columns", "row_count"
        )
        if exists(spark, rejected_path):
            retained_df = (
                spark.read.schema(rejected_df.schema)
                .parquet(rejected_path)
                .join(validation_df, "upload_id", "left_anti")
            )
            rejected_df = checkpoint(rejected_df.unionByName(retained_df))
        write_table(rejected_df, output_dir, "refused_uploads")
        return _upsert_uploads(
            scores_df,
            validation_df,
            f"{output_dir}/results",
            csv_reader(spark, _RESULT_SCHEMA),
            csv_writer,
        )


def read_upload_results(
    spark: SparkSession, output_dir: str, upload_id: int
) -> DataFrame:
    """Read the stored scores for one upload, scanning only its partition."""
    return _filter_to_upload(
        csv_reader(spark, _RESULT_SCHEMA).load(f"{output_dir}/results"), upload_id
    )


def export_results(
    uploads: DataFrame, model: RiskModel, output_dir: str, workbooks: bool = False
) -> DataFrame:
    """Store each accepted upload's scores as a Chinese CSV file in the ``file_bytes`` column of ``result_files``.

    An upload's existing file is replaced, or deleted if the upload is now rejected. Returns all stored files.
    """
    reader = uploads.sparkSession.read.format("parquet").schema(_FILE_SCHEMA)
    with checked_uploads(uploads, model, workbooks) as (validation_df, scores_df):
        files_df = result_files(scores_df).selectExpr(
            "upload_id", "row_count", "binary(file_text) AS file_bytes"
        )
        return _upsert_uploads(
            files_df,
            validation_df,
            f"{output_dir}/result_files",
            reader,
            lambda df: df.write.format("parquet"),
        )


def read_result_file(
    spark: SparkSession, output_dir: str, upload_id: int
) -> bytes | None:
    """Return an upload's result file as downloadable bytes, or None if missing. Scans only its partition."""
    row = _filter_to_upload(
        spark.read.schema(_FILE_SCHEMA).parquet(f"{output_dir}/result_files"), upload_id
    ).first()
    return row and bytes(row.file_bytes)


def preview_uploads(
    uploads: DataFrame, model: RiskModel, max_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Score only the first `max_rows` rows of each accepted upload. All rows are validated in a single parse."""
    head_expr = f"collect_list(struct(row_no, {', '.join(FIELDS)})) FILTER (WHERE row_no BETWEEN 1 AND {max_rows})"
    accepted_df = validate_uploads(
        parse_uploads(uploads), gathered={"head": head_expr}
    ).filter(IS_ACCEPTED)
    preview_df = accepted_df.selectExpr(
        "upload_id", "row_count AS total_rows", "inline(head)"
    )
    return add_probability(preview_df, model).selectExpr(
        "upload_id", "row_no AS sample_id", "total_rows", *risk_columns(note=False)
    )


def update_downloads(
    uploads: DataFrame, model: RiskModel, output_dir: str
) -> DataFrame:
    """Merge uploads into ``downloads``, which holds the scores of each clinic's latest accepted upload.

    Only uploads newer than the stored one are parsed, and the latest accepted one overwrites its clinic's partition.
    The merge is therefore idempotent and independent of batching and arrival order.
    """
    spark = uploads.sparkSession
    path = f"{output_dir}/downloads"
    version_cols = ["clinic_id", "received_at", "upload_id"]
    if exists(spark, path):
        existing_df = get_latest_upload_per_clinic(
            spark.read.schema(_DOWNLOAD_SCHEMA).parquet(path)
        )
        existing_df = checkpoint(
            existing_df.selectExpr(
                _CLINIC_KEY, "struct(received_at, upload_id) AS _stored"
            )
        )
        joined_df = lookup_join(
            uploads.selectExpr("*", _CLINIC_KEY),
            existing_df,
            ["_clinic"],
            ["upload_id"],
        )
        uploads = joined_df.filter(
            "_stored IS NULL OR struct(received_at, upload_id) > _stored"
        )
    accepted_df = uploads.select(version_cols).join(
        validate_uploads(parse_uploads(uploads)).filter(IS_ACCEPTED),
        "upload_id",
        "left_semi",
    )
    latest_df = broadcast_if_small(
        checkpoint(get_latest_upload_per_clinic(accepted_df))
    )

    parsed_df = parse_uploads(uploads.join(latest_df, "upload_id", "left_semi")).filter(
        "row_no > 0"
    )
    scores_df = add_probability(parsed_df, model).join(latest_df, "upload_id")
    result_df = scores_df.selectExpr(
        *version_cols, "row_no AS sample_id", *risk_columns(note=False)
    )
    repartitioned_df = result_df.repartition(
        get_parallelism(spark), "clinic_id", F.expr(f"sample_id div {_ROWS_PER_FILE}")
    )
    _overwrite_partitions(repartitioned_df.write.format("parquet"), "clinic_id", path)
    return spark.read.schema(_DOWNLOAD_SCHEMA).parquet(path)


def _upsert_uploads(
    updates_df: DataFrame,
    processed_df: DataFrame,
    path: str,
    reader: DataFrameReader,
    make_writer: Callable[[DataFrame], DataFrameWriter],
) -> DataFrame:
    """Replace the uploads in `processed_df` with `updates_df`, rewriting only their partitions. Returns the full table."""
    merged_df = updates_df.selectExpr("*", f"{_PARTITION_EXPR} AS shelf")
    empty_partitions = []
    if exists(updates_df.sparkSession, path):
        affected_partitions_df = broadcast_if_small(
            processed_df.selectExpr(f"{_PARTITION_EXPR} AS shelf").distinct()
        )
        existing_df = reader.load(path).join(
            affected_partitions_df, "shelf", "left_semi"
        )
        merged_df = checkpoint(
            merged_df.unionByName(
                existing_df.join(processed_df, "upload_id", "left_anti")
            )
        )
        empty_partitions = checkpoint(
            existing_df.select("shelf")
            .distinct()
            .subtract(merged_df.select("shelf").distinct())
        )
        empty_partitions = empty_partitions.toLocalIterator()
    sorted_df = merged_df.hint("rebalance", "shelf").sortWithinPartitions(
        "shelf", *updates_df.columns[:2]
    )
    _overwrite_partitions(make_writer(sorted_df), "shelf", path)
    # Dynamic partition overwrite skips partitions that receive no rows, so clear them explicitly.
    for (partition_value,) in empty_partitions:
        make_writer(updates_df.limit(0)).mode("overwrite").save(
            f"{path}/shelf={partition_value}"
        )
    return reader.load(path).drop("shelf")


def _filter_to_upload(stored_df: DataFrame, upload_id: int) -> DataFrame:
    predicate = f"shelf = {literal(upload_id)} div {UPLOADS_PER_PARTITION} AND upload_id = {literal(upload_id)}"
    return stored_df.filter(predicate).drop("shelf")


def _overwrite_partitions(
    writer: DataFrameWriter, partition_col: str, path: str
) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).save(path)
