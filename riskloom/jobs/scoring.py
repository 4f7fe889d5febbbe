"""Batch scoring jobs for record tables and entry form posts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import cached, require_columns
from riskloom.functions.risk import predicted_label, risk_columns
from riskloom.functions.sql import quoted
from riskloom.model import RiskModel
from riskloom.operators.display import in_chinese
from riskloom.operators.forms import (
    posts_to_records,
    deduplicate_posts,
    with_failed_field,
)
from riskloom.operators.ordering import number_by_key
from riskloom.operators.scoring import add_probability
from riskloom.schema import TEXT_FIELDS
from riskloom.sources.artifacts import load_int8_model
from riskloom.sources.model_store import BEST_MODEL, load_model
from riskloom.sources.records import read_records
from riskloom.sources.sinks import write_csv, write_table

log = logging.getLogger(__name__)

# Input columns that hold a legacy system's label, renamed to ``original_label`` in the output.
_LEGACY_COLUMNS = ("legacy_class", "class")


class ScoringRun(NamedTuple):
    """Result of a scoring run: the output path, row count and written scores."""

    output_path: str
    row_count: int
    scores: DataFrame


def score_records(
    records_df: DataFrame, model: RiskModel, keep_columns: bool = False
) -> DataFrame:
    """Return each record's unrounded ``probability`` with either a ``sample_id`` in input order or its input columns."""
    require_columns(records_df, ["record_id", *model.fields])
    scored_df = add_probability(records_df.drop(model.target), model)
    if keep_columns:
        legacy_col = next(
            (name for name in _LEGACY_COLUMNS if name in scored_df.columns), None
        )
        return (
            scored_df.withColumnRenamed(legacy_col, "original_label")
            if legacy_col
            else scored_df
        )
    numbered_df = number_by_key(
        scored_df.select("record_id", "probability"), "record_id", "sample_id"
    )
    return numbered_df.select("sample_id", "record_id", "probability")


def load_scoring_model(
    spark: SparkSession,
    store_path: str,
    model_name: str | None = None,
    artifact_path: str | None = None,
    artifact_name: str | None = None,
) -> RiskModel:
    """Load the named or best model from the store, or an int8 model if `artifact_path` is set (see `load_int8_model`)."""
    if artifact_path:
        return load_int8_model(
            spark, store_path, artifact_path, artifact_name, model_name
        )
    return load_model(spark, store_path, model_name or BEST_MODEL)


def score_table(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    output_dir: str,
    *,
    model_name: str | None = None,
    artifact_path: str | None = None,
    artifact_name: str | None = None,
    keep_columns: bool = False,
    chinese: bool = False,
) -> ScoringRun:
    """Score a table, a UTF-8 CSV file or a workbook with a saved model, and write ``scores`` as CSV.

    With int8 weights the output also includes ``predicted_label``. Nothing is written if the input or the model
    (see `load_scoring_model`) is invalid. If `chinese` is true, files are written in Chinese with a byte order mark.
    """
    model = load_scoring_model(
        spark, store_path, model_name, artifact_path, artifact_name
    )
    categorical_fields = [
        feature.field for feature in model.features if feature.category is not None
    ]
    numeric_fields = [
        feature.field for feature in model.features if feature.category is None
    ]
    text_fields = [
        field
        for field in (*TEXT_FIELDS, *categorical_fields)
        if field not in numeric_fields
    ]
    records_df = read_records(
        spark,
        input_path,
        fields=[*model.fields, *categorical_fields, *numeric_fields],
        text_fields=text_fields,
    )
    scored_df = score_records(records_df, model, keep_columns)
    passthrough_cols = [
        quoted(name) for name in scored_df.columns if name != "probability"
    ]
    label_exprs = (
        [f"{predicted_label('probability')} AS predicted_label"]
        if artifact_path
        else []
    )
    result_df = scored_df.selectExpr(*passthrough_cols, *label_exprs, *risk_columns())

    observation = Observation()
    result_df = (in_chinese(result_df) if chinese else result_df).observe(
        observation, F.expr("count(*) AS row_count")
    )
    scores_df = write_csv(result_df, output_dir, "scores", byte_order_mark=chinese)
    run = ScoringRun(
        f"{output_dir}/scores", observation.get.get("row_count", 0), scores_df
    )
    log.info("Wrote %d scores to %s", run.row_count, run.output_path)
    return run


def score_and_quarantine_posts(
    validated_df: DataFrame, model: RiskModel
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `with_failed_field` into scores for valid posts and unmodified rejected posts."""
    valid_df = posts_to_records(validated_df.filter("failed_field IS NULL"))
    scores_df = add_probability(valid_df, model).selectExpr(
        "post_id", "clinic_id", *risk_columns()
    )
    return scores_df, validated_df.filter("failed_field IS NOT NULL")


def score_posts(
    posts_df: DataFrame, model: RiskModel, output_dir: str, chinese: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate posts, write ``scores`` for valid ones (optionally in Chinese) and ``quarantine`` the rest."""
    with cached(with_failed_field(deduplicate_posts(posts_df))) as validated_df:
        scores_df, rejected_df = score_and_quarantine_posts(validated_df, model)
        scores_df = in_chinese(scores_df) if chinese else scores_df
        return write_table(scores_df, output_dir, "scores"), write_table(
            rejected_df, output_dir, "quarantine"
        )
