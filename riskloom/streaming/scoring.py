"""Streaming queries that score incoming data. The model is loaded once, before the query starts."""

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, cached
from riskloom.functions.risk import risk_columns, risk_tier
from riskloom.functions.values import VISIT_TIME
from riskloom.jobs.scoring import score_and_quarantine_posts
from riskloom.jobs.uploads import checked_uploads
from riskloom.model import RiskModel
from riskloom.operators.forms import deduplicate_posts, with_failed_field
from riskloom.operators.scoring import add_probability
from riskloom.schema import TABLE_SCHEMAS
from riskloom.streaming.runner import (
    BATCH_TIME,
    IS_FIRST_ARRIVAL,
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    RunningStream,
    start,
)
from riskloom.streaming.tables import AppendOnlyTable, UpsertTable

_RISK_SCHEMA = "risk_label string, positive_probability double"


def post_tables(output_dir: str) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Return the ``scores`` and ``quarantine`` tables written by `score_arriving_posts`."""
    quarantine_schema = (
        f"{TABLE_SCHEMAS['form_posts']}, failed_field string, reason string"
    )
    return (
        AppendOnlyTable(
            f"{output_dir}/scores",
            f"post_id bigint, clinic_id bigint, {_RISK_SCHEMA}, risk_note string",
        ),
        AppendOnlyTable(f"{output_dir}/quarantine", quarantine_schema),
    )


def upload_tables(output_dir: str) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Return the ``outcomes`` and row-level ``results`` tables written by `score_arriving_uploads`."""
    outcome_schema = (
        "upload_id bigint, status string, missing_columns array<string>, row_count bigint, "
        "scored_rows bigint, high_rows bigint, watch_rows bigint, low_rows bigint"
    )
    return (
        AppendOnlyTable(f"{output_dir}/outcomes", outcome_schema),
        AppendOnlyTable(
            f"{output_dir}/results",
            f"upload_id bigint, sample_id bigint, {_RISK_SCHEMA}, risk_note string",
        ),
    )


def patient_table(output_dir: str) -> UpsertTable:
    """Return the ``patient_risk`` table maintained by `track_patient_risk`."""
    schema = f"patient_id bigint, record_id bigint, record_count bigint, {_RISK_SCHEMA}"
    return UpsertTable(f"{output_dir}/patient_risk", schema, ["patient_id"])


def daily_tier_table(output_dir: str) -> UpsertTable:
    """Return the ``daily_tiers`` table maintained by `count_daily_tiers`."""
    schema = (
        "visit_day date, risk_label string, row_count bigint, mean_probability double"
    )
    return UpsertTable(f"{output_dir}/daily_tiers", schema, ["visit_day", "risk_label"])


def score_arriving_posts(
    posts: DataFrame, model: RiskModel, output_dir: str, every: str | None = None
) -> RunningStream:
    """Score valid posts and quarantine invalid ones exactly once, no matter how late a duplicate arrives."""
    scores_table, quarantine_table = post_tables(output_dir)
    deduplicated_df = deduplicate_posts(
        posts.selectExpr("*", BATCH_TIME), {"is_new": IS_FIRST_ARRIVAL}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_failed_field(batch_df.filter("is_new").drop("is_new"))
        ) as validated_df:
            scores_df, quarantined_df = score_and_quarantine_posts(validated_df, model)
            scores_table.write(scores_df, batch_id)
            quarantine_table.write(quarantined_df, batch_id)

    return RunningStream(
        start(deduplicated_df, write_batch, output_dir, every, LARGE_STATE_CONF),
        scores_table,
    )


def score_arriving_uploads(
    uploads: DataFrame,
    model: RiskModel,
    output_dir: str,
    every: str | None = None,
    workbooks: bool = False,
) -> RunningStream:
    """Score uploaded files as they arrive, recording each upload's outcome after its results are written."""
    outcomes_table, results_table = upload_tables(output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checked_uploads(batch_df, model, workbooks) as (outcomes_df, scores_df):
            results_table.write(scores_df, batch_id)
            outcomes_table.write(outcomes_df, batch_id)

    files_df = uploads.select("upload_id", "file_name", "file_bytes")
    return RunningStream(
        start(files_df, write_batch, output_dir, every), outcomes_table
    )


def track_patient_risk(
    records: DataFrame, model: RiskModel, output_dir: str, every: str | None = None
) -> RunningStream:
    """Upsert the risk of each patient's latest visit. A late-arriving older visit only increments the record count."""
    scored_df = add_probability(records.filter("patient_id IS NOT NULL"), model)
    latest_expr = f"max(struct({VISIT_TIME} AS visit_time, record_id, probability))"
    patients_df = aggregate(
        scored_df, ["patient_id"], {"latest": latest_expr, "record_count": "count(*)"}
    ).selectExpr(
        "patient_id",
        "latest.record_id",
        "record_count",
        *risk_columns("latest.probability", note=False),
    )
    table = patient_table(output_dir)
    return RunningStream(
        start(patients_df, table.write, output_dir, every, LARGE_STATE_CONF), table
    )


def count_daily_tiers(
    records: DataFrame, model: RiskModel, output_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain the record count and mean probability per visit day and risk tier."""
    table = daily_tier_table(output_dir)
    tiers_df = add_probability(records, model).selectExpr(
        f"date({VISIT_TIME}) AS visit_day",
        f"{risk_tier('probability')} AS risk_label",
        "probability",
    )
    counts_df = aggregate(
        tiers_df,
        table.keys,
        {"row_count": "count(*)", "mean_probability": "avg(probability)"},
    )
    return RunningStream(
        start(counts_df, table.write, output_dir, every, SMALL_STATE_CONF), table
    )
