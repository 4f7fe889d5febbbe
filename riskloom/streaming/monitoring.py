"""Streaming queries that monitor training data quality and the performance of deployed models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate
from riskloom.functions.metrics import confusion_counts, rate_columns
from riskloom.functions.sql import any_null, explode_rows
from riskloom.functions.values import VISIT_TIME, month_start
from riskloom.operators.cleaning import clean_records
from riskloom.operators.evaluation import filter_valid_scores
from riskloom.schema import FIELDS, NUMERIC_FIELDS, TRAINING_COLUMNS
from riskloom.streaming.runner import (
    BATCH_TIME,
    IS_FIRST_ARRIVAL,
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    RunningStream,
    start,
)
from riskloom.streaming.tables import UpsertTable

# The SQL predicate that selects the records for each counter.
_COUNTER_CONDITIONS = {
    "row_count": "true",
    "incomplete_rows": any_null(FIELDS),
    "unlabelled_rows": "label IS NULL",
    "positives": "label = 1",
}

# Adding zero normalizes -0.0 to 0.0, so that equal values get the same hash.
_HASH_INPUT_COLUMNS = ", ".join(
    f"{name} + 0 AS {name}" if name in NUMERIC_FIELDS else name
    for name in TRAINING_COLUMNS
)
_ROW_HASH = f"unhex(left(sha2(to_json(struct({_HASH_INPUT_COLUMNS})), 256), 32))"


def counter_table(output_dir: str) -> UpsertTable:
    """Return the ``validation_counters`` table maintained by `count_faults`."""
    schema = ", ".join(
        [
            "month_start date",
            *(f"{name} bigint" for name in (*_COUNTER_CONDITIONS, "repeated_rows")),
        ]
    )
    return UpsertTable(f"{output_dir}/validation_counters", schema, ["month_start"])


def metric_table(output_dir: str) -> UpsertTable:
    """Return the ``running_metrics`` table maintained by `track_metrics`."""
    schema = (
        "scorer string, month_start date, tn bigint, fp bigint, fn bigint, tp bigint, "
        "precision double, recall double, f1 double"
    )
    return UpsertTable(
        f"{output_dir}/running_metrics", schema, ["scorer", "month_start"]
    )


def count_faults(
    records: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain monthly counts of incomplete, unlabelled, positive and duplicate training records.

    For each month, a single aggregation holds one state row per counter and one 128-bit hash per distinct
    record, regardless of record size. Each batch adds its new hashes to the stored distinct count, and
    counters that it does not update keep their stored values.
    """
    table = counter_table(output_dir)
    entries = [
        {"counter": f"IF({condition}, '{name}', NULL)", "combination": "binary(NULL)"}
        for name, condition in _COUNTER_CONDITIONS.items()
    ]
    entries.append({"counter": "string(NULL)", "combination": _ROW_HASH})
    keyed_df = clean_records(records).selectExpr(
        f"{month_start(VISIT_TIME)} AS month_start", BATCH_TIME, explode_rows(entries)
    )
    keyed_df = keyed_df.filter("counter IS NOT NULL OR combination IS NOT NULL")
    state_aggs = {"rows": "count(*)", "is_new": IS_FIRST_ARRIVAL}
    updates_df = aggregate(
        keyed_df, ["month_start", "counter", "combination"], state_aggs
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_aggs = {
            name: f"max(IF(counter = '{name}', rows, NULL))"
            for name in _COUNTER_CONDITIONS
        }
        monthly_aggs["new_combinations"] = (
            "count_if(is_new AND combination IS NOT NULL)"
        )
        previous_df = table.read(batch_df.sparkSession, before=batch_id).selectExpr(
            "struct(*) AS stored"
        )
        join_condition = F.expr("month_start <=> stored.month_start")
        monthly_df = aggregate(batch_df, ["month_start"], monthly_aggs).join(
            previous_df, join_condition, "left"
        )
        counter_exprs = (
            f"coalesce({name}, stored.{name}, 0) AS {name}"
            for name in _COUNTER_CONDITIONS
        )
        duplicates_expr = "row_count - nvl(stored.row_count - stored.repeated_rows, 0) - new_combinations AS repeated_rows"
        table.write(
            monthly_df.selectExpr("month_start", *counter_exprs, duplicates_expr),
            batch_id,
        )

    return RunningStream(
        start(updates_df, write_batch, output_dir, every, LARGE_STATE_CONF), table
    )


def track_metrics(
    past_scores: DataFrame, output_dir: str, every: str | None = None
) -> RunningStream:
    """Update each scorer's monthly confusion counts, precision, recall and F1 as outcomes are confirmed."""
    table = metric_table(output_dir)
    scores_df = filter_valid_scores(past_scores).selectExpr(
        "*", f"{month_start('scored_at')} AS month_start"
    )
    counts_df = aggregate(scores_df, table.keys, confusion_counts())
    metrics_df = counts_df.selectExpr("*", *rate_columns("precision", "recall", "f1"))
    return RunningStream(
        start(metrics_df, table.write, output_dir, every, SMALL_STATE_CONF), table
    )
