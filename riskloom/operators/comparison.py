"""Model comparison on a shared dataset. Records are scored in a single pass regardless of the number of models."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, aggregate_and_explode, create_small_dataframe
from riskloom.functions.risk import predicted_label, risk_tier
from riskloom.functions.sql import literal, explode_rows
from riskloom.model import RiskModel
from riskloom.operators.evaluation import metrics_by_name
from riskloom.operators.scoring import repartition_for_scoring, add_probabilities
from riskloom.workspace import checkpoint

_INT8_REPORT_SCHEMA = (
    "artifact_name string, row_count bigint, source_accuracy double, int8_accuracy double, "
    "int8_mean_probability double, changed_labels bigint"
)


def validate_models(labelled: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Return confusion counts, rates and ROC AUC for each model, even if the input is empty.

    Probabilities are rounded to nine decimal places for ranking, so floating-point error doesn't break ties.
    """
    columns = {name: f"probability_{i}" for i, name in enumerate(models)}
    scored = _score_with_models(labelled, models, columns).select(
        "label", *columns.values()
    )
    per_model = explode_rows(
        {"model_name": literal(name), "probability": column}
        for name, column in columns.items()
    )
    scores = (
        checkpoint(scored)
        .selectExpr("label", per_model)
        .selectExpr("*", "rint(probability * 1e9D) AS rounded")
    )
    return metrics_by_name(scores, "model_name", list(models), ranked_by="rounded")


def tier_migration(
    records: DataFrame, models: Mapping[str, RiskModel], current: str
) -> DataFrame:
    """Count the risk tier transitions that would result from replacing the `current` model with each other model."""
    columns = {name: f"probability_{i}" for i, name in enumerate(models)}
    per_model = explode_rows(
        {
            "model_name": literal(name),
            "new_tier": risk_tier(column),
            "gap": f"abs({column} - {columns[current]})",
        }
        for name, column in columns.items()
    )
    transitions = _score_with_models(records, models, columns).selectExpr(
        f"{risk_tier(columns[current])} AS current_tier", per_model
    )
    return aggregate(
        transitions.filter(f"model_name != {literal(current)}"),
        ["model_name", "current_tier", "new_tier"],
        {"row_count": "count(*)", "mean_gap": "avg(gap)"},
    )


def int8_quality(
    labelled: DataFrame, batches: Iterable[Mapping[str, tuple[RiskModel, RiskModel]]]
) -> DataFrame:
    """Report both accuracies and the number of differing predictions for each named (source, int8) model pair.

    All pairs in a batch are scored in a single pass over the records.
    """
    reports = (checkpoint(_compare_pairs(labelled, pairs)) for pairs in batches)
    return reduce(
        DataFrame.union,
        reports,
        create_small_dataframe(labelled.sparkSession, [], _INT8_REPORT_SCHEMA),
    )


def _compare_pairs(
    labelled: DataFrame, pairs: Mapping[str, tuple[RiskModel, RiskModel]]
) -> DataFrame:
    models, rows = {}, []
    for i, (name, (source, int8)) in enumerate(pairs.items()):
        models |= {f"source_{i}": source, f"int8_{i}": int8}
        source_label = predicted_label(f"source_{i}")
        int8_label = predicted_label(f"int8_{i}")
        rows.append(
            {
                "artifact_name": literal(name),
                "row_count": "count(*)",
                "source_accuracy": f"avg(int({source_label} = label))",
                "int8_accuracy": f"avg(int({int8_label} = label))",
                "int8_mean_probability": f"avg(int8_{i})",
                "changed_labels": f"count_if({source_label} != {int8_label})",
            }
        )
    return aggregate_and_explode(
        add_probabilities(labelled, models), [], explode_rows(rows)
    )


def int8_tier_changes(
    records: DataFrame, source: RiskModel, int8: RiskModel
) -> DataFrame:
    """Return each record's probability and risk tier under the source model and its quantised version."""
    scored = add_probabilities(
        records, {"source_probability": source, "int8_probability": int8}
    )
    return scored.selectExpr(
        "record_id",
        "source_probability",
        "int8_probability",
        f"{risk_tier('source_probability')} AS source_tier",
        f"{risk_tier('int8_probability')} AS int8_tier",
        "source_tier != int8_tier AS tier_changed",
    )


def _score_with_models(
    records: DataFrame, models: Mapping[str, RiskModel], columns: Mapping[str, str]
) -> DataFrame:
    models_by_column = {columns[name]: model for name, model in models.items()}
    return add_probabilities(
        repartition_for_scoring(records, list(models.values())), models_by_column
    )
