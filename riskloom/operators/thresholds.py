"""Decision threshold selection. A row is predicted positive if its probability is >= the threshold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate
from riskloom.functions.numeric import safe_divide
from riskloom.functions.sql import literals, struct
from riskloom.operators.ordering import range_edges, running_totals

_SPLIT_COUNT_CONDITIONS = {
    "validation_tp": "split_name = 'validation' AND label = 1",
    "validation_fp": "split_name = 'validation' AND label = 0",
    "test_tp": "split_name = 'test' AND label = 1",
    "test_fp": "split_name = 'test' AND label = 0",
}


def compute_operating_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each group, with one point per distinct probability."""
    return _compute_cumulative_counts(
        scores, group_cols, {"tp": "label = 1", "fp": "label = 0"}
    ).selectExpr(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        f"{safe_divide('tp', 'tp + fp')} AS precision",
        f"{safe_divide('tp', 'tp_total')} AS recall",
        f"{safe_divide('fp', 'fp_total')} AS false_positive_rate",
    )


def select_min_cost_threshold(
    scores: DataFrame, group_cols: Sequence[str], miss_costs: Sequence[int]
) -> DataFrame:
    """Select the threshold that minimises validation cost for each miss cost, and report its test cost.

    A miss cost is the cost of a false negative; a false positive costs 1.
    """
    candidate_struct = struct(
        {
            "validation_cost": "miss_cost * (validation_tp_total - validation_tp) + validation_fp",
            "threshold": "threshold",
            "test_fn": "test_tp_total - test_tp",
            "test_fp": "test_fp",
        }
    )
    candidates = _get_candidate_thresholds(scores, group_cols).selectExpr(
        "*", f"explode(array({literals(miss_costs)})) AS miss_cost"
    )
    return aggregate(
        candidates, [*group_cols, "miss_cost"], {"best": f"min({candidate_struct})"}
    ).selectExpr(
        *group_cols,
        "miss_cost",
        "best.threshold",
        "best.validation_cost",
        "best.test_fn",
        "best.test_fp",
        "miss_cost * best.test_fn + best.test_fp AS test_cost",
    )


def select_threshold_for_recall(
    scores: DataFrame, group_cols: Sequence[str], recall_percents: Sequence[int]
) -> DataFrame:
    """Select the highest threshold that meets each recall target on the validation split, and report test metrics."""
    candidate_struct = struct(
        {
            "threshold": "threshold",
            "validation_recall": safe_divide("validation_tp", "validation_tp_total"),
            "test_recall": safe_divide("test_tp", "test_tp_total"),
            "test_precision": safe_divide("test_tp", "test_tp + test_fp"),
            "test_flagged_share": safe_divide(
                "test_tp + test_fp", "test_tp_total + test_fp_total"
            ),
        }
    )
    candidates = (
        _get_candidate_thresholds(scores, group_cols)
        .selectExpr(
            "*", f"explode(array({literals(recall_percents)})) AS recall_percent"
        )
        .filter(
            "validation_tp_total > 0 AND 100 * validation_tp >= recall_percent * validation_tp_total"
        )
    )
    keys = [*group_cols, "recall_percent"]
    return aggregate(candidates, keys, {"best": f"max({candidate_struct})"}).select(
        *keys, "best.*"
    )


def _get_candidate_thresholds(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct validation probabilities as candidate thresholds.

    Test counts are computed in the same pass to avoid a second scan.
    """
    counts = _compute_cumulative_counts(
        scores.filter("split_name IN ('validation', 'test')"),
        group_cols,
        _SPLIT_COUNT_CONDITIONS,
    )
    return counts.filter("validation_tp_here + validation_fp_here > 0")


def _compute_cumulative_counts(
    scores: DataFrame, group_cols: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows matching each condition, using every distinct probability as a threshold.

    ``<name>`` counts rows at or above the threshold, ``<name>_here`` those exactly at it,
    and ``<name>_total`` all matching rows in the group.
    """
    counts = aggregate(
        scores,
        [*group_cols, "probability"],
        {name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    totals = running_totals(
        counts,
        group_cols,
        "probability",
        list(conditions),
        range_edges(scores, "probability"),
    )
    return totals.selectExpr(
        *group_cols,
        "probability AS threshold",
        *(f"{name}_total - {name}_before AS {name}" for name in conditions),
        *(f"{name} AS {name}_here" for name in conditions),
        *(f"{name}_total" for name in conditions),
    )
