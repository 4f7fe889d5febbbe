"""Per-record score explanations: the exact Shapley contribution of each field to the log-odds.

The value of a coalition of fields is the log-odds using the record's values for those fields and
the baseline's for the rest. The Shapley values for a single leaf have a closed form (Lundberg et al.
2020), so coalitions don't need to be enumerated.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from riskloom.errors import ModelError
from riskloom.frames import spread
from riskloom.functions.sql import literal, literals
from riskloom.model import FOREST, LOGISTIC, Feature, RiskModel, Tree
from riskloom.operators.features import with_features
from riskloom.operators.scoring import apply_batch_udf
from riskloom.schema import FORM_DEFAULTS

ZERO_TOLERANCE = 1e-12


def shapley_contributions(
    records: DataFrame, model: RiskModel, baseline: Mapping[str, str] = FORM_DEFAULTS
) -> DataFrame:
    """Return contributions per record and baseline field. They sum to the record's log-odds minus the baseline's."""
    if model.family == FOREST:
        raise ModelError(
            "A random forest averages probabilities and has no log-odds to explain"
        )
    input_columns = [f"_input_{slot}" for slot in range(len(model.features))]
    field_indices = [list(baseline).index(feature.field) for feature in model.features]
    baseline_inputs = [
        _baseline_input(feature, baseline[feature.field]) for feature in model.features
    ]
    df = with_features(
        spread(records), dict(zip(input_columns, model.features, strict=True))
    )

    if model.family == LOGISTIC:
        sums = ["0D"] * len(baseline)
        for field_index, weight, column, baseline_input in zip(
            field_indices, model.weights, input_columns, baseline_inputs, strict=True
        ):
            sums[
                field_index
            ] += f" + {literal(weight)} * ({column} - {literal(baseline_input)})"
        df = df.selectExpr("record_id", f"array({', '.join(sums)}) AS shares")
    else:
        explain = partial(
            _tree_contributions,
            model.trees,
            field_indices,
            baseline_inputs,
            len(baseline),
        )
        df = df.withColumn("shares", apply_batch_udf(explain, input_columns, wide=True))

    # Use an outer explode: an inner one makes Spark filter on the array first, which computes it twice.
    return df.selectExpr(
        "record_id", "posexplode_outer(shares) AS (field_no, share)"
    ).selectExpr(
        "record_id",
        f"get(array({literals(baseline)}), field_no) AS field_name",
        f"IF(abs(share) < {literal(ZERO_TOLERANCE)}, 0D, share) AS contribution",
    )


def _baseline_input(feature: Feature, raw_value: str) -> float:
    value = (
        float(raw_value)
        if feature.category is None
        else float(raw_value == feature.category)
    )
    return (value - feature.center) / feature.spread


def _tree_contributions(
    trees: Sequence[Tree],
    owners: Sequence[int],
    origins: Sequence[float],
    field_count: int,
    inputs: np.ndarray,
) -> np.ndarray:
    """Compute each row's contribution per field, given each feature's field index (`owners`) and baseline (`origins`).

    A coalition reaches a leaf if it includes every field where only the record is within the leaf's bounds and
    none where only the baseline is. The former fields split a gain equally, and the latter split a loss.
    """
    contributions = np.zeros((field_count, inputs.shape[1]))
    for value, bounds in (leaf for tree in trees for leaf in tree.leaves()):
        in_bounds, required = {}, set()
        for slot, interval in bounds.items():
            in_bounds[owners[slot]] = in_bounds.get(owners[slot], True) & _in_interval(
                inputs[slot], *interval
            )
            if not _in_interval(origins[slot], *interval):
                required.add(owners[slot])
        blocking = {field: ~in_bounds[field] for field in in_bounds.keys() - required}
        num_blocking = sum(blocking.values())
        # Weight the leaf by the fraction of permutations in which all required fields precede all blocking fields.
        weighted_value = np.take(
            [value / comb(len(required) + k, k) for k in range(len(blocking) + 1)],
            num_blocking,
        )
        for field in required:
            weighted_value = weighted_value * in_bounds[field]
        for field in required:
            contributions[field] += weighted_value / len(required)
        for field, is_blocking in blocking.items():
            contributions[field] -= (
                weighted_value * is_blocking / np.maximum(num_blocking, 1)
            )
    return contributions.T


def _in_interval(
    values: np.ndarray | float, low: float, high: float
) -> np.ndarray | bool:
    """Check whether values lie in (low, high]. An interval with no lower bound includes negative infinity."""
    return values <= high if low == -np.inf else (values > low) & (values <= high)
