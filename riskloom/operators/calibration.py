"""Probability calibration: reliability bins, Platt scaling and isotonic regression, computed per ``scorer``."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    broadcast_if_small,
    coalesce_for_scan,
    with_columns,
)
from riskloom.functions.numeric import sigmoid
from riskloom.functions.sql import literal, quoted
from riskloom.learning.newton import log_loss_terms, minimize
from riskloom.operators.ordering import RANGES_PER_TASK, range_edges, with_bins
from riskloom.workspace import checkpoint

BANDS = 10
CLIP = (0.000001, 0.999999)

_SLICES_PER_LOG_ODD = 2048
_MERGED_RANGES = 64
_RANGE_POINTS = 500_000
_POOL_SCHEMA = "scorer string, probability double, first_range int, last_range int, rows bigint, positives bigint"


def reliability_bins(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate in equal-width probability bins."""
    binned = scored.selectExpr(
        "*", f"int(least(floor({BANDS} * probability), {BANDS - 1})) AS bin_no"
    )
    aggregations = {
        "row_count": "count(*)",
        "mean_probability": "avg(probability)",
        "positive_share": "avg(label)",
        "brier": "avg((probability - label) * (probability - label))",
    }
    return aggregate(binned, [*groups, "bin_no"], aggregations)


def fit_sigmoids(scored: DataFrame) -> DataFrame:
    """Fit a log-odds ``slope`` and ``shift`` per scorer by minimising log loss + (slope^2 + shift^2) / 2.

    A single scan aggregates the clipped log-odds to a count, mean and standard deviation in fewer than
    60,000 narrow bins. The loss is smooth, so these moments approximate it to about twelve digits,
    and the optimiser iterates over them instead of the raw rows.
    """
    binned = scored.selectExpr(
        "scorer",
        "label",
        f"{_log_odds()} AS log_odds",
        f"floor(log_odds * {_SLICES_PER_LOG_ODD}) AS slice_no",
    )
    moments = {
        "rows": "count(*)",
        "center": "avg(log_odds)",
        "deviation": "stddev_pop(log_odds)",
    }
    bin_stats = aggregate(
        coalesce_for_scan(binned), ["scorer", "label", "slice_no"], moments
    )
    return bin_stats.groupBy("scorer").applyInPandas(
        _fit_sigmoid, "scorer string, slope double, shift double"
    )


def apply_sigmoids(scored: DataFrame, sigmoids: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``. Slope and shift default to 0 for scorers with no fitted sigmoid."""
    joined = scored.join(broadcast_if_small(checkpoint(sigmoids)), "scorer", "left")
    calibrated = sigmoid(f"coalesce(slope * {_log_odds()} + shift, 0D)")
    return joined.selectExpr(
        *map(quoted, scored.columns), f"{calibrated} AS calibrated_probability"
    )


def fit_isotonic_regression(scored: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression per scorer and return its estimate for each distinct probability.

    Adjacent violators can be pooled in any order, so each probability range is pooled independently,
    and only the few remaining pools are merged across neighbouring ranges. The number of ranges
    scales with the row count, which keeps the data per task bounded.
    """
    min_ranges = RANGES_PER_TASK * scored.sparkSession.sparkContext.defaultParallelism
    edges = range_edges(
        scored,
        "probability",
        max(min_ranges, math.ceil(scored.count() / _RANGE_POINTS)),
    )
    counts = aggregate(
        scored,
        ["scorer", "probability"],
        {"rows": "count(*)", "positives": "sum(label)"},
    )
    points = with_bins(counts, {"range_no": ("probability", edges)})
    pools = with_columns(points, {"first_range": "range_no", "last_range": "range_no"})
    ranges_per_task = 1
    while True:
        pools = pools.selectExpr("*", f"first_range div {ranges_per_task} AS task_no")
        pools = pools.groupBy("scorer", "task_no").applyInPandas(
            _pool_violators, _POOL_SCHEMA
        )
        if ranges_per_task > len(edges):
            break
        ranges_per_task *= _MERGED_RANGES

    # Insert each pool's start into every range it covers, then forward-fill its level over the sorted points.
    pool_starts = pools.selectExpr(
        "scorer",
        "probability",
        "positives / rows AS level",
        "explode(sequence(first_range, last_range)) AS range_no",
    )
    window = "PARTITION BY scorer, range_no ORDER BY probability, level NULLS LAST ROWS UNBOUNDED PRECEDING"
    return (
        points.unionByName(pool_starts, allowMissingColumns=True)
        .selectExpr(
            "scorer",
            "probability",
            "rows AS row_count",
            f"max(level) OVER ({window}) AS calibrated_probability",
        )
        .where("row_count IS NOT NULL")
    )


def _log_odds() -> str:
    clipped = f"least(greatest(probability, {literal(CLIP[0])}), {literal(CLIP[1])})"
    return f"ln({clipped} / (1 - {clipped}))"


def _fit_sigmoid(slices: pd.DataFrame) -> pd.DataFrame:
    # Represent each bin by two half-weight points at mean +/- one standard deviation, which preserves its moments.
    points = np.concatenate(
        [slices["center"] - slices["deviation"], slices["center"] + slices["deviation"]]
    )
    design = np.stack([points, np.ones(len(points))])
    labels = np.tile(slices["label"], 2)
    weights = np.tile(slices["rows"] / 2, 2)
    solutions = minimize(
        lambda params: {0: log_loss_terms(design, labels, weights, params[0])},
        {0: np.ones(2)},
    )
    return pd.DataFrame(
        [(slices["scorer"].iloc[0], *solutions[0])],
        columns=["scorer", "slope", "shift"],
    )


def _pool_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators, merging all non-increasing runs per pass until positive rates strictly increase."""
    pools = pools.sort_values("probability")
    rows, positives = (np.r_[0, pools[name].cumsum()] for name in ("rows", "positives"))
    boundaries = np.arange(len(pools) + 1)
    while not (
        is_increasing := np.diff(
            np.diff(positives[boundaries]) / np.diff(rows[boundaries])
        )
        > 0
    ).all():
        boundaries = boundaries[np.r_[True, is_increasing, True]]
    return pools.iloc[boundaries[:-1]][["scorer", "probability", "first_range"]].assign(
        last_range=pools["last_range"].to_numpy()[boundaries[1:] - 1],
        rows=np.diff(rows[boundaries]),
        positives=np.diff(positives[boundaries]),
    )
