"""Classification metrics over any grouping of scored rows with a 0/1 ``label`` and a ``probability``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, broadcast_if_small, create_small_dataframe
from riskloom.functions.metrics import CONFUSION_CELLS, confusion_counts, rate_columns
from riskloom.functions.risk import is_probability
from riskloom.functions.sql import literal
from riskloom.operators.ordering import range_edges, sum_before, with_bins
from riskloom.workspace import checkpoint

AUC_TOLERANCE = 0.001

_BINS_PER_LOG_ODD = 256
_POS_NEG_PAIR_COUNT = "(double(tp + fn) * (tn + fp))"


def filter_valid_scores(past_scores: DataFrame) -> DataFrame:
    """Return logged scores with a confirmed outcome (renamed to ``label``) and a probability in [0, 1]."""
    valid_scores = past_scores.filter(
        f"true_label IN (0, 1) AND {is_probability('probability')}"
    )
    return valid_scores.withColumnRenamed("true_label", "label")


def confusion_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1 in a single aggregation."""
    return aggregate(scored, groups, confusion_counts()).selectExpr(
        "*", *rate_columns()
    )


def all_metrics(
    scored: DataFrame, groups: Sequence[str], ranked_by: str = "probability"
) -> DataFrame:
    """Compute `confusion_metrics` plus ``positives``, ``negatives`` and the exact ``roc_auc``, counting ties as 0.5.

    Concordant pairs are counted without materialising them, first within each score range and then across ranges.
    The input is scanned twice, so persist it first if it is expensive to compute.
    """
    counts = aggregate(scored, [*groups, ranked_by], confusion_counts()).selectExpr(
        "*", f"{_POS_NEG_PAIR_COUNT} / 2 AS wins"
    )
    binned = with_bins(counts, {"_range": (ranked_by, range_edges(scored, ranked_by))})
    range_totals = _count_concordant_pairs(binned, [*groups, "_range"], ranked_by)
    return _with_auc(_count_concordant_pairs(range_totals, groups, "_range"))


def metrics_by_name(
    scored: DataFrame, column: str, names: Sequence[str], ranked_by: str = "probability"
) -> DataFrame:
    """Compute confusion counts, rates and ``roc_auc`` for each of `names` in `column`, including those with no rows."""
    names_df = create_small_dataframe(
        scored.sparkSession, ([name] for name in names), f"{column} string"
    )
    metrics = names_df.join(
        all_metrics(scored, [column], ranked_by), column, "left"
    ).fillna(0, list(CONFUSION_CELLS))
    return metrics.selectExpr(column, *CONFUSION_CELLS, *rate_columns(), "roc_auc")


def estimated_auc(
    scored: DataFrame, groups: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Return ``positives``, ``negatives`` and a ``roc_auc`` within `tolerance` by binning log-odds in a single scan.

    Only pairs within a bin that has differing scores are uncertain, which bounds the error. Groups whose
    scores are so concentrated that the bound exceeds `tolerance` fall back to the exact computation.
    """
    log_odds = (
        "ln(greatest(probability, 1e-308D)) - ln(greatest(1 - probability, 1e-17D))"
    )
    binned = scored.selectExpr(
        "*", f"floor(({log_odds}) * {_BINS_PER_LOG_ODD}) AS bin_no"
    )
    aggregations = confusion_counts() | {"mixed": "min(probability) < max(probability)"}
    bins = aggregate(binned, [*groups, "bin_no"], aggregations)
    bins = bins.selectExpr(
        "*", f"{_POS_NEG_PAIR_COUNT} / 2 AS wins", "IF(mixed, wins, 0D) AS doubt"
    )
    estimates = _with_auc(
        _count_concordant_pairs(bins, groups, "bin_no", carried=["doubt"])
    )
    estimates = checkpoint(
        estimates.selectExpr(
            "*", f"doubt > {literal(tolerance)} * {_POS_NEG_PAIR_COUNT} AS crowded"
        )
    )

    columns = [*groups, "positives", "negatives", "roc_auc"]
    group_key = f"struct({', '.join(groups)}) AS _group"
    fallback_groups = estimates.filter("crowded").selectExpr(group_key)
    if fallback_groups.isEmpty():
        return estimates.select(columns)
    fallback_rows = scored.selectExpr("*", group_key).join(
        broadcast_if_small(fallback_groups), "_group", "left_semi"
    )
    return (
        estimates.filter("NOT crowded")
        .select(columns)
        .union(all_metrics(fallback_rows, groups).select(columns))
    )


def _count_concordant_pairs(
    bins: DataFrame, groups: Sequence[str], order_by: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Sum each group's ordered bins, adding the concordant pairs of each bin's positives with all earlier negatives."""
    cumulative = bins.selectExpr(
        "*", f"{sum_before('tn + fp', groups, order_by)} AS beaten"
    )
    sums = {name: f"sum({name})" for name in (*CONFUSION_CELLS, *carried)}
    return aggregate(
        cumulative, groups, sums | {"wins": "sum(wins + double(tp + fn) * beaten)"}
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*",
        *rate_columns(),
        "tp + fn AS positives",
        "tn + fp AS negatives",
        f"try_divide(wins, {_POS_NEG_PAIR_COUNT}) AS roc_auc",
    ).drop("wins")
