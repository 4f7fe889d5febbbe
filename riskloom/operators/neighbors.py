"""Estimate feature-label mutual information from k-nearest neighbours (Ross 2014), without binning.

For each row, m is the number of rows closer than its third-nearest neighbour with the same label.
The estimate is derived from the mean of digamma(m).

The standard estimator breaks ties with random jitter. Its expectation over that jitter depends only on
the value counts per label, so this implementation works on distinct values and needs no jitter.
"""

from pyspark.sql import DataFrame

from riskloom.frames import aggregate
from riskloom.functions.numeric import digamma
from riskloom.functions.sql import literal, explode_rows
from riskloom.operators.ordering import running_totals
from riskloom.operators.profiles import FIELD_KEY, ValueProfile
from riskloom.workspace import checkpoint

NEIGHBORS = 3

_FEATURE = (*FIELD_KEY, "category")
_RUN_LENGTH = 50_000

# Floating-point tolerance for treating distances as equal, relative to the magnitude of the values.
_ROUNDING = 1e-15


def neighbor_information(profile: ValueProfile) -> DataFrame:
    """Estimate each feature's mutual information ``score`` in nats, or null if a label has too few rows.

    Implements `selection.FeatureScorer`.
    """
    total_exprs = [
        f"{profile.stat(name, 'bigint')} AS {name}"
        for name in ("all_rows", "all_positives")
    ]
    indicator_expr = explode_rows(
        [
            {
                "number": "0D",
                "rows": "all_rows - rows",
                "positives": "all_positives - positives",
            },
            {"number": "1D", "rows": "rows", "positives": "positives"},
        ]
    )
    one_hot_df = (
        profile.encoded_categories()
        .selectExpr("*", *total_exprs)
        .selectExpr(*_FEATURE, indicator_expr)
    )
    values = checkpoint(
        one_hot_df.unionByName(profile.filled_numbers(), allowMissingColumns=True)
    )
    by_label_expr = explode_rows(
        [{"label": "0", "own": "rows - positives"}, {"label": "1", "own": "positives"}]
    )
    counts_df = values.selectExpr(*_FEATURE, "number", "rows", by_label_expr).filter(
        "own > 0"
    )

    # When all k neighbours tie with the row's value, the mean of digamma(m) has a closed form.
    tied_expr = f"{digamma(literal(NEIGHBORS))} - {digamma('own')} + {digamma('rows')}"
    frequent_df = counts_df.filter(f"own > {NEIGHBORS}").selectExpr(
        *_FEATURE, f"own * ({tied_expr}) AS term"
    )
    rare_df = _expected_digamma_terms(
        _count_rows_within_radius(
            _with_knn_radius(counts_df, profile.edges), values, profile.edges
        )
    )
    terms_df = aggregate(
        frequent_df.unionByName(rare_df), _FEATURE, {"terms": "sum(term)"}
    )

    label_terms = " + ".join(
        f"{size} * {digamma(size)}" for size in ("all_negatives", "all_positives")
    )
    estimate = f"{digamma('all_rows')} + {digamma(literal(NEIGHBORS))} - ({label_terms} + terms) / all_rows"
    return terms_df.selectExpr(
        "*", *total_exprs, "all_rows - all_positives AS all_negatives"
    ).selectExpr(
        *_FEATURE,
        f"IF(least(all_negatives, all_positives) > {NEIGHBORS}, greatest({estimate}, 0D), NULL) AS score",
    )


def _with_knn_radius(counts_df: DataFrame, edges: list[float]) -> DataFrame:
    """Return the k-th nearest neighbour distance for each (value, label) pair with at most `NEIGHBORS` rows.

    Each label's values are split into overlapping partitions, so each can be searched independently.
    """
    ranked_df = running_totals(
        counts_df.selectExpr("*", "1 AS cell"),
        [*_FEATURE, "label"],
        "number",
        ["cell"],
        edges,
    )
    run_ids = f"sequence((cell_before - {NEIGHBORS}) div {_RUN_LENGTH}, (cell_before + {NEIGHBORS}) div {_RUN_LENGTH})"
    window = f"OVER (PARTITION BY {', '.join(_FEATURE)}, label, run ORDER BY number)"
    distance_exprs = [
        f"array_repeat(abs({window_func}(number, {offset}) {window} - number), "
        f"int(least({window_func}(own, {offset}, 0) {window}, {NEIGHBORS})))"
        for window_func in ("lag", "lead")
        for offset in range(1, NEIGHBORS + 1)
    ]
    return (
        ranked_df.selectExpr("*", f"explode({run_ids}) AS run")
        .selectExpr("*", f"concat({', '.join(distance_exprs)}) AS distances")
        .filter(f"run = cell_before div {_RUN_LENGTH} AND own <= {NEIGHBORS}")
        .selectExpr(
            *_FEATURE,
            "label",
            "own",
            "number AS origin",
            f"get(sort_array(distances), int({NEIGHBORS} - own)) AS reach",
        )
    )


def _count_rows_within_radius(
    radius_df: DataFrame, values: DataFrame, edges: list[float]
) -> DataFrame:
    """Count total and same-label rows strictly inside each k-NN radius and on its boundary.

    Four zero-weight probe rows per (value, label) pair are sorted with the values to look up the running totals.
    """
    tolerance = f"least((abs(origin) + reach) * {literal(_ROUNDING)}, reach / 2)"
    probes_expr = explode_rows(
        {
            "number": f"origin + {side} * (reach + {sign} * {tolerance})",
            "side": str(side),
            "rim": str(sign),
        }
        for side in (-1, 1)
        for sign in (-1, 1)
    )
    probes_df = radius_df.selectExpr("*", probes_expr, "0L AS rows", "0L AS positives")
    combined_df = checkpoint(probes_df.unionByName(values, allowMissingColumns=True))
    totals_df = running_totals(
        combined_df, _FEATURE, "number", ["rows", "positives"], edges
    )
    same_label_before = (
        "IF(label = 1, positives_before, rows_before - positives_before)"
    )
    signed_counts = {
        "inside": "IF(rim < 0, side * rows_before, 0)",
        "inside_alike": f"IF(rim < 0, side * {same_label_before}, 0)",
        "on_rim": "rim * side * rows_before",
        "on_rim_alike": f"rim * side * {same_label_before}",
    }
    # Clamp at zero: no probe fits between adjacent floating-point values, which can make a count negative.
    agg_exprs = {
        name: f"greatest(sum({expr}), 0)" for name, expr in signed_counts.items()
    }
    return aggregate(
        totals_df.filter("reach IS NOT NULL"),
        [*_FEATURE, "label", "own", "origin"],
        agg_exprs,
    )


def _expected_digamma_terms(neighbor_counts_df: DataFrame) -> DataFrame:
    """Compute the expected digamma(m) over random tie-breaking at the boundary, weighted by row count.

    The number of other-label rows preceding the k-th neighbour follows a negative hypergeometric
    distribution; its mean and variance give a second-order approximation of the expectation.
    """
    variance_expr = (
        "others * (on_rim + 1D) * reached * (1 - reached) / (on_rim_alike + 2)"
    )
    return neighbor_counts_df.selectExpr(
        *_FEATURE,
        "own",
        "on_rim - on_rim_alike AS others",
        f"({NEIGHBORS + 1} - inside_alike) / (on_rim_alike + 1) AS reached",
        f"{NEIGHBORS} + inside - inside_alike + others * reached AS closer",
        f"{variance_expr} AS variance",
    ).selectExpr(
        *_FEATURE,
        f"own * ({digamma('closer')} - variance / 2 / pow(closer - 0.5D, 2)) AS term",
    )
