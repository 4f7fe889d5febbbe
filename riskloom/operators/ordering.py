"""Running totals and row numbers over groups of any size.

A standard window sorts an entire group in one task. These operators partition rows into ranges of
similar size, sort each range independently, and add the totals of the preceding ranges as an offset.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, coalesce_for_scan, with_columns
from riskloom.functions.sql import number_array, quoted
from riskloom.workspace import checkpoint, get_parallelism

RANGES_PER_TASK = 4
MAX_RANGES = 20_000

_MIN_ROWS_PER_RANGE = 10_000
_MERGED_SKETCHES = 100
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_bins(
    df: DataFrame, bins: Mapping[str, tuple[str, Sequence[float]]]
) -> DataFrame:
    """Add a bin index for each ``name: (column, edges)``: the number of ascending edges below the value."""
    bins_with_edges = {name: spec for name, spec in bins.items() if len(spec[1])}
    if bins_with_edges:
        df = Bucketizer(
            inputCols=[column for column, _ in bins_with_edges.values()],
            outputCols=list(bins_with_edges),
            splitsArray=[
                _edges_to_splits(edges) for _, edges in bins_with_edges.values()
            ],
            handleInvalid="keep",
        ).transform(df)
    return with_columns(
        df,
        {
            name: f"CAST({name} AS int)" if name in bins_with_edges else "0"
            for name in bins
        },
    )


def range_edges(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> list[float]:
    """Return boundaries that partition a numeric column into ranges of similar size.

    The boundaries affect work distribution, never results. The default `num_ranges` assumes narrow rows.
    Quantiles are computed per batch of partitions and merged by weight, so no task merges thousands of sketches.
    """
    spark = df.sparkSession
    max_ranges = min(num_ranges or RANGES_PER_TASK * get_parallelism(spark), MAX_RANGES)
    sketch = f"percentile_approx(value, {number_array((np.arange(max_ranges) + 1) / max_ranges)}, {4 * max_ranges})"
    values_df = coalesce_for_scan(df.selectExpr(f"double({column}) AS value"))
    values_df = values_df.selectExpr(
        "value", f"spark_partition_id() div {_MERGED_SKETCHES} AS part"
    )
    batches = (
        aggregate(values_df, ["part"], {"rows": "count(value)", "quantiles": sketch})
        .filter("rows > 0")
        .collect()
    )
    if not batches:
        return []
    quantiles = np.ravel([b.quantiles for b in batches])
    weights = np.repeat([b.rows for b in batches], max_ranges)
    num_rows = sum(b.rows for b in batches)
    target = num_ranges or max(
        RANGES_PER_TASK * spark.sparkContext.defaultParallelism,
        num_rows // _MIN_ROWS_PER_RANGE,
    )
    # Shift down half a step so rounding cannot select the same quantile twice and double a range's size.
    fractions = np.linspace(0, 1, min(max_ranges, target) + 1)[1:-1] - 0.5 / max_ranges
    return np.unique(
        np.quantile(quantiles, fractions, weights=weights, method="inverted_cdf")
    ).tolist()


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
    edges: Sequence[float],
) -> DataFrame:
    """Add ``<col>_before``, the sum over a group's preceding rows, and ``<col>_total`` for each of `sum_cols`.

    The input must have one row per group and value of the numeric column `order_by`, so aggregate
    first. Get `edges` from `range_edges`; leave them empty only if the DataFrame is known to be small.
    """
    if not edges:
        return df.selectExpr("*", *_window_totals(group_cols, order_by, sum_cols))
    return _totals_by_range(
        with_bins(df, {"_range": (order_by, edges)}), group_cols, order_by, sum_cols
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by sort keys of any type, such as ``["score DESC", "name"]``."""
    partitioned_df = df.repartitionByRange(*group_cols, *map(_sort_key, order_by))
    # Spark resamples range boundaries on every evaluation, so checkpoint the partition IDs before reusing them.
    partitioned_df = checkpoint(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range")
    )
    if not group_cols:
        return _number_across_ranges(partitioned_df, ", ".join(order_by), output_col)
    totals_df = _totals_by_range(
        partitioned_df.selectExpr("*", "1 AS _row"),
        group_cols,
        ", ".join(order_by),
        ["_row"],
    )
    return with_columns(totals_df, {output_col: "_row_before + 1"}).drop(
        "_row", "_row_before", "_row_total"
    )


def number_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add global 1-based row numbers, ordered by a non-null numeric key.

    Cheaper than `number_rows`: only the key column is scanned in advance, and the rows are shuffled once.
    """
    return _number_across_ranges(
        with_bins(df, {"_range": (key, range_edges(df, key))}), key, output_col
    )


def sum_before(column: str, group_cols: Sequence[str], order_by: str) -> str:
    """Return SQL for a standard window sum over preceding rows. Use only for groups of bounded size."""
    return f"coalesce(sum({column}) OVER ({_partition_by(group_cols)} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}), 0)"


def _number_across_ranges(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    range_sizes = dict(df.groupBy("_range").count().collect())
    offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))), initial=0
    )
    row_num = f"row_number() OVER (PARTITION BY _range ORDER BY {order_by})"
    return with_columns(
        df, {output_col: f"get({number_array(offsets, 'bigint')}, _range) + {row_num}"}
    ).drop("_range")


def _totals_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    # Prepend an offset row to each range, holding the sums of the preceding ranges and of the whole group.
    partition_cols = ["_range", *group_cols]
    sums_df = aggregate(
        df, partition_cols, {column: f"sum({column})" for column in sum_cols}
    )
    offsets_df = sums_df.selectExpr(
        *partition_cols,
        *_window_totals(group_cols, "_range", sum_cols),
        "false AS _is_row",
    )
    offsets_df = offsets_df.withColumnsRenamed(
        {f"{column}_before": column for column in sum_cols}
    )
    combined_df = df.selectExpr("*", "true AS _is_row").unionByName(
        offsets_df, allowMissingColumns=True
    )
    window = f"OVER ({_partition_by(partition_cols)} ORDER BY _is_row, {order_by} {_PRECEDING_ROWS_FRAME})"
    totals_df = combined_df.selectExpr(
        *map(quoted, df.columns),
        "_is_row",
        *(f"sum({column}) {window} AS {column}_before" for column in sum_cols),
        *(f"max({column}_total) {window} AS {column}_total" for column in sum_cols),
    )
    return totals_df.filter("_is_row").drop("_is_row", "_range")


def _window_totals(
    group_cols: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> list[str]:
    unbounded_window = (
        f"{_partition_by(group_cols)} ORDER BY {order_by} {_UNBOUNDED_FRAME}"
    )
    return [
        *(
            f"{sum_before(column, group_cols, order_by)} AS {column}_before"
            for column in sum_cols
        ),
        *(
            f"sum({column}) OVER ({unbounded_window}) AS {column}_total"
            for column in sum_cols
        ),
    ]


def _partition_by(group_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""


def _sort_key(key: str) -> Column:
    name, _, direction = key.partition(" ")
    return F.desc(name) if direction == "DESC" else F.asc(name)


def _edges_to_splits(edges: Sequence[float]) -> list[float]:
    # Bucketizer bins are left-inclusive; shift the splits so a value equal to an edge falls in the lower bin.
    return sorted(
        {-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf}
    )
