"""Range-partitioned running totals and row numbers match plain window functions, even on skewed data."""

import pytest

from riskloom.operators.ordering import (
    number_by_key,
    number_rows,
    range_edges,
    running_totals,
    with_bins,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2500 THEN NULL ELSE string(id div 50) END AS team",
        "IF(id < 2900, 0.5D + id * 1e-13D, double(-id)) AS value",
        "string(pmod(hash(id), 7)) AS word",
        "pmod(id, 5) AS amount",
    )


def test_bin_upper_bounds_are_inclusive(spark):
    df = spark.range(1).selectExpr(
        "explode(array(double('-inf'), -0D, 0D, 1e-300D, 2D, 3D, NULL)) AS x"
    )
    binned = with_bins(df, {"bin": ("x", [0.0, 2.0]), "only": ("x", [])}).collect()
    assert [row.bin for row in binned] == [0, 0, 0, 1, 1, 2, None]
    assert {row.only for row in binned} == {0}


def test_clustered_values_produce_balanced_ranges(skewed):
    bin_counts = (
        with_bins(skewed, {"bin": ("value", range_edges(skewed, "value"))})
        .groupBy("bin")
        .count()
        .collect()
    )
    assert max(row["count"] for row in bin_counts) < 200


def test_running_totals(skewed):
    expected = skewed.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY team ORDER BY value) - amount AS amount_before",
        "sum(amount) OVER (PARTITION BY team) AS amount_total",
    )
    for edges in (range_edges(skewed, "value"), []):
        assert_same_rows(
            running_totals(skewed, ["team"], "value", ["amount"], edges), expected
        )


def test_number_rows_with_mixed_sort_keys(skewed):
    expected = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY word DESC, id) AS place"
    )
    assert_same_rows(
        number_rows(skewed, ["team"], ["word DESC", "id"], "place"), expected
    )


def test_number_by_key_handles_ids_beyond_double_precision(spark):
    keys = [-(2**63), *range(100), *range(2**62, 2**62 + 300), 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key bigint")
    assert_same_rows(
        number_by_key(df, "key", "place"),
        [(key, i) for i, key in enumerate(keys, start=1)],
    )
