"""Test edge cases of the scalar SQL functions."""

import math
import sys

import numpy as np
import pytest

from riskloom.frames import create_small_dataframe
from riskloom.functions import numeric, risk, sql, values
from riskloom.operators.cleaning import labelled_records


def evaluate_sql_function(spark, function, inputs, sql_type):
    df = create_small_dataframe(spark, enumerate(inputs), f"no int, x {sql_type}")
    return [row[1] for row in sorted(df.selectExpr("no", function("x")).collect())]


def test_trim_strips_all_and_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and chr(code) not in separators
    ]
    unchanged = [
        f"{char}a{char}"
        for char in (*separators, "\N{ZERO WIDTH SPACE}", "~", "à", "女")
    ]
    padded = [f"{space}a b{space}" for space in spaces]
    assert (
        evaluate_sql_function(spark, values.trimmed, padded + unchanged, "string")
        == ["a b"] * len(spaces) + unchanged
    )


def test_parses_decimal_numbers_and_returns_null_for_invalid_input(spark):
    valid = {
        "+52": 52.0,
        "61.": 61.0,
        ".5": 0.5,
        "1e1": 10.0,
        "-1.5E-1": -0.15,
        "1e-999": 0.0,
    }
    invalid = [
        "5,7",
        "12d",
        "1f",
        "inf",
        "NaN",
        "1e999",
        "",
        ".",
        "e1",
        "1\n",
        "0x1p1",
        "１",
        None,
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert (
        evaluate_sql_function(
            spark, values.decimal_number, [*valid, *invalid], "string"
        )
        == expected
    )


def test_tiers_use_the_unrounded_probability(spark):
    probabilities = [0.0, 0.49999999, 0.5, 0.69996, 0.7, 1.0, None]
    tiers = ["low", "low", "watch", "watch", "high", "high", None]
    assert (
        evaluate_sql_function(spark, risk.risk_tier, probabilities, "double") == tiers
    )
    assert evaluate_sql_function(
        spark, risk.predicted_label, probabilities, "double"
    ) == [0, 0, 1, 1, 1, 1, None]


def test_display_probability_rounds_half_to_even(spark):
    assert evaluate_sql_function(
        spark, risk.display_probability, [0.69996, 0.03125, 0.09375], "double"
    ) == [0.7, 0.0312, 0.0938]


def test_sigmoid_never_overflows(spark):
    assert evaluate_sql_function(
        spark, numeric.sigmoid, [-1e308, 0.0, 1e308], "double"
    ) == [0.0, 0.5, 1.0]


def test_digamma_matches_the_harmonic_numbers(spark):
    counts = [1, 2, 3, 10, 1_000]
    expected = [sum(1 / k for k in range(1, n)) - np.euler_gamma for n in counts]
    assert evaluate_sql_function(
        spark, numeric.digamma, counts, "bigint"
    ) == pytest.approx(expected, abs=1e-7)


def test_sql_literals_round_trip(spark):
    strings = ["it's", 'a\\n"', "${env:HOME}", "--", "/*", "\n", "\x00", "女", ""]
    constants = [*strings, -0.1, 5e-324, math.inf, -(2**63), None]
    assert (
        list(spark.range(1).selectExpr(*map(sql.literal, constants)).first())
        == constants
    )


@pytest.mark.parametrize(
    ("sql_type", "targets", "labels"),
    [
        ("int", [1, 0, 2, None], [1, 0]),
        ("double", [1.9, 0.0, math.nan, 1e300], [1, 0]),
        (
            "string",
            ["Positive", " Negative\t", "1", "0", "positive", "1.0", None],
            [1, 0, 1, 0],
        ),
    ],
)
def test_target_is_mapped_to_label_and_excluded_from_features(
    spark, sql_type, targets, labels
):
    rows = [(i, 40, target) for i, target in enumerate(targets)]
    labelled_df = labelled_records(
        create_small_dataframe(
            spark, rows, f"record_id int, age int, diabetes {sql_type}"
        ),
        ["age"],
    )
    assert labelled_df.columns == ["record_id", "age", "label"]
    assert [row.label for row in sorted(labelled_df.collect())] == labels
