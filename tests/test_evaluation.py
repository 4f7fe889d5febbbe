"""Test metrics and calibration against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import calibration
from riskloom.operators.evaluation import all_metrics, estimated_auc
from riskloom.plans import evaluation as queries
from riskloom.plans.evaluation_sql import ROC_AUC_EXACT
from riskloom.plans.inputs import read_valid_scores
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def hard_scores():
    """Return scores with tightly clustered, tied, inverted or perfectly separating probabilities."""
    rng = np.random.default_rng(5)
    base_probs = rng.random(1_500)
    labels = (rng.random(1_500) < base_probs).astype(int)
    scorers = {
        "near_zero": base_probs**8 * 1e-12,
        "crowded": 0.3 + base_probs * 1e-9,
        "few_values": base_probs.round(1),
        "constant": np.full(1_500, 0.2),
        "backwards": 1 - base_probs,
        "separating": 0.5 + (labels - 0.5) * base_probs / 100,
    }
    return pd.concat(
        pd.DataFrame({"scorer": name, "label": labels, "probability": p})
        for name, p in scorers.items()
    )


@pytest.mark.parametrize(
    ("operator", "tolerance"), [(all_metrics, 1e-12), (estimated_auc, 1e-3)]
)
def test_auc_matches_pairwise_reference(spark, hard_scores, operator, tolerance):
    expected = [
        (name, brute_force.roc_auc(g.label, g.probability))
        for name, g in hard_scores.groupby("scorer")
    ]
    result_df = operator(spark.createDataFrame(hard_scores), ["scorer"]).select(
        "scorer", "roc_auc"
    )
    assert_same_rows(result_df, expected, tolerance)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_approx_auc_is_within_tolerance_of_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.approx_roc_auc(spark, data_dir),
        run_sql(data_dir, ROC_AUC_EXACT),
        tolerance=1e-3,
    )


def test_metrics_output_includes_confusion_matrix(spark, small_dir, tmp_path):
    queries.classification_metrics(spark, small_dir, str(tmp_path))
    output_rows = spark.read.json(f"{tmp_path}/metrics").collect()
    assert output_rows and all(
        row.confusion == [[row.tn, row.fp], [row.fn, row.tp]] for row in output_rows
    )


def _log_odds_design_matrix(probabilities):
    clipped = np.clip(probabilities, 0.000001, 0.999999)
    return np.column_stack([np.log(clipped / (1 - clipped)), np.ones(len(clipped))])


def _fit_reference_sigmoid(scores: pd.DataFrame) -> np.ndarray:
    design = _log_odds_design_matrix(scores.probability)
    theta = np.zeros(2)
    for _ in range(200):
        p = brute_force.sigmoid(design @ theta)
        hessian = design.T * (p * (1 - p)) @ design + np.eye(2)
        theta -= np.linalg.solve(hessian, design.T @ (p - scores.label) + theta) / 2
    return theta


def test_moment_based_sigmoid_fit_matches_row_level_fit(spark, hard_scores):
    expected = [
        (name, *_fit_reference_sigmoid(rows).tolist())
        for name, rows in hard_scores.groupby("scorer")
    ]
    assert_same_rows(
        calibration.fit_sigmoids(spark.createDataFrame(hard_scores)), expected
    )


def test_sigmoid_calibration_fits_on_validation_and_applies_to_test(
    spark, awkward_dir, empty_dir
):
    expected = []
    for scorer, rows in (
        read_valid_scores(spark, awkward_dir).toPandas().groupby("scorer")
    ):
        theta, test = (
            _fit_reference_sigmoid(rows[rows.split_name == "validation"]),
            rows[rows.split_name == "test"],
        )
        calibrated = brute_force.sigmoid(
            _log_odds_design_matrix(test.probability) @ theta
        ).tolist()
        expected += [
            (score_id, scorer, p)
            for score_id, p in zip(test.score_id, calibrated, strict=True)
        ]
    assert_same_rows(queries.sigmoid_calibration(spark, awkward_dir), expected)
    assert queries.sigmoid_calibration(spark, empty_dir).isEmpty()


def _expected_isotonic_rows(scores: pd.DataFrame) -> list[tuple]:
    expected = []
    for scorer, rows in scores.groupby("scorer"):
        points = rows.groupby("probability").label.agg(["sum", "size"])
        calibrated = brute_force.fit_isotonic(points["sum"], points["size"])
        expected += [
            (scorer, *point)
            for point in zip(points.index, points["size"], calibrated, strict=True)
        ]
    return expected


def test_isotonic_multilevel_merge_matches_reference(spark, hard_scores, monkeypatch):
    monkeypatch.setattr(calibration, "_MERGED_RANGES", 4)
    scores = hard_scores[hard_scores.index < 400]
    assert_same_rows(
        calibration.fit_isotonic_regression(spark.createDataFrame(scores)),
        _expected_isotonic_rows(scores),
    )


def test_isotonic_group_size_is_bounded_on_large_input(spark, monkeypatch):
    pool_violators = calibration._pool_violators

    def pool_with_size_limit(pools: pd.DataFrame) -> pd.DataFrame:
        if len(pools) > 1_000:
            raise MemoryError(len(pools))
        return pool_violators(pools)

    monkeypatch.setattr(calibration, "_RANGE_POINTS", 500)
    monkeypatch.setattr(calibration, "_pool_violators", pool_with_size_limit)
    scores = spark.range(50_000).selectExpr(
        "'a' AS scorer", "id / 5e4 AS probability", "int(id % 2 = 0) AS label"
    )
    assert_same_rows(
        calibration.fit_isotonic_regression(scores)
        .groupBy("calibrated_probability")
        .count(),
        [(0.5, 50_000)],
    )


def test_isotonic_calibration_matches_reference_on_validation_split(
    spark, awkward_dir, empty_dir
):
    validation = (
        read_valid_scores(spark, awkward_dir)
        .where("split_name = 'validation'")
        .toPandas()
    )
    assert_same_rows(
        queries.isotonic_calibration(spark, awkward_dir),
        _expected_isotonic_rows(validation),
    )
    assert queries.isotonic_calibration(spark, empty_dir).isEmpty()
