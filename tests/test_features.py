"""Test preprocessing and feature selection beyond SQL parity: unusual columns, folds, approximations and k-NN."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array

from riskloom.errors import ModelError
from riskloom.frames import create_small_dataframe
from riskloom.ml import FeaturePreparer
from riskloom.operators import neighbors, profiles
from riskloom.operators.cleaning import clean_columns
from riskloom.operators.features import with_feature_vector
from riskloom.operators.profiles import ValueProfile
from riskloom.plans import features as queries
from riskloom.plans import features_sql
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.schema import FIELDS, NUMERIC_FIELDS
from riskloom.sources.preprocessing import load_features
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_record


def test_features_are_inferred_from_column_types(spark):
    rows = [
        (40, "Male", 24.0, True, date(2025, 1, 1)),
        (55, "Female", 31.2, False, date(2025, 1, 1)),
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "age int, gender string, `body mass` double, fasting boolean, day date",
    )
    fitted_features = ValueProfile(
        clean_columns(df, df.columns), df.columns
    ).all_features
    expected_names = [
        "num__age",
        "num__body mass",
        "cat__gender_Male",
        "cat__fasting_true",
        "cat__day_2025-01-01",
    ]
    assert [feature.name for feature in fitted_features] == expected_names
    expected = [(40, [-1.0, -1.0, 1.0, 1.0, 1.0]), (55, [1.0, 1.0, 0.0, 0.0, 1.0])]
    assert_same_rows(
        with_feature_vector(df, fitted_features).select("age", "features"), expected
    )


@pytest.mark.parametrize(
    "name", ["feature_matrix", "category_dictionary", "mutual_information_ranking"]
)
def test_handles_constant_all_null_and_binary_columns(spark, data_with, name):
    training_rows = [
        make_record(
            i,
            gender=gender,
            smoking_history=None,
            bmi=None,
            hba1c_level=5.25,
            age=age,
            diabetes=str(i % 2),
        )
        for i, (gender, age) in enumerate(
            [("b", 1.0), ("a", 2.0), ("b", 4.0), ("a", 10.0), (None, None)]
        )
    ]
    data_dir = data_with(
        screenings=training_rows,
        intake_records=[
            make_record(1, gender="b"),
            make_record(2, gender=None),
            make_record(3),
        ],
    )
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        run_sql(data_dir, getattr(features_sql, name.upper())),
    )


def test_constant_column_has_zero_stddev_despite_rounding_error(spark, data_with):
    data_dir = data_with(screenings=[make_record(i, bmi=0.1) for i in range(3)])
    bmi = (
        queries.numeric_feature_stats(spark, data_dir)
        .where("field_name = 'bmi'")
        .first()
    )
    assert (bmi.median, bmi.mean, bmi.std, bmi.spread) == (0.1, 0.1, 0.0, 1.0)


@pytest.mark.parametrize(
    "name", ["numeric_feature_stats", "mutual_information_ranking"]
)
def test_high_cardinality_range_partitioning_matches_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(profiles, "_ONE_TASK_VALUES", 0)
    expected = run_sql(awkward_dir, getattr(features_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, awkward_dir), expected)


def test_reloaded_preprocessing_produces_identical_vectors(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ModelError, match="No preprocessing"):
        load_features(spark, str(tmp_path))
    expected_df = queries.feature_matrix(spark, awkward_dir, str(tmp_path))
    records_df = read_table(spark, awkward_dir, "intake_records")
    actual_df = with_feature_vector(
        records_df, load_features(spark, str(tmp_path))
    ).select("record_id", "features")
    assert_same_rows(actual_df, expected_df, tolerance=0)


def test_scaling_uses_only_out_of_fold_statistics(spark, awkward_dir):
    result_df = queries.out_of_fold_scaling(spark, awkward_dir)
    rows = (
        read_labelled_screenings(spark, awkward_dir)
        .join(result_df, ["record_id", "label"], "left")
        .toPandas()
    )
    assert all(
        np.ptp(group.value_counts()) <= 1 for _, group in rows.groupby("label").fold
    )
    assert set(rows.fold) == set(range(5))
    numeric_values = rows[list(NUMERIC_FIELDS)].astype(float)
    for fold in range(5):
        in_fold = rows.fold == fold
        imputed = numeric_values.fillna(numeric_values[~in_fold].median())
        expected = (imputed[in_fold] - imputed[~in_fold].mean()) / imputed[
            ~in_fold
        ].std(ddof=0)
        np.testing.assert_allclose(
            np.stack(rows.scaled[in_fold]), expected, rtol=1e-9, atol=1e-9
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_dir, empty_dir):
    rows = read_labelled_screenings(spark, medium_dir).toPandas()
    estimates = queries.approx_feature_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 30
    for field, percentile, non_null_count, estimate in estimates:
        values = rows[field].dropna()
        quantile = percentile / 100
        assert non_null_count == len(values) and (values == estimate).any()
        assert (values <= estimate).sum() >= (quantile - 0.001) * non_null_count - 1
        assert (values < estimate).sum() <= (quantile + 0.001) * non_null_count + 1
    assert [
        tuple(row[2:])
        for row in queries.approx_feature_quantiles(spark, empty_dir).collect()
    ] == [(0, None)] * 30


def test_knn_mutual_information_matches_mean_of_jittered_estimates(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_RUN_LENGTH", 40)
    rng = np.random.default_rng(3)
    labels = (rng.random(700) < 0.3).astype(int)
    continuous = rng.normal(size=700) + 1.5 * labels
    columns = {
        "smooth": continuous,
        "some_ties": continuous.round(2),
        "many_ties": continuous.round(1),
        "one_hot_value": np.where(
            rng.random(700) < 0.5 * (1 - labels), 0.25, continuous
        ),
        "flag": (continuous > 1).astype(float),
    }
    profile = ValueProfile(
        spark.createDataFrame(pd.DataFrame(columns | {"label": labels})), list(columns)
    )
    scores = {
        profile.fields[row.field_no]: row.score
        for row in neighbors.neighbor_information(profile).collect()
    }
    assert scores["smooth"] == pytest.approx(
        brute_force.estimate_knn_mutual_information(continuous, labels, rng), abs=1e-6
    )
    for name, values in columns.items():
        estimates = [
            brute_force.estimate_knn_mutual_information(values, labels, rng)
            for _ in range(40)
        ]
        assert scores[name] == pytest.approx(np.mean(estimates), abs=0.005), name


def test_knn_mutual_information_matches_reference_on_screenings(spark, awkward_dir):
    rows = read_labelled_screenings(spark, awkward_dir).toPandas()
    rng = np.random.default_rng(4)
    scores = queries.neighbor_mutual_information(spark, awkward_dir).collect()
    assert {(row.field_name, row.row_count) for row in scores} == {
        (field, len(rows)) for field in NUMERIC_FIELDS
    }
    for field, _, score in scores:
        imputed = rows[field].fillna(rows[field].median())
        estimates = [
            brute_force.estimate_knn_mutual_information(imputed, rows.label, rng)
            for _ in range(4)
        ]
        assert score == pytest.approx(max(np.mean(estimates), 0), abs=0.012), field


def test_knn_feature_ranking_includes_one_hot_features(spark, small_dir):
    rows = read_labelled_screenings(spark, small_dir).toPandas()
    rng = np.random.default_rng(5)
    ranking = (
        queries.neighbor_feature_ranking(spark, small_dir)
        .toPandas()
        .sort_values("score_rank")
    )
    binned_ranking = run_sql(small_dir, features_sql.MUTUAL_INFORMATION_RANKING)
    assert sorted(ranking.feature_name) == sorted(
        binned_ranking["feature_name"].to_pylist()
    )
    assert (
        ranking.selection_score.is_monotonic_decreasing
        and ranking.selected.tolist()[7:9] == [True, False]
    )
    is_no_info = (rows.smoking_history == "No Info").astype(float)
    estimates = [
        brute_force.estimate_knn_mutual_information(is_no_info, rows.label, rng)
        for _ in range(12)
    ]
    score = ranking.set_index("feature_name").selection_score[
        "cat__smoking_history_No Info"
    ]
    assert score == pytest.approx(max(np.mean(estimates), 0), abs=0.006)


def test_reloaded_pipeline_produces_selected_feature_vectors(
    spark, awkward_dir, tmp_path
):
    pipeline = Pipeline(
        stages=[
            FeaturePreparer(inputCols=list(FIELDS), featureK=10),
            LinearSVC(maxIter=2),
        ]
    )
    pipeline.fit(read_labelled_screenings(spark, awkward_dir)).save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(
        read_table(spark, awkward_dir, "intake_records")
    )
    expected = run_sql(awkward_dir, features_sql.SELECTED_FEATURE_MATRIX).drop_columns(
        "feature_names"
    )
    assert_same_rows(
        scored_df.select("record_id", vector_to_array("features").alias("features")),
        expected,
    )


@pytest.mark.parametrize(
    ("positives", "undefined"), [(3, set(NUMERIC_FIELDS)), (4, {"bmi"})]
)
def test_knn_score_requires_four_rows_per_label_and_a_non_null_value(
    spark, data_with, positives, undefined
):
    data_dir = data_with(
        screenings=[
            make_record(i, bmi=None, age=i, diabetes=str(int(i < positives)))
            for i in range(9)
        ]
    )
    scores = queries.neighbor_mutual_information(spark, data_dir).collect()
    assert {row.field_name for row in scores if row.score is None} == undefined
