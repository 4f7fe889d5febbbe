"""End-to-end tests for the scoring jobs, and tests for Shapley explanations."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.errors import InputError, ModelError
from riskloom.jobs.scoring import score_table
from riskloom.model import BOOSTING
from riskloom.operators.cleaning import clean_columns
from riskloom.operators.explanation import shapley_contributions
from riskloom.operators.scoring import add_probabilities, add_probability
from riskloom.plans import forms, scoring
from riskloom.schema import FORM_DEFAULTS, NUMERIC_FIELDS
from riskloom.sources.model_store import load_model, load_models, save_model
from riskloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import (
    BYTE_ORDER_MARK,
    HEADER,
    LOW_RISK_LINE,
    HIGH_RISK_LINE,
    make_post,
    make_record,
    workbook,
)

BASELINE = {
    field: float(text) if field in NUMERIC_FIELDS else text
    for field, text in FORM_DEFAULTS.items()
}


@pytest.fixture(scope="module")
def models(spark, small_dir):
    saved_models = load_models(spark, small_dir)
    forest = saved_models["forest_model"]
    return saved_models | {
        "deep_boosting": replace(forest, family=BOOSTING, trees=forest.trees[:20])
    }


def read_output_rows(output_dir: str) -> list[dict]:
    rows = []
    for part_file in Path(output_dir).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_scoring_preserves_row_order_and_rerun_overwrites_output(
    spark, small_dir, tmp_path
):
    input_path = tmp_path / "in.CSV"
    input_path.write_text(
        f'{BYTE_ORDER_MARK}{HEADER},class\n{HIGH_RISK_LINE},"a\nb"\n{LOW_RISK_LINE},c\nNA,N/A,,,,,,null,\n'
    )
    score_table(
        spark, table_path(small_dir, "intake_records"), small_dir, str(tmp_path)
    )
    run = score_table(spark, str(input_path), small_dir, str(tmp_path))
    assert (run.output_path, run.row_count) == (f"{tmp_path}/scores", 3)
    tiers = sorted(
        (row["sample_id"], row["risk_label"])
        for row in read_output_rows(run.output_path)
    )
    assert tiers == [("1", "high"), ("2", "low"), ("3", "low")]

    run = score_table(
        spark,
        str(input_path),
        small_dir,
        str(tmp_path),
        keep_columns=True,
        chinese=True,
    )
    localized_labels = sorted(
        (row["原始标签"], row["风险标签"]) for row in read_output_rows(run.output_path)
    )
    assert localized_labels == [
        ("", "风险较低"),
        ("a\nb", "风险偏高"),
        ("c", "风险较低"),
    ]
    assert all(
        part_file.read_bytes().startswith(b"\xef\xbb\xbfrecord_id,")
        for part_file in Path(run.output_path).glob("*.csv")
    )


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("absent.csv", None, "absent"),
        ("a.txt", b"", "Cannot tell the format"),
        ("a.csv", b"", "no header"),
        (
            "a.csv",
            b"gender,age,hypertension,smoking_history,HbA1c_level\n",
            "heart_disease, bmi, blood_glucose_level",
        ),
        ("a.csv", f"{HEADER}\n男".encode("gb18030"), "not valid UTF-8"),
        (
            "a.csv",
            f"{HEADER}\nMale,old,0,0,never,heavy".encode(),
            "no number: age, bmi",
        ),
        (
            "a.csv",
            f'{HEADER},note\n{HIGH_RISK_LINE},"open\n{HIGH_RISK_LINE},x\n'.encode(),
            "unclosed quote",
        ),
        (
            "a.csv",
            f'{HEADER}\n{HIGH_RISK_LINE}\nMa"le",1\n'.encode(),
            "misplaced quote in line 3",
        ),
        (
            "a.csv",
            f'{HEADER},note\n{HIGH_RISK_LINE},5" tall\n{HIGH_RISK_LINE},6" tall\n'.encode(),
            "misplaced quote in line 2",
        ),
        (
            "a.csv",
            f"{HEADER}\nMale,50,0,0,never,25,5,9.0,280\n".encode(),
            "more cells than the header in line 2",
        ),
        ("a.xlsx", b"PK", "workbook"),
    ],
)
def test_invalid_input_fails_job_before_writing(
    spark, small_dir, tmp_path, name, content, message
):
    if content is not None:
        (tmp_path / name).write_bytes(content)
    with pytest.raises(InputError, match=message):
        score_table(spark, str(tmp_path / name), small_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_missing_model_fails_job(spark, small_dir, tmp_path):
    input_path = table_path(small_dir, "intake_records")
    with pytest.raises(ModelError, match="no model retired"):
        score_table(spark, input_path, small_dir, str(tmp_path), model_name="retired")
    with pytest.raises(ModelError, match="no table"):
        score_table(spark, input_path, str(tmp_path), str(tmp_path))


def test_model_round_trip_preserves_probabilities(spark, awkward_dir, models, tmp_path):
    records_df = read_table(spark, awkward_dir, "intake_records")
    for name in ("forest_model", "logistic_small", "best_model"):
        reloaded = load_model(
            spark, save_model(spark, models[name], str(tmp_path), "kept"), "kept"
        )
        scored_df = add_probabilities(
            records_df, {"before": models[name], "after": reloaded}
        ).select("before", "after")
        assert all(before == after for before, after in scored_df.collect())


def test_overwriting_tree_model_with_linear_model_removes_trees(
    spark, models, tmp_path
):
    for name in ("best_model", "logistic_model"):
        store_dir = save_model(spark, models[name], str(tmp_path), "kept")
    assert read_table(spark, store_dir, "model_trees").isEmpty()


def test_load_model_rejects_cyclic_tree_nodes(spark, data_with):
    node = {
        "model_name": "best_model",
        "tree_no": 0,
        "slot": 0,
        "threshold": 0.0,
        "leaf_value": 0.0,
    }
    data_dir = data_with(
        model_trees=[
            node | {"node_no": i, "left_node": 1, "right_node": 0} for i in range(2)
        ]
    )
    with pytest.raises(ModelError, match="is no tree"):
        load_model(spark, data_dir)


def test_extreme_values_produce_valid_probabilities(spark, data_with, models):
    extremes = [
        make_record(1, hba1c_level=1.7e308),
        make_record(2, hba1c_level=-1.7e308, bmi=1.7e308),
    ]
    scored_df = add_probabilities(
        read_table(spark, data_with(intake_records=extremes), "intake_records"), models
    )
    high, low = scored_df.orderBy("record_id").select(*models).collect()
    assert all(0 <= probability <= 1 for probability in (*high, *low))
    assert (high.logistic_model, low.logistic_model, high.logistic_blank) == (
        1.0,
        0.0,
        0.5,
    )


def test_sql_tree_scoring_matches_tree_traversal(
    spark, awkward_dir, models, monkeypatch
):
    records_df = read_table(spark, awkward_dir, "intake_records")
    sql_scored_df = add_probability(records_df, models["best_model"])
    monkeypatch.setattr("riskloom.operators.scoring.MAX_SQL_NODES", 0)
    assert_same_rows(
        add_probability(records_df, models["best_model"]),
        sql_scored_df,
        tolerance=1e-14,
    )


@pytest.mark.parametrize("name", ["best_model", "deep_boosting", "logistic_coarse"])
def test_contributions_match_brute_force_shapley_values(
    spark, awkward_dir, models, name
):
    records_df = read_table(spark, awkward_dir, "intake_records")
    records_df = records_df.filter(
        "record_id < 6 OR hba1c_level > 8 AND hypertension = 1"
    )
    expected = [
        (row.record_id, field, value)
        for row in clean_columns(records_df).collect()
        for field, value in brute_force.shapley_values(
            models[name], row.asDict(), BASELINE
        ).items()
    ]
    assert_same_rows(shapley_contributions(records_df, models[name]), expected)


def test_contributions_sum_to_log_odds_difference_from_baseline(
    spark, awkward_dir, models
):
    model = models["best_model"]
    contributions_df = scoring.shapley_explanations(spark, awkward_dir)
    baseline_log_odds = brute_force.log_odds(model, BASELINE)
    records_df = clean_columns(read_table(spark, awkward_dir, "intake_records"))
    expected = [
        (row.record_id, brute_force.log_odds(model, row.asDict()) - baseline_log_odds)
        for row in records_df.collect()
    ]
    assert_same_rows(
        contributions_df.groupBy("record_id").sum("contribution"), expected
    )
    baseline_gender_df = contributions_df.join(records_df, "record_id").filter(
        "field_name = 'gender' AND gender = 'Female'"
    )
    assert {row.contribution for row in baseline_gender_df.collect()} == {0.0}
    with pytest.raises(ModelError, match="no log-odds"):
        shapley_contributions(records_df, models["forest_model"])


def test_rejected_posts_are_quarantined_once_with_raw_values(
    spark, data_with, tmp_path
):
    data_dir = data_with(
        form_posts=[make_post(1), *[make_post(2, age=" old ", bmi=None)] * 2]
    )
    forms.score_form_posts(spark, data_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "post_id", "age", "bmi", "failed_field", "reason"
    )
    assert_same_rows(rejected_df, [(2, " old ", None, "age", "not_a_number")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores").select("post_id", "risk_label"),
        [(1, "low")],
    )
