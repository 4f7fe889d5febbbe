"""Tests for exporting and loading int8 model artifacts."""

import pytest

from riskloom.errors import ModelError
from riskloom.operators.quantization import quantize_model
from riskloom.plans.quantization import quantize_weights
from riskloom.sources.artifacts import load_int8_model
from riskloom.sources.model_store import load_model
from riskloom.sources.tables import table_path


def test_artifacts_round_trip_and_reject_mismatched_features(
    spark, small_dir, tmp_path
):
    rows = sorted(quantize_weights(spark, small_dir, str(tmp_path)).collect())
    for name in {row.model_name for row in rows}:
        model_rows = [row for row in rows if row.model_name == name]
        model = load_int8_model(
            spark, small_dir, f"{tmp_path}/artifacts/model_name={name}", model_name=name
        )
        assert (model.weights, model.intercept) == (
            tuple(row.restored_weight for row in model_rows),
            model_rows[0].intercept,
        )
        assert max(abs(row.weight_int8) for row in model_rows) == (
            0 if name == "logistic_blank" else 127
        )
    with pytest.raises(ModelError, match="other features"):
        load_int8_model(
            spark, small_dir, f"{tmp_path}/artifacts/model_name=logistic_coarse"
        )


def test_quantization_rejects_tree_models(spark, small_dir):
    with pytest.raises(ModelError, match="Only a linear model"):
        quantize_model(spark, "best_model", load_model(spark, small_dir))


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("no_such_artifact", "absent"),
        ("newer_format", "format tag"),
        ("half_copied", "JSON object"),
        ("wide_weights", "int8 weights"),
        ("swapped_model", "8 weights, but .* 5 inputs"),
        ("model_gone", "no model"),
    ],
)
def test_rejects_invalid_artifact(spark, small_dir, name, message):
    with pytest.raises(ModelError, match=message):
        load_int8_model(spark, small_dir, table_path(small_dir, "int8_artifacts"), name)
