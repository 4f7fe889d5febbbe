"""Loaders for int8 artifacts, which store only weights and reuse a saved model's feature definitions."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.errors import ModelError
from riskloom.functions.sql import literal
from riskloom.model import LOGISTIC, RiskModel
from riskloom.operators.quantization import FORMAT_TAG, check_artifacts, parse_artifacts
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.model_store import (
    LOGISTIC_MODEL,
    load_model,
    load_models,
    read_store_table,
)
from riskloom.workspace import exists

INT8_ARTIFACT = "logistic_int8"
ARTIFACT_BATCH_SIZE = 64

_ERROR_MESSAGES = {
    "unreadable": "is not one whole JSON object",
    "wrong_format": f"does not have the format tag {FORMAT_TAG}",
    "bad_members": "lacks a sound scale, intercept or list of int8 weights",
}


def load_int8_model(
    spark: SparkSession,
    store_dir: str,
    path: str,
    artifact_name: str | None = None,
    model_name: str | None = None,
) -> RiskModel:
    """Load a saved model and apply an artifact's weights and intercept.

    `path` is a JSON file, or an artifact table if `artifact_name` is set. `model_name` defaults to the model
    referenced in the table, or to the store's logistic model for a JSON file.

    Raises `ModelError` if the artifact is missing, ambiguous, invalid or incompatible with the model.
    """
    matches = (
        parse_artifacts(_read_artifacts(spark, path, artifact_name)).take(2)
        if exists(spark, path)
        else []
    )
    error_prefix = (
        f"Artifact {artifact_name} in {path}" if artifact_name else f"Artifact {path}"
    )
    if len(matches) != 1:
        raise ModelError(f"{error_prefix} is {'ambiguous' if matches else 'absent'}")
    artifact = matches[0]
    if artifact.fault:
        raise ModelError(f"{error_prefix} {_ERROR_MESSAGES[artifact.fault]}")
    model = load_model(spark, store_dir, model_name or artifact.model_name)
    if not _is_compatible(artifact, model):
        raise ModelError(
            f"{error_prefix} has {len(artifact.weights)} weights, "
            f"but the model is a {model.family} with {len(model.features)} inputs"
        )
    if artifact.features not in (None, [feature.name for feature in model.features]):
        raise ModelError(
            f"{error_prefix} was made for other features: {artifact.features}"
        )
    return _apply_artifact_weights(artifact, model)


def load_valid_artifacts(
    spark: SparkSession, store_dir: str
) -> Iterator[dict[str, tuple[RiskModel, RiskModel]]]:
    """Yield batches of the store's valid artifacts as ``{artifact_name: (source_model, int8_model)}``.

    Validation runs on the cluster, and each batch is small enough to score in a single pass.
    """
    tables = (
        read_store_table(spark, store_dir, name)
        for name in ("int8_artifacts", "saved_models", "model_inputs")
    )
    valid_artifacts = check_artifacts(*tables).filter("status = 'accepted'")
    for batch in batched(valid_artifacts.toLocalIterator(), ARTIFACT_BATCH_SIZE):
        models = load_models(
            spark, store_dir, sorted({artifact.model_name for artifact in batch})
        )
        yield {
            artifact.artifact_name: (
                models[artifact.model_name],
                _apply_artifact_weights(artifact, models[artifact.model_name]),
            )
            for artifact in batch
        }


def _read_artifacts(
    spark: SparkSession, path: str, artifact_name: str | None
) -> DataFrame:
    if artifact_name is None:
        raw_json = spark.read.text(path, wholetext=True)
        return raw_json.selectExpr(
            f"{literal(LOGISTIC_MODEL)} AS model_name", "value AS artifact_json"
        )
    artifacts = spark.read.schema(TABLE_SCHEMAS["int8_artifacts"]).parquet(path)
    return artifacts.filter(f"artifact_name = {literal(artifact_name)}")


def _is_compatible(artifact: Row, model: RiskModel) -> bool:
    return model.family == LOGISTIC and len(artifact.weights) == len(model.features)


def _apply_artifact_weights(artifact: Row, model: RiskModel) -> RiskModel:
    return replace(model, weights=tuple(artifact.weights), intercept=artifact.intercept)
