"""Model store: a directory containing the tables ``saved_models``, ``model_inputs`` and ``model_trees``.

Training writes this format, scoring reads it, and any SQL engine can query it. An optional fourth table,
``model_columns``, lists each model's fields and target, which default to those of a screening record.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ModelError
from riskloom.frames import create_small_dataframe
from riskloom.functions.sql import literals
from riskloom.model import FAMILIES, LEAF, LOGISTIC, Feature, RiskModel, Tree
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.tables import table_path
from riskloom.workspace import exists

BEST_MODEL = "best_model"
LOGISTIC_MODEL = "logistic_model"

# Models are shipped to every task, so cap the rows that a single load reads from each store table.
MAX_MODEL_ROWS = 5_000_000


def read_store_table(spark: SparkSession, store_dir: str, table_name: str) -> DataFrame:
    """Read a table from a model store."""
    if not exists(spark, table_path(store_dir, table_name)):
        raise ModelError(f"The model store {store_dir} has no table {table_name}")
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(store_dir, table_name)
    )


def load_model(
    spark: SparkSession, store_dir: str, name: str = BEST_MODEL
) -> RiskModel:
    """Load a saved model, raising `ModelError` if it is missing."""
    return load_models(spark, store_dir, [name])[name]


def load_models(
    spark: SparkSession, store_dir: str, names: Sequence[str] | None = None
) -> dict[str, RiskModel]:
    """Load the named models (all models by default), raising `ModelError` if any is missing."""
    model_rows = sorted(
        _load_arrow_table(spark, store_dir, "saved_models", names).to_pylist(),
        key=lambda row: row["model_name"],
    )
    found_names = [row["model_name"] for row in model_rows]
    if missing_names := sorted(set(names or ()) - set(found_names)):
        raise ModelError(
            f"The model store {store_dir} has no model {', '.join(missing_names)}"
        )

    inputs = defaultdict(list)
    for row in (
        _load_arrow_table(spark, store_dir, "model_inputs", names)
        .sort_by("slot")
        .to_pylist()
    ):
        inputs[row["model_name"]].append(row)
    tree_model_names = [
        row["model_name"] for row in model_rows if row["model_family"] != LOGISTIC
    ]
    trees = (
        _build_trees(
            _load_arrow_table(spark, store_dir, "model_trees", tree_model_names)
        )
        if tree_model_names
        else {}
    )
    models = {
        name: _build_model(row, inputs[name], trees.get(name, []))
        for name, row in zip(found_names, model_rows, strict=True)
    }
    if exists(spark, table_path(store_dir, "model_columns")):
        for row in _load_arrow_table(
            spark, store_dir, "model_columns", found_names
        ).to_pylist():
            name = row["model_name"]
            models[name] = replace(
                models[name], fields=tuple(row["fields"]), target=row["target"]
            )
    return models


def save_model(spark: SparkSession, model: RiskModel, model_dir: str, name: str) -> str:
    """Save a model to its own store at ``<model_dir>/<name>`` and return that path.

    The ``saved_models`` row is deleted first and written last, so a partially saved model cannot be loaded.
    """
    store_dir = f"{model_dir}/{name}"

    def write_dataframe(table_name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(
            table_path(store_dir, table_name)
        )

    def write_rows(table_name: str, rows: list[tuple]) -> None:
        write_dataframe(
            table_name, create_small_dataframe(spark, rows, TABLE_SCHEMAS[table_name])
        )

    if exists(spark, store_dir):
        write_rows("saved_models", [])
    feature_weights = zip(
        model.features, model.weights or [0.0] * len(model.features), strict=True
    )
    write_rows(
        "model_inputs",
        [
            (
                name,
                slot,
                feature.field,
                feature.category or "",
                feature.fill,
                feature.center,
                feature.spread,
                weight,
            )
            for slot, (feature, weight) in enumerate(feature_weights)
        ],
    )
    if model.trees:
        write_dataframe(
            "model_trees",
            spark.createDataFrame(
                _build_node_table(name, model.trees), TABLE_SCHEMAS["model_trees"]
            ),
        )
    else:
        write_rows("model_trees", [])
    write_rows("model_columns", [(name, model.fields, model.target)])
    write_rows(
        "saved_models",
        [(name, model.family, model.intercept, datetime.now(UTC).replace(tzinfo=None))],
    )
    return store_dir


def _load_arrow_table(
    spark: SparkSession,
    store_dir: str,
    table_name: str,
    model_names: Sequence[str] | None,
) -> pa.Table:
    df = read_store_table(spark, store_dir, table_name)
    if model_names is not None:
        df = df.filter(f"model_name IN ({literals(model_names) or 'NULL'})")
    arrow_table = df.limit(MAX_MODEL_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_MODEL_ROWS:
        raise ModelError(
            f"{table_name} gives more than {MAX_MODEL_ROWS} rows; load fewer models at once"
        )
    return arrow_table


def _build_model(
    model_row: dict, inputs: Sequence[dict], trees: Sequence[Tree]
) -> RiskModel:
    name = model_row["model_name"]
    family = model_row["model_family"]
    if family not in FAMILIES:
        raise ModelError(f"Model {name} is of the unknown family {family}")
    has_contiguous_slots = [row["slot"] for row in inputs] == list(range(len(inputs)))
    has_valid_trees = family == LOGISTIC or (
        trees and all(tree.slot.max() < len(inputs) for tree in trees)
    )
    if not (has_contiguous_slots and has_valid_trees):
        raise ModelError(f"Model {name} lacks some of its inputs or its trees")
    features = tuple(
        Feature(
            row["field_name"],
            row["category"] or None,
            row["fill_value"],
            row["center"],
            row["spread"],
        )
        for row in inputs
    )
    weights = tuple(row["weight"] for row in inputs) if family == LOGISTIC else ()
    return RiskModel(family, features, model_row["intercept"], weights, tuple(trees))


def _build_trees(nodes: pa.Table) -> dict[str, list[Tree]]:
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("model_name", "tree_no", "node_no")]
    )
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    trees = defaultdict(list)
    for start, stop in pairwise([*np.flatnonzero(columns["node_no"] == 0), len(nodes)]):
        tree = {name: column[start:stop] for name, column in columns.items()}
        is_split = tree["slot"] != LEAF
        children = np.stack([tree["left_node"], tree["right_node"]])
        child_ids = children[:, is_split].ravel()
        if (
            len(set(child_ids)) < len(child_ids)
            or not np.isin(child_ids, tree["node_no"][1:]).all()
        ):
            raise ModelError(
                f"Tree {tree['tree_no'][0]} of model {tree['model_name'][0]} is no tree"
            )
        left, right = np.where(
            is_split, np.searchsorted(tree["node_no"], children), LEAF
        )
        trees[tree["model_name"][0]].append(
            Tree(tree["slot"], tree["threshold"], left, right, tree["leaf_value"])
        )
    return trees


def _build_node_table(model_name: str, trees: Sequence[Tree]) -> pa.Table:
    node_counts = [len(tree.slot) for tree in trees]
    return pa.table(
        {
            "model_name": pa.repeat(model_name, sum(node_counts)),
            "tree_no": np.repeat(np.arange(len(trees)), node_counts),
            "node_no": np.concatenate([np.arange(count) for count in node_counts]),
            "slot": np.concatenate([tree.slot for tree in trees]),
            "threshold": np.concatenate([tree.threshold for tree in trees]),
            "left_node": np.concatenate([tree.left for tree in trees]),
            "right_node": np.concatenate([tree.right for tree in trees]),
            "leaf_value": np.concatenate([tree.value for tree in trees]),
        }
    )
