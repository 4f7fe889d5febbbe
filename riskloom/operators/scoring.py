"""Score records with fitted models. Scoring needs no shuffle and also supports streaming DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.frames import spread
from riskloom.functions.numeric import codegen_safe_sum, sigmoid
from riskloom.functions.sql import literal, quoted
from riskloom.model import FOREST, LEAF, LOGISTIC, RiskModel, Tree
from riskloom.operators.features import with_features

# Above this many tree nodes in one pass, SQL planning and code generation cost more than an Arrow UDF.
MAX_SQL_NODES = 2_000

# Clip inputs to this magnitude so that overflow cannot produce NaN (inf * 0 or inf - inf).
_INPUT_LIMIT = 1e290


def add_probability(records: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``probability``, the model's unrounded probability of label 1."""
    return add_probabilities(records, {"probability": model})


def add_probabilities(records: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Add one probability column per model in a single pass.

    Linear models and boosted trees are compiled to SQL. Forests and very large tree models use an Arrow UDF.
    """
    features = dict.fromkeys(
        feature for model in models.values() for feature in model.features
    )
    feature_columns = {
        feature: f"_input_{index}" for index, feature in enumerate(features)
    }
    df = with_features(
        records, {column: feature for feature, column in feature_columns.items()}
    )
    probability_exprs = []
    for index, (name, model) in enumerate(models.items()):
        input_cols = [feature_columns[feature] for feature in model.features]
        if model.family == LOGISTIC:
            probability = sigmoid(_linear_log_odds_sql(model, input_cols))
        elif _requires_udf(model, models.values()):
            probability = f"_model_{index}"
            df = df.withColumn(probability, apply_batch_udf(model.predict, input_cols))
        else:
            tree_exprs = (_tree_to_sql(tree, input_cols) for tree in model.trees)
            probability = sigmoid(
                codegen_safe_sum([literal(model.intercept), *tree_exprs])
            )
        probability_exprs.append(f"{probability} AS {quoted(name)}")
    return df.selectExpr(
        *(quoted(column) for column in records.columns if column not in models),
        *probability_exprs,
    )


def repartition_for_scoring(
    records: DataFrame, models: Sequence[RiskModel]
) -> DataFrame:
    """Repartition a scan of few files across all cores if any model requires an expensive UDF."""
    return (
        spread(records)
        if any(_requires_udf(model, models) for model in models)
        else records
    )


def apply_batch_udf(
    func: Callable[[np.ndarray], np.ndarray],
    input_cols: Sequence[str],
    wide: bool = False,
) -> Column:
    """Apply `func` to the input matrix of each Arrow batch. If `wide`, return an array per row instead of a scalar."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(np.stack([column.to_numpy() for column in columns]))
        if not wide:
            return pa.array(result)
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1) * result.shape[1], result.ravel()
        )

    return F.arrow_udf(process_batch, "array<double>" if wide else "double")(
        *(input_cols or [F.lit(0.0)])
    )


def _requires_udf(model: RiskModel, all_models: Iterable[RiskModel]) -> bool:
    node_count = sum(
        len(tree.slot)
        for other in all_models
        if other.family != FOREST
        for tree in other.trees
    )
    return model.family == FOREST or node_count > MAX_SQL_NODES


def _linear_log_odds_sql(model: RiskModel, input_cols: Sequence[str]) -> str:
    limit = literal(_INPUT_LIMIT)
    terms = (
        f"{literal(weight)} * greatest(least({column}, {limit}), -{limit})"
        for weight, column in zip(model.weights, input_cols, strict=True)
    )
    return " + ".join([literal(model.intercept), *terms])


def _tree_to_sql(tree: Tree, input_cols: Sequence[str], node: int = 0) -> str:
    if tree.slot[node] == LEAF:
        return literal(tree.value[node])
    left, right = (
        _tree_to_sql(tree, input_cols, child)
        for child in (tree.left[node], tree.right[node])
    )
    return f"IF({input_cols[tree.slot[node]]} <= {literal(tree.threshold[node])}, {left}, {right})"
