"""Representation of a fitted model: its input features and either its weights or its trees.

All model families use this representation, so they share the storage, scoring and explanation code.
Model size depends on the hyperparameters, not on the number of training rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.schema import FIELDS, TARGET

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTING = "gradient_boosting"
FAMILIES = (LOGISTIC, FOREST, BOOSTING)

LEAF = -1


@dataclass(frozen=True)
class Feature:
    """A model input, computed as ``(value - center) / spread`` after imputing missing values with `fill`.

    The value is the numeric field itself or, if `category` is set, a 0/1 indicator for that category.
    """

    field: str
    category: str | None
    fill: float
    center: float = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        """The feature name, such as ``num__age`` or ``cat__gender_Male``."""
        return (
            f"num__{self.field}"
            if self.category is None
            else f"cat__{self.field}_{self.category}"
        )

    @property
    def source(self) -> tuple[str, str | None]:
        """The (field, category) key, which identifies the feature regardless of the data it was fitted on."""
        return self.field, self.category

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Impute NaNs, then center and scale the values."""
        return (
            np.where(np.isnan(values), self.fill, values) - self.center
        ) / self.spread


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as parallel node arrays, root first. A row goes left if its input is <= the threshold."""

    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def route(
        self, inputs: np.ndarray, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for every row, or only for `row_indices`. `inputs` has shape (features, rows)."""
        children, depth = self.links
        if self.slot.max() >= len(inputs):
            raise IndexError(
                f"A tree reads slot {self.slot.max()}, but there are only {len(inputs)} inputs"
            )
        feature_offsets = np.maximum(self.slot, 0) * np.intp(inputs.shape[1])
        row_indices = np.arange(inputs.shape[1]) if row_indices is None else row_indices
        nodes = np.zeros_like(row_indices)
        for _ in range(depth):
            flat_indices = take_unchecked(feature_offsets, nodes)
            flat_indices += row_indices
            goes_right = take_unchecked(inputs, flat_indices) > take_unchecked(
                self.threshold, nodes
            )
            nodes += nodes
            nodes += goes_right
            nodes = take_unchecked(children, nodes)
        return nodes

    @cached_property
    def links(self) -> tuple[np.ndarray, int]:
        """The interleaved left and right child indices, with leaves pointing to themselves, and the tree depth."""
        is_leaf = self.slot == LEAF
        node_ids = np.arange(len(self.slot))
        children = np.where(is_leaf, node_ids, [self.left, self.right]).T
        level, depth = node_ids[:1], 0
        while (level := level[~is_leaf[level]]).size:
            level, depth = children[level].ravel(), depth + 1
        return children.ravel(), depth

    def leaves(self) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
        """Yield each leaf's value and the (low, high] bounds for each feature slot on its decision path."""
        stack = [(0, {})]
        while stack:
            node, bounds = stack.pop()
            slot = int(self.slot[node])
            threshold = float(self.threshold[node])
            if slot == LEAF:
                yield float(self.value[node]), bounds
                continue
            low, high = bounds.get(slot, (-np.inf, np.inf))
            stack.append(
                (self.left[node], bounds | {slot: (low, min(high, threshold))})
            )
            stack.append(
                (self.right[node], bounds | {slot: (max(low, threshold), high)})
            )


@dataclass(frozen=True, eq=False)
class RiskModel:
    """Preprocessing, feature selection and classifier in one object. Only newly fitted models have `importances`.

    `fields` lists all training input columns, selected or not, and `target` is the predicted column.
    """

    family: str
    features: tuple[Feature, ...]
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    trees: tuple[Tree, ...] = ()
    importances: tuple[float, ...] = ()
    fields: tuple[str, ...] = FIELDS
    target: str = TARGET

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for a batch on an executor. `inputs` has shape (features, rows)."""
        if self.family == LOGISTIC:
            return expit(self.intercept + np.asarray(self.weights) @ inputs)
        total = np.zeros(inputs.shape[1])
        for tree in self.trees:
            total += tree.value.take(tree.route(inputs))
        return (
            total / len(self.trees)
            if self.family == FOREST
            else expit(self.intercept + total)
        )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`, which must be in range. Bounds checking would cost more than the lookup."""
    return values.take(indices, mode="wrap")


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, returning 0 where the exponential overflows."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-log_odds))
