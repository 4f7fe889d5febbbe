"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""

import csv
import io
import math
import re
from itertools import combinations

import numpy as np

MISSING_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def sigmoid(z):
    return 0.5 * (1 + np.tanh(np.asarray(z) / 2))


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def f1(labels, predicted) -> float:
    labels = np.asarray(labels, bool)
    predicted = np.asarray(predicted, bool)
    return 2 * (labels & predicted).sum() / (labels.sum() + predicted.sum())


def fit_isotonic(sums, counts) -> list[float]:
    """Fit a non-decreasing least-squares (isotonic) regression using the max-min formula."""
    sums, counts = np.r_[0, np.cumsum(sums)], np.r_[0, np.cumsum(counts)]
    return [
        float(
            (
                (sums[i + 1 :] - sums[: i + 1, None])
                / (counts[i + 1 :] - counts[: i + 1, None])
            )
            .min(axis=1)
            .max()
        )
        for i in range(len(sums) - 1)
    ]


def estimate_knn_mutual_information(values, labels, rng) -> float:
    """Compute one randomly jittered k-NN (k = 3) estimate of mutual information from all pairwise distances."""
    labels = np.asarray(labels)
    jittered = np.asarray(values) + rng.normal(0, 1e-7, len(labels))
    distances = np.abs(jittered[:, None] - jittered)
    same_label = labels[:, None] == labels
    radius = np.partition(np.where(same_label, distances, np.inf), 3, axis=1)[:, 3]
    digamma = (
        np.r_[np.nan, 0, np.cumsum(1 / np.arange(1, len(labels)))] - np.euler_gamma
    )
    neighbour_counts = (distances < radius[:, None]).sum(axis=1)
    return (
        digamma[len(labels)]
        + digamma[3]
        - digamma[same_label.sum(axis=1)].mean()
        - digamma[neighbour_counts].mean()
    )


def log_odds(model, record: dict) -> float:
    """Compute the log-odds of a cleaned record, traversing each tree node by node."""
    inputs = []
    for feature in model.features:
        value = record[feature.field]
        if value is not None and feature.category is not None:
            value = value == feature.category
        inputs.append(
            ((feature.fill if value is None else value) - feature.center)
            / feature.spread
        )
    margin = model.intercept + sum(
        weight * x for weight, x in zip(model.weights, inputs, strict=False)
    )
    for tree in model.trees:
        node = 0
        while tree.slot[node] >= 0:
            node = (
                tree.left[node]
                if inputs[tree.slot[node]] <= tree.threshold[node]
                else tree.right[node]
            )
        margin += tree.value[node]
    return float(margin)


def shapley_values(model, record: dict, baseline: dict) -> dict[str, float]:
    """Compute each field's exact Shapley value by evaluating every subset of fields."""
    field_count = len(baseline)
    subsets = [
        frozenset(fields)
        for size in range(field_count + 1)
        for fields in combinations(baseline, size)
    ]
    margins = {
        subset: log_odds(model, baseline | {field: record[field] for field in subset})
        for subset in subsets
    }
    return {
        field: sum(
            (margins[subset | {field}] - margins[subset])
            / field_count
            / math.comb(field_count - 1, len(subset))
            for subset in subsets
            if field not in subset
        )
        for field in baseline
    }


def fit_balanced_logistic(inputs, labels) -> np.ndarray:
    """Fit a class-balanced logistic regression with C = 1 and return its intercept and weights."""
    design = np.column_stack([np.ones(len(labels)), inputs])
    theta = np.zeros(inputs.shape[1] + 1)
    weights = (len(labels) / 2 / np.bincount(labels))[labels]
    penalty = np.diag(np.arange(len(theta)) > 0)
    for _ in range(60):
        p = sigmoid(design @ theta)
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        theta -= (
            np.linalg.solve(
                hessian, design.T @ (weights * (p - labels)) + penalty @ theta
            )
            / 2
        )
    return theta


def predict_greedy_tree(
    inputs,
    target,
    weights,
    leaf_value_fn,
    max_depth,
    test_inputs,
    sample_features=None,
    min_rows=1,
) -> np.ndarray:
    """Fit a least-squares tree by exhaustive threshold search and return its predictions for `test_inputs`."""
    predictions = np.zeros(len(test_inputs))

    def grow_subtree(rows, test_rows, remaining_depth):
        best_split = (1e-12, None, None)
        for slot in (
            (sample_features() if sample_features else range(inputs.shape[1]))
            if remaining_depth and len(rows) > 1
            else ()
        ):
            order = rows[np.argsort(inputs[rows, slot], kind="stable")]
            values = inputs[order, slot]
            cum_weight = weights[order].cumsum()
            cum_target = (weights * target)[order].cumsum()
            left = cum_target[:-1] ** 2 / cum_weight[:-1]
            right = (cum_target[-1] - cum_target[:-1]) ** 2 / (
                cum_weight[-1] - cum_weight[:-1]
            )
            left_sizes = np.arange(1, len(rows))
            is_valid_split = (
                (values[1:] > values[:-1])
                & (left_sizes >= min_rows)
                & (left_sizes[::-1] >= min_rows)
            )
            gains = np.where(
                is_valid_split, left + right - cum_target[-1] ** 2 / cum_weight[-1], 0
            )
            if gains.max() > best_split[0]:
                best_split = (
                    gains.max(),
                    slot,
                    values[gains.argmax() : gains.argmax() + 2].mean(),
                )
        _, slot, threshold = best_split
        if slot is None:
            predictions[test_rows] = leaf_value_fn(rows)
            return
        left = inputs[rows, slot] <= threshold
        test_left = test_inputs[test_rows, slot] <= threshold
        grow_subtree(rows[left], test_rows[test_left], remaining_depth - 1)
        grow_subtree(rows[~left], test_rows[~test_left], remaining_depth - 1)

    grow_subtree(np.flatnonzero(weights), np.arange(len(test_inputs)), max_depth)
    return predictions


def predict_boosted_trees(
    inputs, labels, test_inputs, tree_count: int, learning_rate: float
) -> np.ndarray:
    """Fit standard gradient-boosted trees of depth 2 and return probabilities for `test_inputs`."""
    all_inputs = np.vstack([inputs, test_inputs])
    margins = np.full(len(all_inputs), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(tree_count):
        p = sigmoid(margins[: len(labels)])

        def newton_step(rows, p=p):
            return (labels - p)[rows].sum() / (p * (1 - p))[rows].sum()

        margins += learning_rate * predict_greedy_tree(
            inputs, labels - p, np.ones(len(labels)), newton_step, 2, all_inputs
        )
    return sigmoid(margins[len(labels) :])


def random_forest(
    inputs, labels, test_inputs, tree_count: int, max_depth: int
) -> np.ndarray:
    """Fit a standard class-balanced random forest and return probabilities for `test_inputs`."""
    rng, total = np.random.default_rng(1), 0

    def sample_features():
        return rng.permutation(inputs.shape[1])[: math.isqrt(inputs.shape[1])]

    for _ in range(tree_count):
        weights = np.bincount(
            rng.integers(len(labels), size=len(labels)), minlength=len(labels)
        )
        weights = weights * (len(labels) / np.bincount(labels))[labels]

        def positive_rate(rows, weights=weights):
            return np.average(labels[rows], weights=weights[rows])

        total += predict_greedy_tree(
            inputs,
            labels,
            weights,
            positive_rate,
            max_depth,
            test_inputs,
            sample_features,
            min_rows=2,
        )
    return total / tree_count


def read_csv(content: bytes | None) -> tuple[str | None, list[str] | None, list[list]]:
    """Return a CSV file's encoding, header and padded rows. The header is None if the file cannot be parsed."""
    for encoding in ("utf-8", "gb18030") if content is not None else ():
        try:
            text = content.decode(encoding).removeprefix(
                "\N{ZERO WIDTH NO-BREAK SPACE}"
            )
        except UnicodeDecodeError:
            continue
        has_malformed_quotes = '"' in re.sub(
            r'(?<![^,\n])"(?:[^"]|"")*"(?=,|\r?\n|\Z)', "", text
        )
        lines = (
            []
            if has_malformed_quotes
            else [line for line in csv.reader(io.StringIO(text, newline="")) if line]
        )
        if not lines or max(map(len, lines)) > len(lines[0]):
            return encoding, None, []
        padded = (
            [cell.strip() for cell in line] + [""] * (len(lines[0]) - len(line))
            for line in lines[1:]
        )
        return (
            encoding,
            lines[0],
            [
                [None if cell in MISSING_TOKENS else cell for cell in line]
                for line in padded
            ],
        )
    return None, None, []


def number(cell: str | None) -> float | None:
    """Parse a trimmed cell as a finite decimal number, returning None if it is invalid."""
    try:
        return (
            float(cell)
            if cell
            and set(cell) <= set("0123456789+-.eE")
            and math.isfinite(float(cell))
            else None
        )
    except ValueError:
        return None
