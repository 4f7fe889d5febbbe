"""Test per-task tree routing for histogram aggregation against a cell-by-cell reference."""

from collections import Counter

import numpy as np
import pytest
from riskloom.learning.cells import Shard, coded, to_bytes
from riskloom.model import LEAF, Tree

CELLS = 15_000


@pytest.fixture(scope="module")
def inputs() -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.array(
        [
            rng.integers(cardinality, size=CELLS) / 4
            for cardinality in (2, 1, 40, 300, 10**6)
        ]
    )


def make_shard(inputs: np.ndarray) -> Shard:
    encoded_columns = {}
    for slot, (values, codes) in enumerate(map(coded, inputs)):
        encoded_columns |= {
            f"values_{slot}": to_bytes(values),
            f"codes_{slot}": to_bytes(codes),
        }
    return Shard(0, encoded_columns)


def make_random_tree(inputs: np.ndarray, depth: int, seed: int) -> Tree:
    rng = np.random.default_rng(seed)
    nodes = np.arange(2 ** (depth + 1) - 1)
    slot = np.where(
        nodes < 2**depth - 1, rng.integers(len(inputs), size=len(nodes)), LEAF
    )
    left, right = (
        np.where(slot == LEAF, LEAF, 2 * nodes + offset) for offset in (1, 2)
    )
    return Tree(slot, inputs[slot, nodes], left, right, rng.normal(size=len(nodes)))


def entries(histograms, stat_name: str) -> dict:
    return {
        (
            histogram.slot,
            key // len(histogram.values),
            histogram.values[key % len(histogram.values)],
        ): total
        for histogram in histograms
        for key, total in zip(
            histogram.keys.tolist(), histogram.sums[stat_name].tolist(), strict=True
        )
    }


def reference_histogram(
    inputs: np.ndarray, nodes: np.ndarray, feature_mask: np.ndarray, weights: np.ndarray
) -> dict:
    sums = Counter()
    for cell, slot in zip(*np.nonzero(feature_mask[nodes]), strict=True):
        sums[slot, nodes[cell], inputs[slot, cell]] += weights[cell].item()
    return dict(sums)


def test_encoded_and_raw_inputs_route_to_same_leaves(inputs):
    tree = make_random_tree(inputs, 9, seed=1)
    mask = np.arange(CELLS) % 9 > 0
    expected = tree.route(inputs)
    excluded_leaf = np.bincount(expected).argmax()
    cells, leaves = map(
        np.concatenate,
        zip(*make_shard(inputs).route(tree, mask, excluded_leaf), strict=True),
    )
    np.testing.assert_array_equal(
        cells, np.flatnonzero(mask & (expected != excluded_leaf))
    )
    np.testing.assert_array_equal(leaves, expected[cells])


@pytest.mark.parametrize("depth", [5, 6, 7])
def test_top_tree_levels_use_lookup_instead_of_per_node_scan(
    inputs, monkeypatch, depth
):
    monkeypatch.setattr(
        Shard,
        "_exit_places",
        lambda *_: pytest.fail("Every cell was compared at every node"),
    )
    tree = make_random_tree(inputs, depth, seed=2)
    mask = np.arange(CELLS) % 3 > 0
    tree.threshold[3:5] = -np.inf, np.inf
    cells, leaves = map(
        np.concatenate,
        zip(*make_shard(inputs).route(tree, mask, len(tree.slot)), strict=True),
    )
    np.testing.assert_array_equal(cells, np.flatnonzero(mask))
    np.testing.assert_array_equal(leaves, tree.route(inputs)[cells])
