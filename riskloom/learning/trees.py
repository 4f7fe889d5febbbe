"""Level-wise training of many least-squares trees at once, one level per pass (Panda et al. 2009).

Tasks emit one histogram row per tree and feature, with sums for every value that occurs in an open node. A shuffle
co-locates the rows of each (tree, feature), which are then merged and searched. Every distinct value is therefore a
candidate threshold, and only the best splits are collected. For a 0/1 response, least squares is the Gini criterion.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.errors import ModelError
from riskloom.learning.cells import (
    LOW_FOOTPRINT_CONF,
    Cells,
    Shard,
    from_bytes,
    read_shards,
    to_bytes,
)
from riskloom.learning.histograms import (
    MIN_GAIN,
    Amounts,
    Columns,
    CutRules,
    Histogram,
    added_up,
    best_cuts,
    best_of,
    of_every_feature,
    of_tried_features,
    taken,
)
from riskloom.model import LEAF, Tree
from riskloom.workspace import session_settings

# Capped because the paths to the open nodes of all unfinished trees are sent to every task.
MAX_GROWING_NODES = 20_000_000

_PURITY_TOLERANCE = 1e-9

# Open nodes or blocks per task, used to set the parallelism of the split search.
_TASK_NODES = 4
_TASK_BLOCKS = 32

# A pass has no filter and a known shuffle partition count, so these optimizations would only add planning latency.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

_NODE_DTYPE = [
    ("slot", "i2"),
    ("threshold", "f8"),
    ("left", "i4"),
    ("value", "f8"),
    ("gain", "f8"),
    ("depth", "i2"),
]
_HISTOGRAM_SCHEMA = "tree bigint, slot bigint, turns binary, values binary, keys binary, amounts array<string>, sums array<binary>"
_SPLIT_SCHEMA = (
    "tree int, place bigint, slot short, turn short, threshold double, gain double, "
    "own_value double, left_value double, right_value double"
)


class Frontier(NamedTuple):
    """The part of a tree sent to tasks: the splits above its open nodes, and the features to evaluate in them.

    `turns` holds each feature's priority in each open node (lowest first, -1 to skip it in this pass).
    Node ids in `children` number the splits first, then the open nodes, then one sentinel leaf for all other paths.
    """

    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    turns: np.ndarray

    def sum_all(self, shard: Shard, amounts: Amounts) -> Iterator[Histogram]:
        """Build every feature's histogram over all cells. The open nodes must be the root or both its children."""
        return of_every_feature(
            shard, shard.descend(self._tree())[1], len(self.turns), amounts
        )

    def sum_sample(
        self, shard: Shard, sample_mask: np.ndarray, counts: Columns
    ) -> Iterator[Histogram]:
        """Build the histograms of this pass's candidate features over the cells in `sample_mask`."""
        routed = shard.route(
            self._tree(), sample_mask, len(self.slot) + len(self.turns)
        )
        assignments = ((cells, nodes - len(self.slot)) for cells, nodes in routed)
        return of_tried_features(shard, assignments, self.turns >= 0, counts)

    def _tree(self) -> Tree:
        leaves = np.full(len(self.turns) + 1, LEAF)
        return Tree(
            *(
                np.r_[field, leaves]
                for field in (self.slot, self.threshold, *self.children)
            ),
            np.empty(0),
        )


class SpeculativeFrontier(NamedTuple):
    """The root frontier of a boosted tree, with `guesses` of the root split as (slot, threshold) pairs.

    Node 0 is the root, followed by both children of each guess. If a guess is correct, one pass finds two levels.
    """

    guesses: Sequence[tuple[int, float]]
    feature_count: int

    @property
    def turns(self) -> np.ndarray:
        """All-zero feature priorities, since every node evaluates every feature."""
        return np.zeros((1 + 2 * len(self.guesses), self.feature_count), np.int16)

    def sum_all(self, shard: Shard, amounts: Amounts) -> Iterator[Histogram]:
        """Build every feature's histogram. Each cell is added once, keyed by a bitmask of its side of every guess."""
        cell_masks = np.zeros(len(shard.codes[0]), np.uint8)
        all_masks = np.arange(2 ** len(self.guesses))
        node_membership = [np.ones(len(all_masks))]
        for bit, (slot, threshold) in enumerate(self.guesses):
            cell_masks += shard.goes_right(slot, threshold) * np.uint8(2**bit)
            node_membership += [all_masks >> bit & 1 == side for side in (0, 1)]
        return of_every_feature(
            shard, cell_masks, len(all_masks), amounts, np.array(node_membership)
        )

    def levels(self, splits: Columns) -> Iterator[Columns]:
        """Given the best splits in node order, yield the root's, then its children's if the root split was guessed."""
        yield taken(splits, slice(1))
        root_split = splits["slot"][0], splits["threshold"][0]
        if splits["gain"][0] > MIN_GAIN and root_split in self.guesses:
            child_indices = splits["place"] - 1 - 2 * self.guesses.index(root_split)
            yield taken(
                {**splits, "place": child_indices},
                (child_indices == 0) | (child_indices == 1),
            )


Frontiers = Mapping[int, Frontier | SpeculativeFrontier]

# Given a task's shards and the frontiers by tree id, yields (tree id, histograms) for the trees that train on them.
HistogramFn = Callable[
    [Iterator[Shard], Frontiers], Iterator[tuple[int, Iterable[Histogram]]]
]

# Maps a tree id and its sums to a positive ``weight``, the weighted ``response`` and, where they differ from the
# weight, ``rows`` and ``curvature`` (the denominator of a leaf value).
WeightingFn = Callable[[int, Columns], Columns]

# Maps a tree id, a feature's merged histogram and its priority in each node to splits in the format of `best_cuts`.
SplitFn = Callable[[int, Histogram, np.ndarray], Columns]


class TreeBuilder:
    """Builds a tree level by level.

    With `rng`, it builds a random forest tree: pure nodes become leaves and the others evaluate a random subset of
    features. If none of those can split a node, the next pass uses the first remaining feature that can.
    """

    def __init__(
        self,
        feature_count: int,
        max_depth: int,
        rng: np.random.Generator | None = None,
        subset_size: int = 0,
    ):
        self._feature_count = feature_count
        self._max_depth = max_depth
        self._random = rng
        self._tried = subset_size
        self._nodes = _make_leaf_nodes(np.zeros(1), 0)
        self.open_nodes, self._turns, self._retrying = (
            np.zeros(1, np.int32),
            self._draw(1),
            np.zeros(1, bool),
        )

    def node_count(self) -> int:
        """Return the current number of nodes."""
        return len(self._nodes)

    def frontier(self) -> Frontier:
        """Build the frontier for the next pass."""
        splits = np.flatnonzero(self._nodes["slot"] != LEAF)
        on_path = np.zeros(len(self._nodes), bool)
        left, on_path[self.open_nodes] = (
            self._nodes["left"][splits].astype(np.intp),
            True,
        )
        for _ in range(self._nodes["depth"].max()):
            on_path[splits] = on_path[left] | on_path[left + 1]
        splits, left = splits[on_path[splits]], left[on_path[splits]]
        path_nodes = np.r_[splits, self.open_nodes]
        new_ids = np.full(len(self._nodes), len(path_nodes), np.int32)
        new_ids[path_nodes] = np.arange(len(path_nodes))
        priorities = np.where(
            (self._turns > 0) == self._retrying[:, None], self._turns, -1
        )
        slot = self._nodes["slot"][splits]
        threshold = self._nodes["threshold"][splits]
        return Frontier(
            slot, threshold, new_ids[np.stack([left, left + 1])], priorities
        )

    def advance(self, splits: Columns) -> None:
        """Apply the best split of each non-empty open node, given in order of ``place`` (its index in `open_nodes`)."""
        nodes = self.open_nodes[splits["place"]]
        self._nodes["value"][nodes] = splits["own_value"]
        has_gain = splits["gain"] > MIN_GAIN
        parents = nodes[has_gain]
        first_child = len(self._nodes)
        for field in ("slot", "threshold", "gain"):
            self._nodes[field][parents] = splits[field][has_gain]
        self._nodes["left"][parents] = first_child + 2 * np.arange(len(parents))
        values = np.column_stack([splits["left_value"], splits["right_value"]])[
            has_gain
        ].ravel()
        children = _make_leaf_nodes(values, self._nodes["depth"][parents].repeat(2) + 1)
        self._nodes = np.concatenate([self._nodes, children])

        is_impure = self._random is None or (values > _PURITY_TOLERANCE) & (
            values < 1 - _PURITY_TOLERANCE
        )
        open_children = first_child + np.flatnonzero(
            (children["depth"] < self._max_depth) & is_impure
        )
        needs_retry = (
            (self._nodes["slot"][self.open_nodes] == LEAF)
            & ~self._retrying
            & self._turns.any(axis=1)
        )
        self.open_nodes = np.r_[self.open_nodes[needs_retry], open_children].astype(
            np.int32
        )
        self._turns = np.vstack(
            [self._turns[needs_retry], self._draw(len(open_children))]
        )
        self._retrying = self.open_nodes < first_child

    def finish(self, depth: int, scale: float = 1.0) -> tuple[Tree, np.ndarray]:
        """Return the tree truncated to `depth` with its leaf values scaled, and the total split gain per feature."""
        mask = self._nodes["depth"] <= depth
        nodes = self._nodes[mask]
        splits = (nodes["slot"] != LEAF) & (nodes["depth"] < depth)
        slot = np.where(splits, nodes["slot"], LEAF)
        left = np.where(splits, mask.cumsum()[nodes["left"]] - 1, LEAF)
        values = (
            scale * nodes["value"]
            if self._random is None
            else nodes["value"].clip(0, 1)
        )
        tree = Tree(
            slot,
            np.where(splits, nodes["threshold"], 0.0),
            left,
            left + splits,
            np.where(splits, 0.0, values),
        )
        return tree, np.bincount(
            slot[splits], nodes["gain"][splits], self._feature_count
        )

    def _draw(self, num_nodes: int) -> np.ndarray:
        if self._random is None:
            return np.zeros((num_nodes, self._feature_count), np.int16)
        order = self._random.random((num_nodes, self._feature_count)).argsort()
        return np.maximum(order - self._tried + 1, 0).astype(np.int16)


def grow_trees(
    cells: Cells,
    builders: Sequence[TreeBuilder],
    hist_fn: HistogramFn,
    weight_fn: WeightingFn,
    min_leaf_rows: int = 1,
) -> None:
    """Run passes over the cells until no tree has an open node."""
    rules = CutRules(cells.rounded, min_leaf_rows)

    def split_fn(tree_id: int, histogram: Histogram, priorities: np.ndarray) -> Columns:
        return best_cuts(histogram, priorities, partial(weight_fn, tree_id), rules)

    while frontiers := {
        i: builder.frontier()
        for i, builder in enumerate(builders)
        if len(builder.open_nodes)
    }:
        if (
            sum(builders[tree_id].node_count() for tree_id in frontiers)
            > MAX_GROWING_NODES
        ):
            raise ModelError(
                f"The trees outgrew {MAX_GROWING_NODES} nodes; ask for fewer or shallower ones"
            )
        for tree_id, splits in find_splits(cells, frontiers, hist_fn, split_fn):
            builders[tree_id].advance(splits)


def find_splits(
    cells: Cells, frontiers: Frontiers, summing: HistogramFn, split_fn: SplitFn
) -> Iterator[tuple[int, Columns]]:
    """Run one pass over the cells and yield each tree's id with the best split of each non-empty open node."""
    spark = cells.frame.sparkSession
    num_nodes = sum(len(frontier.turns) for frontier in frontiers.values())
    cores = spark.sparkContext.defaultParallelism
    min_tasks = sum(cells.blocks.values()) // _TASK_BLOCKS
    num_tasks = max(min_tasks, min(cores, 1 + num_nodes // _TASK_NODES))
    partition_keys = (
        ["tree"] if len(frontiers) > _TASK_NODES * num_tasks else ["tree", "slot"]
    )
    with session_settings(spark, _STATIC_PLAN_CONF | LOW_FOOTPRINT_CONF):
        histograms = cells.frame.mapInArrow(
            partial(_build_histogram_batches, frontiers, summing), _HISTOGRAM_SCHEMA
        )
        splits = (
            _best_splits(histograms.repartition(num_tasks, *partition_keys), split_fn)
            .toArrow()
            .sort_by("tree")
        )
    columns = {name: splits[name].to_numpy() for name in splits.column_names}
    bounds = pairwise(
        np.searchsorted(columns["tree"], [*frontiers, max(frontiers) + 1])
    )
    for tree_id, (start, stop) in zip(frontiers, bounds, strict=True):
        yield tree_id, best_of([taken(columns, slice(start, stop))])


def grow_tree_in_block(
    shard: Shard, builder: TreeBuilder, amounts: Amounts, rounded: bool
) -> None:
    """Executor-side `grow_trees` for a boosted tree whose fit has a single block, so no histograms need merging."""
    rules = CutRules(rounded, lowest_on_ties=True)
    while len(builder.open_nodes):
        frontier = builder.frontier()
        histograms = frontier.sum_all(shard, amounts)
        builder.advance(
            best_of(
                [
                    best_cuts(hist, frontier.turns[:, hist.slot], dict, rules)
                    for hist in histograms
                ]
            )
        )


def shares(gains: np.ndarray) -> np.ndarray:
    """Normalize gains to sum to 1, leaving all-zero gains unchanged."""
    return gains / (gains.sum() or 1.0)


def _best_splits(histograms: DataFrame, split_fn: SplitFn) -> DataFrame:
    """Find the best split per partition and node. All rows of a (tree, feature) must be in the same partition."""

    def find_feature_splits(rows: Iterator[dict]) -> Columns:
        first_row = next(rows)
        histogram = added_up(map(_read_histogram, chain([first_row], rows)))
        return split_fn(first_row["tree"], histogram, from_bytes(first_row["turns"]))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("tree")
        ):
            best = best_of(
                [
                    find_feature_splits(feature_rows)
                    for _, feature_rows in groupby(rows, itemgetter("slot"))
                ]
            )
            yield pa.record_batch(
                {"tree": np.full(len(best["place"]), tree_id, np.int32)} | best
            )

    return histograms.sortWithinPartitions("tree", "slot").mapInArrow(
        search_partition, _SPLIT_SCHEMA
    )


def _build_histogram_batches(
    frontiers: Frontiers, summing: HistogramFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, histograms in summing(read_shards(batches), frontiers):
        rows = [
            {
                "tree": tree_id,
                "slot": slot,
                "turns": to_bytes(frontiers[tree_id].turns[:, slot].clip(0)),
                "values": to_bytes(values),
                "keys": to_bytes(keys),
                "amounts": list(sums),
                "sums": [to_bytes(column) for column in sums.values()],
            }
            for slot, values, keys, sums in histograms
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _read_histogram(row: Mapping) -> Histogram:
    sums = dict(zip(row["amounts"], map(from_bytes, row["sums"]), strict=True))
    return Histogram(
        row["slot"], from_bytes(row["values"]), from_bytes(row["keys"]), sums
    )


def _make_leaf_nodes(values: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    nodes = np.zeros(len(values), _NODE_DTYPE)
    nodes["slot"], nodes["left"], nodes["value"], nodes["depth"] = (
        LEAF,
        LEAF,
        values,
        depths,
    )
    return nodes
