"""Training data for tree learners, aggregated per fit into cells: distinct (features, label) rows with row counts."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate
from operator import iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, with_columns
from riskloom.functions.sql import lookup, number_array, quoted
from riskloom.model import LEAF, Feature, Tree, take_unchecked
from riskloom.operators.features import with_features
from riskloom.operators.ordering import with_bins
from riskloom.operators.profiles import NO_FOLD, ValueProfile
from riskloom.workspace import checkpoint, materialize_to_parquet, session_settings

BLOCK_CELLS = 131_072

# Each row holds a whole serialized column, so keep batches small. A fit's shuffle files are never reused.
LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_MAX_BLOCKS_PER_SHARD = 4
_MAX_SHARDS_PER_TASK = 8
_SHARD_SCHEMA = "held_out bigint, name string, data binary"

# Up to this depth, a tree's paths fit in a 64-bit mask, so a few table lookups replace the traversal.
_TOP_LEVELS = 6
_MAX_LOOKUP_VALUES = 2**16
_MAX_JOINT_FEATURES = 16

# Up to this many splits, a full column scan per split is cheaper than the table lookups.
_MAX_SCANNED_SPLITS = 15

# Sized so that a chunk's working arrays fit in the CPU cache.
_CELLS_PER_CHUNK = 12_288


class Cells(NamedTuple):
    """Checkpointed shards and each fit's block count. A shard has one row per column and never spans partitions."""

    frame: DataFrame
    blocks: Mapping[int, int]
    rounded: bool

    def union(self, other: "Cells") -> "Cells":
        """Combine these cells with the cells of other fits."""
        return Cells(
            self.frame.union(other.frame), {**self.blocks, **other.blocks}, self.rounded
        )


@dataclass(eq=False)
class Shard:
    """Executor-side view of a few blocks of one fit.

    Holds ``block_no``, ``label``, ``rows`` and the dictionary-encoded features (see `coded`).
    """

    held_out: int
    stored: Mapping[str, bytes]

    def column(self, name: str) -> np.ndarray:
        """Deserialize a stored column."""
        return from_bytes(self.stored[name])

    @cached_property
    def values(self) -> list[np.ndarray]:
        """The sorted distinct values of each feature."""
        return [
            self.column(f"values_{slot}")
            for slot in range(sum(n.startswith("values_") for n in self.stored))
        ]

    @cached_property
    def codes(self) -> list[np.ndarray]:
        """The dictionary codes of each feature: one index into its `values` per cell."""
        return [self.column(f"codes_{slot}") for slot in range(len(self.values))]

    @cached_property
    def codes_by_cell(self) -> np.ndarray:
        """The (cell, feature) matrix of codes, flattened in row-major order."""
        return np.column_stack(self.codes).ravel()

    @cached_property
    def joint_codes(self) -> dict[tuple[int, ...], np.ndarray]:
        """For each bundle from `bundle_features`, each cell's codes combined into a single flat index."""
        max_cardinality = min(len(self.codes[0]) // 4, _MAX_LOOKUP_VALUES)
        return {
            tuple(bundle): np.ravel_multi_index(
                [self.codes[slot] for slot in bundle], tuple(bundle.values())
            )
            for bundle in bundle_features(
                [len(values) for values in self.values], max_cardinality
            )
        }

    def goes_right(self, slot: int, threshold: float) -> np.ndarray:
        """Return a uint8 mask that is 1 for the cells whose feature value exceeds the threshold."""
        return (
            self.codes[slot] >= int(self.values[slot].searchsorted(threshold, "right"))
        ).view(np.uint8)

    def descend(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Traverse a tree's top levels and return the exit nodes where they end, and each cell's index into those."""
        exits = []
        if np.count_nonzero(tree.slot != LEAF) > _MAX_SCANNED_SPLITS:
            exit_indices = self._looked_up_places(tree, exits)
        else:
            exit_indices = self._exit_places(tree, 0, _TOP_LEVELS, exits)
        return np.array(exits, np.intp), (
            exit_indices if len(exits) > 1 else np.zeros(len(self.codes[0]), np.uint8)
        )

    def route(
        self, tree: Tree, mask: np.ndarray, sentinel_leaf: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (cell indices, leaves) for the cells in `mask`, dropping those that reach `sentinel_leaf`."""
        (exits, exit_indices), (children, depth) = self.descend(tree), tree.links
        for exit_index in np.flatnonzero(exits == sentinel_leaf).tolist():
            mask = mask & (exit_indices != exit_index)
        slots = np.maximum(tree.slot, 0).astype(np.intp)
        split_codes = self._cuts(tree)
        selected = np.flatnonzero(mask)
        for chunk in iter_chunk_slices(len(selected)):
            cells = selected[chunk]
            nodes = take_unchecked(exits, take_unchecked(exit_indices, cells))
            row_offsets = cells * len(self.codes) if depth > _TOP_LEVELS else None
            for level in range(_TOP_LEVELS + 1, depth + 1):
                flat_indices = take_unchecked(slots, nodes)
                flat_indices += row_offsets
                goes_right = take_unchecked(
                    self.codes_by_cell, flat_indices
                ) >= take_unchecked(split_codes, nodes)
                nodes += nodes
                nodes += goes_right
                nodes = take_unchecked(children, nodes)
                if np.count_nonzero(nodes == sentinel_leaf) > (
                    len(nodes) // 3 if level < depth else 0
                ):
                    active = np.flatnonzero(nodes != sentinel_leaf)
                    cells = take_unchecked(cells, active)
                    nodes = take_unchecked(nodes, active)
                    row_offsets = cells * len(self.codes)
            yield cells, nodes

    def _cuts(self, tree: Tree) -> np.ndarray:
        """Convert each node's threshold to the lowest dictionary code that goes right."""
        split_codes = np.zeros(
            len(tree.slot), np.min_scalar_type(max(map(len, self.values)))
        )
        for slot, values in enumerate(self.values):
            uses_feature = tree.slot == slot
            split_codes[uses_feature] = values.searchsorted(
                tree.threshold[uses_feature], "right"
            )
        return split_codes

    def _looked_up_places(self, tree: Tree, exits: list[int]) -> np.ndarray:
        """Compute the same exit indices as `_exit_places` using QuickScorer (Lucchese et al. 2015).

        Each code masks out the left subtree of every split at which it goes right. A cell takes the first exit
        that remains.
        """
        excluded_masks = [
            np.zeros(len(values) + 1, np.uint64) for values in self.values
        ]
        _build_exit_masks(tree, self._cuts(tree), 0, _TOP_LEVELS, exits, excluded_masks)
        reachable_masks = [
            ~np.bitwise_or.accumulate(masks[:-1]) for masks in excluded_masks
        ]
        lookups = [
            (
                reduce(
                    np.bitwise_and.outer, (reachable_masks[slot] for slot in slots)
                ).ravel(),
                codes,
            )
            for slots, codes in self.joint_codes.items()
            if any(excluded_masks[slot].any() for slot in slots)
        ]
        exit_positions = np.empty(len(self.codes[0]), np.uint8)
        for chunk in iter_chunk_slices(len(exit_positions)):
            bits = reduce(
                iand, (take_unchecked(table, codes[chunk]) for table, codes in lookups)
            )
            bits ^= bits - 1
            np.bitwise_count(bits, out=exit_positions[chunk])
        return exit_positions - 1

    def _exit_places(
        self, tree: Tree, node: int, levels: int, exits: list[int]
    ) -> np.ndarray:
        slot = tree.slot[node]
        if slot == LEAF or not levels:
            exits.append(node)
            return np.uint8(len(exits) - 1)
        left, right = (
            self._exit_places(tree, side[node], levels - 1, exits)
            for side in (tree.left, tree.right)
        )
        exit_indices = self.goes_right(slot, tree.threshold[node])
        exit_indices *= right - left
        exit_indices += left
        return exit_indices


def iter_chunk_slices(cell_count: int) -> Iterator[slice]:
    """Yield slices that cover all cells in cache-sized chunks."""
    return (
        slice(start, start + _CELLS_PER_CHUNK)
        for start in range(0, cell_count, _CELLS_PER_CHUNK)
    )


def bundle_features(
    cardinalities: Sequence[int], max_cardinality: int
) -> list[dict[int, int]]:
    """Group features into ``{slot: cardinality}`` bundles.

    A bundle's joint cardinality is at most `max_cardinality`, unless it holds a single feature.
    """
    bundles = []
    for slot, cardinality in sorted(
        enumerate(cardinalities), key=lambda entry: entry[1]
    ):
        current = bundles[-1].values() if bundles else ()
        if (
            len(current) in (0, _MAX_JOINT_FEATURES)
            or cardinality * math.prod(current) > max_cardinality
        ):
            bundles.append({})
        bundles[-1][slot] = cardinality
    return bundles


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize floats unchanged, or counts in the narrowest dtype that fits. The last byte is the dtype code."""
    dtype = (
        array.dtype
        if array.dtype.kind == "f"
        else np.min_scalar_type(array.max(initial=0))
    )
    return array.astype(dtype, copy=False).tobytes() + dtype.char.encode()


def from_bytes(data: bytes) -> np.ndarray:
    """Deserialize an array written by `to_bytes`."""
    return np.frombuffer(memoryview(data)[:-1], chr(data[-1]))


def coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array as (sorted distinct values, codes). Hashing first leaves far fewer values to sort."""
    encoded = pa.array(values).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.take(encoded.indices.to_numpy())


def aggregate_into_cells(
    df: DataFrame, features: Mapping[int, Sequence[Feature]], rounded: bool = False
) -> Cells:
    """Build each fit's cells, keyed by held-out fold. Duplicate rows are aggregated before being replicated per fit.

    A block's cells and their order depend only on that fit's rows, so seeded sampling is reproducible on any cluster.
    """
    fields = list(
        dict.fromkeys(
            feature.field
            for fit_features in features.values()
            for feature in fit_features
        )
    )
    with_fold_df = df if "fold" in df.columns else df.selectExpr("*", "0 AS fold")
    if len(features) > 1:
        counts_df = materialize_to_parquet(
            aggregate(with_fold_df, ["fold", "label", *fields], {"_rows": "count(*)"})
        )
    else:
        counts_df = with_fold_df.selectExpr(
            "fold", "label", *map(quoted, fields), "1L AS _rows"
        )
    # Use one column per input: an array<double> grouping key would be copied element by element, outside codegen.
    inputs = [f"_input_{slot}" for slot in range(max(map(len, features.values())))]

    def select_training_rows(held_out: int) -> DataFrame:
        columns = dict(zip(inputs, features[held_out], strict=False))
        train_df = with_features(counts_df.filter(f"fold != {held_out}"), columns)
        return train_df.selectExpr(
            f"{held_out} AS held_out", "label", *columns, "_rows"
        )

    fits_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(select_training_rows, features),
    )
    cells = aggregate(fits_df, ["held_out", "label", *inputs], {"rows": "sum(_rows)"})
    with session_settings(df.sparkSession, LOW_FOOTPRINT_CONF):
        cells = materialize_to_parquet(cells)
        blocks = {
            fold: math.ceil(count / BLOCK_CELLS)
            for fold, count in cells.groupBy("held_out").count().collect()
        }
        shards = _partition_into_shards(cells, inputs, blocks).mapInArrow(
            partial(_encode_shard, inputs), _SHARD_SCHEMA
        )
        return Cells(checkpoint(shards), blocks, rounded)


def coalesce_shards(cells: Cells) -> Cells:
    """Coalesce to several shards per task, for passes where task startup costs more than processing a shard."""
    cores = cells.frame.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(cells.frame.rdd.getNumPartitions() / cores / _MAX_SHARDS_PER_TASK)
    return cells._replace(frame=cells.frame.coalesce(waves * cores))


def with_cached_columns(
    cells: Cells, compute_columns: Callable[[Shard], Mapping[str, bytes]]
) -> Cells:
    """Add or replace columns in every shard and checkpoint the result, so later passes don't recompute them."""

    def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            yield from _serialize_shard(
                shard.held_out, {**shard.stored, **compute_columns(shard)}
            )

    with session_settings(cells.frame.sparkSession, LOW_FOOTPRINT_CONF):
        return cells._replace(
            frame=checkpoint(cells.frame.mapInArrow(update_shards, _SHARD_SCHEMA))
        )


def round_to_quantiles(
    df: DataFrame, profile: ValueProfile, num_quantiles: int
) -> DataFrame:
    """Round each numeric value up to its field's next quantile or fill value, which leaves far fewer distinct cells."""
    ranked_df = profile.ranked_numbers().filter(f"held_out = {NO_FOLD}")
    quantiles_df = ranked_df.selectExpr(
        "*", f"({num_quantiles} * rows_before) div rows_total AS step"
    )
    upper_bounds = aggregate(
        quantiles_df, ["field_no", "step"], {"top": "max(number)"}
    ).collect()
    for index, field in enumerate(profile.fields):
        fill_values = (
            stats.median
            for (_, field_no), stats in profile.stats.items()
            if field_no == index
        )
        if edges := sorted(
            {*fill_values, *(row.top for row in upper_bounds if row.field_no == index)}
            - {None}
        ):
            binned_df = with_bins(
                with_columns(df, {"_number": quoted(field)}),
                {"_step": ("_number", edges)},
            )
            df = with_columns(
                binned_df, {field: f"get({number_array(edges)}, _step)"}
            ).drop("_number", "_step")
    return df


def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield a partition's shards one at a time on the executor. A ``block_no`` row marks the start of each shard."""
    held_out, columns = None, {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["name"] == "block_no" and columns:
            yield Shard(held_out, columns)
            columns = {}
        held_out, columns[row["name"]] = row["held_out"], row["data"]
    if columns:
        yield Shard(held_out, columns)


def _build_exit_masks(
    tree: Tree,
    split_codes: np.ndarray,
    node: int,
    levels: int,
    exits: list[int],
    excluded_masks: Sequence[np.ndarray],
) -> None:
    """Collect a subtree's exits left to right, and set the bits of each split's left exits at its split code."""
    if tree.slot[node] == LEAF or not levels:
        exits.append(node)
        return
    first_exit = len(exits)
    _build_exit_masks(
        tree, split_codes, tree.left[node], levels - 1, exits, excluded_masks
    )
    excluded_masks[tree.slot[node]][split_codes[node]] |= np.uint64(
        2 ** len(exits) - 2**first_exit
    )
    _build_exit_masks(
        tree, split_codes, tree.right[node], levels - 1, exits, excluded_masks
    )


def _partition_into_shards(
    cells: DataFrame, inputs: Sequence[str], blocks: Mapping[int, int]
) -> DataFrame:
    """Repartition to one partition per shard.

    When blocks outnumber cores, several share a shard, which leaves fewer partial sums to shuffle.
    """
    cores = cells.sparkSession.sparkContext.defaultParallelism
    blocks_per_shard = min(
        math.ceil(sum(blocks.values()) / cores), _MAX_BLOCKS_PER_SHARD
    )
    shard_counts = {
        fold: math.ceil(count / blocks_per_shard) for fold, count in blocks.items()
    }
    *offsets, num_partitions = accumulate(shard_counts.values(), initial=0)
    offset_sql = lookup("held_out", dict(zip(shard_counts, offsets, strict=True)))
    df = cells.selectExpr(
        "*",
        f"pmod(xxhash64({', '.join(inputs)}), {lookup('held_out', blocks)}) AS block_no",
    )
    df = df.repartitionById(
        num_partitions,
        F.expr(f"int({offset_sql} + block_no % {lookup('held_out', shard_counts)})"),
    )
    return df.withColumn("hash", F.xxhash64(*inputs))


def _encode_shard(
    inputs: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    order = np.lexsort(
        [table[name].to_numpy() for name in ("label", "hash", "block_no")]
    )
    columns = {
        name: to_bytes(table[name].to_numpy().take(order))
        for name in ("block_no", "label", "rows")
    }
    for slot, name in enumerate(name for name in inputs if not table[name].null_count):
        values, codes = coded(table[name].to_numpy())
        columns |= {
            f"values_{slot}": to_bytes(values),
            f"codes_{slot}": to_bytes(codes.take(order)),
        }
    yield from _serialize_shard(table["held_out"][0].as_py(), columns)


def _serialize_shard(
    held_out: int, columns: Mapping[str, bytes]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"held_out": [held_out], "name": [name], "data": [data]})
        for name, data in columns.items()
    )
