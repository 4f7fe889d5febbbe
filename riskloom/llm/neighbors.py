"""Approximate nearest neighbours by multi-index hashing (Norouzi et al. 2012) of learned binary codes.

Iterative quantization learns a rotation that minimises the error of binarising vectors (Gong and Lazebnik 2011).
Each code is split into substrings, with one hash table per substring. Two codes within a Hamming radius must be
within a fraction of it in some substring, so probing every table to that smaller radius finds all candidates.
Candidates are ranked by exact Euclidean distance. The index is partitioned into shards that fit in task memory;
each query block is searched against every shard, and each shard returns only its top k per query.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import flatten_lists, lengths_to_offsets
from riskloom.llm.sampling import bounded_sample
from riskloom.workspace import checkpoint, materialize_to_parquet

CODE_BITS = 64
SAMPLE_VECTORS = 10_000
TRIAL_QUERIES = 200
TARGET_RECALL = 0.98
SHARD_BYTES = 64 * 2**20
BLOCK_QUERIES = 4_096

_ROTATION_STEPS = 30
_USABLE = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double, hamming int"

# Takes a shard's codes and returns a function that maps a query code to candidate row indices.
_Retriever = Callable[[np.ndarray], Callable[[np.uint64], np.ndarray]]


class HashIndex(NamedTuple):
    """An index of `size` entries: ``vec_id``, ``vector`` and ``code`` (sign bits of the centred, rotated vector)."""

    entries: DataFrame
    size: int
    center: np.ndarray
    rotation: np.ndarray


class SubstringTables:
    """Task-local hash tables that index a shard's codes by substrings of about log2(rows) bits each."""

    def __init__(self, codes: np.ndarray):
        self._codes, self._tables = codes, []
        num_substrings = math.ceil(CODE_BITS / max(8, len(codes).bit_length()))
        for low, high in pairwise(
            np.linspace(0, CODE_BITS, num_substrings + 1).astype(int).tolist()
        ):
            size = 1 << (high - low)
            keys = ((codes >> low) % size).astype(np.intp)
            starts = lengths_to_offsets(np.bincount(keys, minlength=size))
            self._tables.append(
                (
                    low,
                    np.argsort(keys),
                    starts,
                    np.bitwise_count(np.arange(size)).astype(int),
                )
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all rows within Hamming distance `radius` of `code`."""
        matches = []
        for i, (low, rows, starts, popcounts) in enumerate(self._tables):
            # Pigeonhole principle: the per-table radii, each plus one, sum to more than `radius`, so none is missed.
            flip_masks = np.flatnonzero(popcounts <= (radius - i) // len(self._tables))
            buckets = flip_masks ^ ((int(code) >> low) % len(popcounts))
            sizes = starts[buckets + 1] - starts[buckets]
            probed = rows[
                np.repeat(starts[buckets] - lengths_to_offsets(sizes)[:-1], sizes)
                + np.arange(sizes.sum())
            ]
            matches.append(
                probed[np.bitwise_count(self._codes[probed] ^ code) <= radius]
            )
        return np.unique(np.concatenate(matches))

    def at_least(self, code: np.uint64, radius: int, wanted: int) -> np.ndarray:
        """Expand `radius` until at least `wanted` rows (or all rows) match, and return their indices."""
        candidate_sets = (
            self.within(code, search_radius) for search_radius in count(radius)
        )
        return next(
            rows
            for rows in candidate_sets
            if len(rows) >= min(wanted, len(self._codes))
        )


def build_index(vectors: DataFrame, sample_vectors: int = SAMPLE_VECTORS) -> HashIndex:
    """Index all valid vectors, learning the binary codes from at most `sample_vectors` distinct ones.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or non-finite component,
    or do not have the most common dimension. Identical rows are deduplicated.
    """
    valid = _select_valid_vectors(vectors)
    mode_row = (
        valid.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions = mode_row.length if mode_row else 1
    sample = bounded_sample(
        valid.filter(f"size(vector) = {dimensions}").select("vector"), sample_vectors
    )
    center, rotation = _learn_rotation(
        flatten_lists(sample.toArrow()["vector"])[0].reshape(-1, dimensions)
    )
    entries = materialize_to_parquet(_with_binary_codes(valid, center, rotation))
    return HashIndex(entries, entries.count(), center, rotation)


def nearest_neighbors(
    index: HashIndex, queries: DataFrame, k: int, radius: int | None = None
) -> DataFrame:
    """Find each valid query's `k` nearest entries among those within Hamming distance `radius` of its code.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact distance as ``score``, and the codes' ``hamming``
    distance. Ties go to the smaller id, and entries with the query's own id are excluded. The radius defaults to
    the result of `calibrate_radius` and expands when there are too few candidates, so a query gets fewer than `k`
    results only if the index is too small.
    """
    radius = calibrate_radius(index, k) if radius is None else radius

    def build_retriever(codes: np.ndarray) -> Callable[[np.uint64], np.ndarray]:
        return partial(SubstringTables(codes).at_least, radius=radius, wanted=k + 1)

    return _search(index, queries, k, build_retriever)


def exact_neighbors(index: HashIndex, queries: DataFrame, k: int) -> DataFrame:
    """Compute `nearest_neighbors` by brute force, as ground truth for measuring recall on a few queries."""
    return _search(index, queries, k, lambda codes: lambda _: np.arange(len(codes)))


def calibrate_radius(
    index: HashIndex, k: int, recall: float = TARGET_RECALL, trials: int = TRIAL_QUERIES
) -> int:
    """Return the smallest Hamming radius that achieves `recall`, using `trials` sampled entries as queries."""
    queries = bounded_sample(
        index.entries.selectExpr("vec_id", "vector AS embedding"), trials
    )
    distances = (
        exact_neighbors(index, queries, k)
        .select("hamming")
        .toArrow()["hamming"]
        .to_numpy()
    )
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS vector"
    ).filter(_USABLE)


def _learn_rotation(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the centre and rotation using PCA followed by iterative quantization (ITQ)."""
    if not len(sample):
        return np.zeros(sample.shape[1]), np.zeros((sample.shape[1], CODE_BITS))
    center = np.median(sample, axis=0)
    directions = sample - center
    directions /= np.maximum(
        np.hypot.reduce(directions, axis=1, keepdims=True, initial=0),
        np.finfo(float).tiny,
    )
    axes = np.linalg.eigh(directions.T @ directions).eigenvectors[:, -CODE_BITS:]
    projected = directions @ axes
    rotation = np.random.default_rng(0).normal(size=(axes.shape[1], CODE_BITS))
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation), full_matrices=False
        )
        rotation = u @ vt
    return center, axes @ rotation


def _with_binary_codes(
    usable: DataFrame, center: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    def binary_code(vectors: pa.Array) -> pa.Array:
        signs = (
            flatten_lists(vectors)[0].reshape(-1, len(center)) - center
        ) @ rotation > 0
        return pa.array(np.packbits(signs).view(np.int64))

    matching_vectors = usable.filter(f"size(vector) = {len(center)}").distinct()
    return matching_vectors.withColumn(
        "code", F.arrow_udf(binary_code, "bigint")("vector")
    )


def _search(
    index: HashIndex, queries: DataFrame, k: int, retriever: _Retriever
) -> DataFrame:
    queries = checkpoint(
        _with_binary_codes(_select_valid_vectors(queries), index.center, index.rotation)
    )
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shards = math.ceil(
        max(parallelism / blocks, index.size * index.center.nbytes / SHARD_BYTES)
    )

    def add_key(df: DataFrame, shard: str, block: str) -> DataFrame:
        assigned = df.selectExpr("*", f"{shard} AS shard", f"{block} AS block")
        return assigned.selectExpr(
            f"bigint(shard) * {blocks} + block AS visit", "vec_id", "vector", "code"
        )

    entries = add_key(
        index.entries,
        f"pmod(xxhash64(vec_id, code), {shards})",
        f"explode(sequence(0, {blocks - 1}))",
    )
    keyed_queries = add_key(
        queries,
        f"explode(sequence(0, {shards - 1}))",
        f"pmod(xxhash64(vec_id, code), {blocks})",
    )
    cogrouped = entries.groupBy("visit").cogroup(keyed_queries.groupBy("visit"))
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, retriever), _FOUND_SCHEMA
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return candidates.selectExpr(
        "query_id", rank_expr, "vec_id", "score", "hamming"
    ).filter(f"rank <= {k}")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, retriever: _Retriever
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = flatten_lists(table["vector"])[0].reshape(len(table), -1)
        return (
            table["vec_id"].to_numpy(),
            matrix,
            table["code"].to_numpy().view(np.uint64),
        )

    results = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)]
    ]
    if len(shard) and len(block):
        ids, vectors, codes = to_arrays(shard)
        retrieve = retriever(codes)
        for query_id, vector, code in zip(*to_arrays(block), strict=True):
            rows = retrieve(code)
            rows = rows[ids[rows] != query_id]
            diffs = vectors[rows] - vector
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            top_k = np.flatnonzero(
                distances
                <= (np.partition(distances, k)[k] if len(rows) > k else np.inf)
            )
            top_k = top_k[np.lexsort((ids[rows[top_k]], distances[top_k]))[:k]]
            hamming = np.bitwise_count(codes[rows[top_k]] ^ code)
            results.append(
                [
                    np.full(len(top_k), query_id),
                    ids[rows[top_k]],
                    distances[top_k],
                    hamming,
                ]
            )
    return pa.table(
        [np.concatenate(part) for part in zip(*results)],
        names=["query_id", "vec_id", "score", "hamming"],
    )
