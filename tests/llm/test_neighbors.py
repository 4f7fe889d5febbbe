"""Test that probing finds every code within the Hamming radius and that nearest-neighbor search has high recall."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.frames import create_small_dataframe
from riskloom.llm import neighbors
from riskloom.llm.neighbors import (
    SubstringTables,
    build_index,
    calibrate_radius,
    nearest_neighbors,
)
from riskloom.llm.queries import embedding_neighbors
from tests.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list, ids: np.ndarray, vectors: np.ndarray, query_stride: int
) -> float:
    hits = []
    for query_index in np.flatnonzero(ids % query_stride == 0):
        distances = dict(
            zip(
                ids.tolist(),
                np.linalg.norm(vectors - vectors[query_index], axis=1).tolist(),
            )
        )
        del distances[ids[query_index]]
        top_k = sorted(
            (row for row in results if row.query_id == ids[query_index]),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(
            [distances[row.vec_id] for row in top_k], rel=1e-12
        )
        hits += [
            vec_id in {row.vec_id for row in top_k}
            for vec_id in sorted(distances, key=distances.get)[:10]
        ]
    return np.mean(hits)


@pytest.mark.parametrize("rows", [1, 300, 5_000])
def test_probing_retrieves_exactly_the_codes_within_the_radius(rows):
    rng = np.random.default_rng(rows)
    codes = np.packbits(rng.random((rows, 64)) < rng.random((rows, 1))).view(
        np.uint64
    ) ^ np.uint64(0xA5 << 56)
    tables = SubstringTables(codes)
    for radius in (0, 1, 3, 7, 12, 29, 64):
        for code in codes[:5]:
            assert np.array_equal(
                tables.within(code, radius),
                np.flatnonzero(np.bitwise_count(codes ^ code) <= radius),
            )


def test_recall_on_provided_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            embedding_neighbors(spark, medium_dir).collect(),
            table["vec_id"].to_numpy(),
            vectors,
            100,
        )
        >= 0.9
    )


def test_clustered_vectors_need_only_a_small_radius(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(6)
    vectors = (
        5
        + rng.normal(size=(60, 96)).repeat(50, axis=0)
        + 0.2 * rng.normal(size=(3_000, 96))
    )
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(df, sample_vectors=500)
    radius = calibrate_radius(index, 10)
    results = nearest_neighbors(
        index, df.filter("vec_id % 50 = 0"), 10, radius
    ).collect()
    assert index.size == 3_000 and radius <= 10
    assert compute_recall(results, np.arange(3_000), vectors, 50) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (9, [1, 2]),
        (3, [2, 1]),
        (5, [1, 1]),
        (7, [-2, -3]),
        (None, [1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    df = create_small_dataframe(
        spark,
        rows + [(100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
        SCHEMA,
    )
    df = df.selectExpr("*", "1 AS vector", "2 AS code", "3 AS rank")
    results = nearest_neighbors(
        build_index(df), df.filter("vec_id % 100 = 0"), 10, radius=0
    ).drop("hamming")
    assert_same_rows(
        results, [(0, 1, 5, 0.0), (0, 2, 3, 1.0), (0, 3, 9, 1.0), (0, 4, 7, 5.0)]
    )
