"""SimHash fingerprints and clusters match an all-pairs comparison, regardless of bucket skew."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from riskloom.frames import create_small_dataframe
from riskloom.llm.batches import rebatch_by_key
from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.queries import near_duplicates
from riskloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
)
from riskloom.workspace import session_settings
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= 3 and left not in components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, -(2**11)])
def test_masks_cover_all_differences_within_hamming_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask & fixed == fixed != mask for mask in masks
    )
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert not all(mask & sum(bits) for mask in masks)


def test_near_duplicate_clusters_match_brute_force(spark, data_with):
    similar_texts = [
        f"{generate_text(i % 5, 300)} {generate_text(100 + i, i % 6)}"
        for i in range(60)
    ]
    rows = make_document_rows(
        [*similar_texts, *EDGE_CASE_TEXTS, "two\twords", "école École"]
    )
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    components = reference_connected_components(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values())) - 20
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicates(spark, data_with(documents=rows)), expected)


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(2)
    centre = rng.randrange(-(2**63), 0)
    nodes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(2, 6)))
        for _ in range(400)
    }
    edges_df = find_near_duplicate_edges(
        create_small_dataframe(spark, [(node,) for node in nodes], "node long"),
        bucket_size=8,
    )
    roots = reference_connected_components({node: node for node in nodes})
    assert 1 < len(set(roots.values())) < len(nodes) / 2
    assert_same_rows(
        connected_components(edges_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_path_and_star_graphs_converge_across_batches(spark, nothing_is_small):
    path = random.Random(3).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (900, leaf) for leaf in range(100, 200)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = dict(
            connected_components(
                create_small_dataframe(spark, edges, EDGE_SCHEMA)
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 900], 100
    )


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3], "value": range(8)}).to_batches(
        2
    )
    assert [keys.tolist() for keys, _ in rebatch_by_key(iter(batches), 1)] == [
        [1, 1, 1, 1, 1],
        [2],
        [3, 3],
    ]


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d, text_e = (generate_text(i, 500) for i in range(5))
    unique_rows = [
        (1, text_a),
        (5, text_b),
        (5, text_c),
        (None, text_d),
        (None, text_e),
        (8, None),
    ]
    duplicates = [
        (1, text_a),
        (1, text_a + " more"),
        (2, text_a.upper()),
        (None, text_b),
        (None, text_d),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, unique_rows + duplicates))
    assert_same_rows(
        deduplicated_df.drop("text"), documents(spark, unique_rows).drop("text")
    )
