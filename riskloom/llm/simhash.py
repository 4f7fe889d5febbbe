"""Near-duplicate detection with SimHash (Charikar 2002) and covering locality-sensitive hashing (Pagh 2016).

Distinct fingerprints are bucketed under each mask of a covering family. For any pair within the Hamming radius,
some mask excludes all the differing bits, so there are no false negatives. Oversized buckets are split rather than
truncated: their members agree on the mask's bits, so they are rebucketed with a covering family of the other bits.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.frames import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    create_small_dataframe,
    unique_column_name,
)
from riskloom.functions.sql import number_array, quoted
from riskloom.llm.batches import SMALL_BATCH_CONF, rebatch_by_key
from riskloom.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from riskloom.workspace import checkpoint, materialize_to_parquet, session_settings

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_SIZE = 1_024

_SEED = 42
_REFINED_MASKS_SCHEMA = "mask bigint, masks array<bigint>"
_SHINGLES_PER_CHUNK = 65_535


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: a bit is set if it is set in the XXH64 of over half the word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(fingerprints, "bigint")(F.expr("binary(text)"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 16-digit hex ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints are connected if at most `radius` bits differ; texts with no words get no special treatment.
    ``component_id`` is null if every id in the component is null. `bucket_size` only affects performance.
    """
    groups = _assign_components(docs, shingle_words, radius, bucket_size)
    return groups.selectExpr(
        "doc_id", "lower(lpad(hex(node), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, choosing the smallest id (nulls last)."""
    key, node, root = (
        unique_column_name(docs, name) for name in ("key", "node", "root")
    )
    join_key = F.struct(F.col("doc_id").alias("id"))
    groups = _assign_components(docs, shingle_words, radius, bucket_size)
    groups = groups.select(
        join_key.alias("key"),
        "node",
        "root",
        F.expr("doc_id <=> component_id AS leads"),
    )
    id_stats = aggregate(
        groups, ["key"], {"leads": "bool_or(leads)", "rows": "count(*)"}
    )
    flagged_ids = checkpoint(
        id_stats.filter("rows > 1 OR NOT leads").selectExpr(f"key AS {key}", "leads")
    )
    keyed = docs.withColumn(key, join_key)
    columns = [quoted(name) for name in docs.columns]
    unique_docs = keyed.join(
        broadcast_if_small(flagged_ids.select(key)), key, "left_anti"
    ).select(columns)
    if not (dup_ids := flagged_ids.filter("leads").select(key)).count():
        return unique_docs

    # A duplicate id does not identify which row to keep, so recompute the fingerprints of those rows.
    canonical = checkpoint(
        groups.filter("leads")
        .drop("leads")
        .toDF(key, node, root)
        .distinct()
        .join(dup_ids, key)
    )
    candidates = keyed.join(broadcast_if_small(dup_ids), key, "left_semi").withColumn(
        node, simhash(shingle_words)
    )
    deduplicated = (
        candidates.dropDuplicates([key, node])
        .join(canonical, [key, node])
        .dropDuplicates([root])
    )
    return unique_docs.union(deduplicated.select(columns))


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return star edges over the distinct ``node`` fingerprints with the connectivity of all pairs within `radius`."""

    def to_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_buckets(*columns, radius) for columns in rebatch_by_key(batches, 2)
        )

    buckets = _assign_buckets(nodes, radius, max(bucket_size, 2**radius)).select(
        "mask", "bucket", "node"
    )
    return (
        buckets.repartition("mask", "bucket")
        .sortWithinPartitions("bucket", "mask")
        .mapInArrow(to_edges, EDGE_SCHEMA)
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending `base_mask`, such that any `radius` other bits all lie outside one mask.

    Each free bit is assigned a binary vector of length ``radius + 1``. Each non-zero vector defines a mask of the bits
    whose vectors are not orthogonal to it. For any `radius` vectors, some non-zero vector is orthogonal to them all.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    return [
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, fingerprint as ``node``, and its component's ``root`` node and ``component_id``."""
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        fingerprints = materialize_to_parquet(
            docs.select("doc_id", simhash(shingle_words).alias("node"))
        )
    nodes = checkpoint(
        aggregate(
            fingerprints, ["node"], {"first_id": "min(doc_id)", "rows": "count(*)"}
        )
    )
    roots = connected_components(find_near_duplicate_edges(nodes, radius, bucket_size))
    # Most documents are singletons and need no entry in the lookup table.
    roots = roots.union(roots.selectExpr("root", "root").distinct())
    members = nodes.join(roots, "node", "left").filter("rows > 1 OR root IS NOT NULL")
    members = checkpoint(
        members.selectExpr("node", "first_id", "nvl(root, node) AS root")
    )
    component_ids = checkpoint(
        aggregate(members, ["root"], {"component_id": "min(first_id)"})
    )
    component_lookup = lookup_join(
        members.drop("first_id"), component_ids, ["root"], ["node"]
    )
    return lookup_join(fingerprints, component_lookup, ["node"], ["doc_id"]).selectExpr(
        "doc_id",
        "node",
        "nvl(root, node) AS root",
        "nvl(component_id, doc_id) AS component_id",
    )


def _assign_buckets(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Bucket nodes under each ``mask``, splitting any ``bucket`` over `bucket_size`. Each level halves the free bits."""
    spark = nodes.sparkSession
    keys = ["mask", "bucket"]
    members = nodes.selectExpr(
        "node", f"{number_array(covering_masks(radius), 'bigint')} AS masks"
    )
    result = None
    while True:
        bucketed = members.selectExpr("node", "explode(masks) AS mask").selectExpr(
            "mask", "node & mask AS bucket", "node"
        )
        bucketed = bucketed if result is None else bucketed.distinct()
        oversized = checkpoint(
            bucketed.groupBy(keys).count().filter(f"count > {bucket_size}").select(keys)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        within_limit = (
            lookup_join(bucketed, oversized, keys, ["node"], "left_anti")
            if masks
            else bucketed
        )
        result = within_limit if result is None else result.union(within_limit)
        if not masks:
            return result
        refined = create_small_dataframe(
            spark,
            [(mask, covering_masks(radius, mask)) for mask in masks],
            _REFINED_MASKS_SCHEMA,
        )
        members = checkpoint(
            lookup_join(bucketed, oversized, keys, ["node"], "left_semi")
        )
        members = lookup_join(members, refined, ["mask"], ["node"])


def _link_buckets(
    masks: np.ndarray, buckets: np.ndarray, nodes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return star edges for same-bucket pairs within `radius`, comparing one row offset at a time in all buckets."""
    starts = np.flatnonzero(
        np.r_[True, (masks[1:] != masks[:-1]) | (buckets[1:] != buckets[:-1]), True]
    )
    rows = np.arange(len(nodes))
    bits = nodes.view(np.uint64)
    remaining_in_bucket = np.repeat(starts[1:], np.diff(starts)) - rows - 1
    pairs = [np.empty((2, 0), np.intp)]
    for offset in range(1, remaining_in_bucket.max() + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        pairs.append([matches, matches + offset])
    return to_star_edges(*nodes[np.hstack(pairs)])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
