"""Test that bin packing matches brute force and that documents round-trip through packed sequences."""

import math
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.errors import InputError
from riskloom.frames import create_small_dataframe
from riskloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    minimum_slack_bins,
    pack_pieces,
)
from riskloom.llm.queries import packed_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
)


def as_bytes(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *starts, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == starts and end <= capacity
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_starts_with_longest_piece_and_has_minimum_slack(lengths):
    remaining = sorted(lengths)
    for bin_lengths in minimum_slack_bins(lengths, 20):
        *others, longest = remaining
        sums = (
            longest + sum(subset)
            for size in range(len(remaining))
            for subset in combinations(others, size)
        )
        assert bin_lengths[0] == longest and sum(bin_lengths) == max(
            total for total in sums if total <= 20
        )
        for length in bin_lengths:
            remaining.remove(length)
    assert not remaining


def test_pieces_cover_every_document(spark, data_with, library_ids):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *(" a" * size for size in (1_022, 1_023, 1_024, 2_047))]
    )
    expected = []
    for row in rows:
        token_ids = [*library_ids(row["text"]), 2]
        boundaries = sorted({0, *range(len(token_ids), 0, -1_024)})
        for i, (start, stop) in enumerate(pairwise(boundaries)):
            expected.append(
                (
                    row["doc_id"],
                    i,
                    start,
                    stop - start,
                    zlib.crc32(as_bytes(token_ids[start:stop])),
                )
            )
    pieces = packed_pieces(spark, data_with(documents=rows)).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    validate_and_count_sequences(pieces, 1_024)


def test_sharded_packing_is_near_optimal_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [min(256, 1 + int(rng.expovariate(1 / 80))) for _ in range(6_000)] + [
        37
    ] * 3_000
    pieces = create_small_dataframe(
        spark,
        [(length, "x", "y") for length in lengths],
        "length int, shard string, offset string",
    )
    packed = pack_pieces(pieces, 256, shard_pieces=2_000).collect()
    assert Counter((piece.length, piece.shard) for piece in packed) == Counter(
        (length, "x") for length in lengths
    )
    assert validate_and_count_sequences(packed, 256) <= 1.01 * math.ceil(
        sum(lengths) / 256
    )


def test_documents_round_trip_through_sequences(spark, tokenizer, library_ids):
    rows = [(i, generate_text(i, i % 9)) for i in range(40)] + [
        (7, generate_text(7, 7)),
        (None, None),
    ]
    packed = pack_pieces(
        split_into_pieces(documents(spark, rows), tokenizer, 64, end_id=0), 64
    )
    unpacked = Counter(
        (doc_id, bytes(sequence.token_ids[4 * start : 4 * stop]))
        for sequence in assemble_sequences(packed).collect()
        for doc_id, (start, stop) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, 64]), strict=True
        )
    )
    assert unpacked == Counter(
        (doc_id, as_bytes([*library_ids(text), 0])) for doc_id, text in rows
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(0,), (None,), (9,), (8,)], "length int"), 8
        )


def test_only_lengths_are_sorted_and_sent_to_python(spark, capsys):
    packed = pack_pieces(
        spark.range(50).selectExpr("1 + id % 8 AS length", "string(id) AS payload"), 8
    )
    packed.explain()
    plan_nodes = re.findall(r"(?:InArrow|Sort) .*", capsys.readouterr().out)
    assert plan_nodes and not any("payload" in node for node in plan_nodes)
    assert {(int(row.payload), row.length) for row in packed.collect()} == {
        (i, 1 + i % 8) for i in range(50)
    }


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"length": [1], "batch_bytes": [batch.nbytes]})
            for batch in batches
        )

    texts = spark.range(0, 300, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batches = pack_pieces(
        texts.mapInArrow(get_batch_sizes, "length bigint, batch_bytes bigint"), 8
    ).collect()
    assert max(row.batch_bytes for row in batches) < 8 * 2**20
