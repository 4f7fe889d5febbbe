"""Pack documents into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Only documents longer than a sequence are split. Each sequence starts with the longest remaining piece; a bitset
subset-sum solver then selects the pieces that fill it best, and they are removed from the pool. Pieces are hash
partitioned into shards of bounded size, each with the corpus's length distribution, and shards are packed in
parallel. Packing uses only the lengths; the resulting placements are joined back to the pieces.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import InputError
from riskloom.frames import aggregate, unique_column_name
from riskloom.functions.sql import quoted
from riskloom.llm.batches import SMALL_BATCH_CONF, unflatten_bytes, lengths_to_offsets
from riskloom.llm.texts import VALID_UTF8_TEXT
from riskloom.llm.tokenizer import Tokenizer
from riskloom.workspace import materialize_to_parquet, session_settings

PIECES_PER_SHARD = 16_384

_SLACK_FRACTIONS = (1 / 512, 1 / 128, 1 / 64, 1 / 16, 1 / 8)
_PIECE_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"
_PLACEMENT_SCHEMA = "own_id bigint, sequence_id bigint, offset bigint"


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity`; only the first may be shorter.

    Returns ``doc_id``, a 0-based ``piece`` index, the ``start`` token offset in the document, the ``length`` and
    the ``token_ids`` as little-endian uint32 values. An empty text yields one piece containing only `end_id`.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice, token_ids, offsets in tokenizer.encode(batch["text"]):
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(piece_counts)[doc_indices]
                )
                ends = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                starts = np.maximum(ends - capacity, 0)
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                pieces = {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "token_ids": unflatten_bytes(
                        terminated_ids, lengths_to_offsets(ends - starts), pa.binary()
                    ),
                }
                yield pa.record_batch(pieces)

    texts = docs.selectExpr("doc_id", f"{VALID_UTF8_TEXT} AS text")
    return texts.mapInArrow(
        split_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack rows by ``length``, adding or overwriting ``sequence_id`` and the contiguous ``offset`` within it.

    Other columns are passed through, so drop any that aren't needed first. Full-length pieces are not shuffled.
    Every row, including each duplicate, is assigned exactly once, and rows of equal length in input order.
    Raises `InputError` if a length is null or outside 1 to `capacity`. Sequence ids are unique but not consecutive.
    """
    # Each piece starts in its own sequence; a multi-piece sequence reuses the id of its first piece.
    defaults = {"sequence_id": F.monotonically_increasing_id(), "offset": F.expr("0L")}
    with session_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        stored = materialize_to_parquet(pieces.withColumns(defaults))
    count_exprs = (
        f"count_if(length < {capacity})",
        f"count(*) - count_if(length BETWEEN 1 AND {capacity})",
    )
    short_count, invalid_count = stored.selectExpr(*count_exprs).first()
    if invalid_count:
        raise InputError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        piece_ids = shard["sequence_id"].to_numpy()
        sequence_ids, offsets = _place(shard["length"].to_numpy(), piece_ids, capacity)
        return pa.table(
            {"own_id": piece_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    shards = max(1, math.ceil(short_count / shard_pieces))
    temp_col = unique_column_name(stored, "place")
    short_pieces = stored.filter(f"length < {capacity}")
    lengths = short_pieces.selectExpr(
        "sequence_id", "length", f"pmod(hash(sequence_id), {shards}) AS shard"
    )
    placements = (
        lengths.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    placements = placements.selectExpr(
        "own_id AS sequence_id", f"struct(sequence_id, offset) AS {temp_col}"
    )
    # Use a shuffle hash join to avoid sorting the pieces; each task holds only one shard's worth of placements.
    placements = placements.repartition(shards, "sequence_id").hint("shuffle_hash")
    packed = short_pieces.repartition(shards, "sequence_id").join(
        placements, "sequence_id"
    )
    packed = packed.withColumns(
        {name: F.col(temp_col)[name] for name in defaults}
    ).select(*map(quoted, stored.columns))
    return packed.unionByName(stored.filter(f"length = {capacity}"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` for attention masks."""
    aggregations = {
        "parts": "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    }
    return aggregate(packed, ["sequence_id"], aggregations).selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (joined, part) -> concat(joined, part)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Run `minimum_slack_bins`, retrying with more slack while the best bin count exceeds the lower bound.

    Filling every bin as tightly as possible can use up short pieces that would later fill larger gaps.
    """
    best = list(minimum_slack_bins(lengths, capacity))
    for fraction in _SLACK_FRACTIONS:
        if len(best) > math.ceil(sum(lengths) / capacity):
            best = min(
                best,
                list(minimum_slack_bins(lengths, capacity, int(fraction * capacity))),
                key=len,
            )
    return best


def minimum_slack_bins(
    lengths: Sequence[int], capacity: int, slack: int = 0
) -> Iterator[list[int]]:
    """Yield each bin's lengths: the longest remaining one plus the subset that best fills the bin, within `slack`."""
    remaining = Counter(lengths)
    available = sorted(remaining)
    while available:
        longest = available[-1]
        remaining[longest] -= 1
        bin_lengths = [
            longest,
            *_fullest_subset(available, remaining, capacity - longest, slack),
        ]
        remaining[longest] += 1
        # Reuse this combination, since it stays the best until one of its lengths runs out.
        needed = Counter(bin_lengths)
        repeats = min(remaining[length] // count for length, count in needed.items())
        for length, count in needed.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                available.remove(length)
        yield from [bin_lengths] * repeats


def _fullest_subset(
    available: Sequence[int], remaining: Mapping[int, int], capacity: int, slack: int
) -> list[int]:
    """Solve subset sum (bit n of `sums` marks n as reachable), trying long pieces first to save short ones for gaps."""
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(available[: bisect_right(available, capacity)]):
        for _ in range(min(remaining[length], capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> max(capacity - slack, 1):
            break
    total, subset = sums.bit_length() - 1, []
    for length, previous_sums in reversed(steps):
        if not (previous_sums >> total) & 1:
            subset.append(length)
            total -= length
    return subset


def _place(lengths: np.ndarray, piece_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Pack one shard and return a (2, n) array of each piece's sequence id and offset."""
    bins = pack_bins(lengths.tolist(), capacity)
    slot_lengths = np.concatenate(bins)
    sizes = [len(bin_lengths) for bin_lengths in bins]
    first_slots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    starts = lengths_to_offsets(slot_lengths)[:-1]
    slot_to_piece = np.empty(len(lengths), np.intp)
    slot_to_piece[np.argsort(slot_lengths, kind="stable")] = np.lexsort(
        (piece_ids, lengths)
    )
    placements = np.empty((2, len(lengths)), np.int64)
    placements[:, slot_to_piece] = (
        piece_ids[slot_to_piece[first_slots]],
        starts - starts[first_slots],
    )
    return placements
