"""Document scoring by cross-entropy difference (Moore and Lewis 2010).

Two bigram models are trained: a target model on the target documents and a background model on all documents. To be
comparable, they share a vocabulary and smoothing, and the background counts are scaled to the target corpus size. A
document resembles the target if its per-token loss is low under the target model relative to the background model.

The vocabulary and bigram counts grow with the corpus, so they are sharded and never collected on one node. Documents
are hash-partitioned into blocks. Each block sends its distinct tokens to their shards and receives their ranks and
counts. It then sends its distinct bigrams with their local counts and receives the global counts. Each exchange thus
shuffles a token or bigram once per block, regardless of its frequency.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.frames import aggregate
from riskloom.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    lengths_to_offsets,
    chunk_by_bytes,
    flatten_texts,
    translate_bytes,
)
from riskloom.llm.repeats import with_occurrence_index
from riskloom.llm.texts import VALID_UTF8_TEXT
from riskloom.workspace import materialize_to_parquet

MIN_COUNT = 2
PRIOR_TOKENS = 500.0
BLOCK_TOKENS = 1_500_000
MAX_TOKEN_BYTES = 64

_CORPORA = ("target", "background")
_PORTION_BYTES = 4 * 2**20
_SPACE, _WORD, _SIGN = range(3)
_KINDS = bytes(
    _SPACE if byte <= 32 else _WORD if byte > 127 or chr(byte).isalnum() else _SIGN
    for byte in range(256)
)

_IS_KNOWN = f"(length(token) = 0 OR background >= {MIN_COUNT} AND length(token) <= {MAX_TOKEN_BYTES})"

_TOKEN_REQUEST_SCHEMA = "block bigint, shard bigint, tokens binary"
_TOKEN_REPLY_SCHEMA = (
    "block bigint, shard bigint, ranks binary, target binary, background binary"
)
_BIGRAM_REQUEST_SCHEMA = (
    "block bigint, shard bigint, bigrams binary, target binary, background binary"
)
_BIGRAM_REPLY_SCHEMA = "block bigint, shard bigint, target binary, background binary"
_SCORE_SCHEMA = "n_tokens bigint, target_loss double, background_loss double"


class _CorpusTotals(NamedTuple):
    """The vocabulary size (including the unknown token) and the total and unknown token counts per corpus."""

    size: int
    tokens: dict[str, int]
    unknown: dict[str, int]


class _ShardLayout(NamedTuple):
    """The number of shards and an exclusive upper bound on token ranks within a shard."""

    shards: int
    ranks: int


def cross_entropy_difference(
    docs: DataFrame,
    is_target: str = "is_target",
    *,
    prior_tokens: float = PRIOR_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and their difference, ``score``, per row.

    `is_target` is a SQL predicate for the target rows; null counts as false. To use a separate target corpus, union
    it in. Losses are in bits per token, and a lower score is closer to the target. Tokens are lowercased runs of
    alphanumerics or of punctuation, plus an end-of-document token, so an empty text has one token.

    The vocabulary holds every token of up to `MAX_TOKEN_BYTES` that occurs at least `MIN_COUNT` times, regardless of
    corpus size; all others map to a single unknown token. Bigram probabilities are smoothed with an add-one unigram
    prior of weight `prior_tokens`. Counts are leave-one-out, since otherwise the score would mostly reflect which
    rows were marked as targets. Without target rows, every score is 0. Duplicate rows are each counted and scored,
    and are distributed across blocks like any other rows.
    """
    texts = docs.selectExpr(
        "doc_id",
        f"{VALID_UTF8_TEXT} AS text",
        f"coalesce(boolean({is_target}), false) AS is_target",
    )
    vocabulary, totals = _build_vocabulary(texts)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(totals.tokens["background"] / block_tokens))
    by_shard = vocabulary.selectExpr(
        "*", f"crc32(token) % {num_blocks} AS shard"
    ).groupBy("shard")
    layout = _ShardLayout(
        num_blocks, by_shard.count().selectExpr("nvl(max(count), 0) + 1").first()[0]
    )

    texts_with_block = with_occurrence_index(texts).selectExpr(
        *texts.columns, f"pmod(xxhash64(doc_id, serial), {num_blocks}) AS block"
    )
    by_block = texts_with_block.groupBy("block")
    token_requests = by_block.applyInArrow(
        lambda block: _token_requests(block, layout), _TOKEN_REQUEST_SCHEMA
    )
    token_replies = (
        token_requests.groupBy("shard")
        .cogroup(by_shard)
        .applyInArrow(_token_replies, _TOKEN_REPLY_SCHEMA)
    )
    blocks_with_ranks = by_block.cogroup(token_replies.drop(*_CORPORA).groupBy("block"))
    bigram_requests = blocks_with_ranks.applyInArrow(
        lambda block, ranks: _bigram_requests(block, ranks, layout),
        _BIGRAM_REQUEST_SCHEMA,
    )
    bigram_replies = bigram_requests.groupBy("shard").applyInArrow(
        _bigram_replies, _BIGRAM_REPLY_SCHEMA
    )
    blocks_with_replies = by_block.cogroup(
        token_replies.unionByName(bigram_replies, allowMissingColumns=True).groupBy(
            "block"
        )
    )
    losses = blocks_with_replies.applyInArrow(
        lambda block, replies: _losses(block, replies, layout, totals, prior_tokens),
        _extend_schema(texts.select("doc_id"), _SCORE_SCHEMA),
    )
    return losses.selectExpr("*", "target_loss - background_loss AS score")


def _build_vocabulary(texts: DataFrame) -> tuple[DataFrame, _CorpusTotals]:
    """Return the materialized vocabulary, with per-corpus counts for each ``token``, and the corpus totals."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, offsets in _tokenize_batches(batches):
            encoded = tokens.dictionary_encode()
            counts = _count_by_corpus(
                encoded.indices.to_numpy(),
                _target_token_mask(rows, offsets),
                len(encoded.dictionary),
            )
            yield pa.record_batch({"token": encoded.dictionary} | counts)

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_tokens, "token binary, target int, background int"
    )
    token_counts = materialize_to_parquet(
        aggregate(
            partial_counts, ["token"], {corpus: f"sum({corpus})" for corpus in _CORPORA}
        )
    )
    aggregations = {
        name: f"struct({', '.join(f'nvl(sum({corpus}) FILTER (WHERE {condition}), 0) AS {corpus}' for corpus in _CORPORA)})"
        for name, condition in (("tokens", "true"), ("unknown", f"NOT {_IS_KNOWN}"))
    }
    token_totals, unknown_totals, num_known = aggregate(
        token_counts, [], aggregations | {"known": f"count_if({_IS_KNOWN})"}
    ).first()
    return token_counts.filter(_IS_KNOWN), _CorpusTotals(
        num_known + 1, token_totals.asDict(), unknown_totals.asDict()
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield chunks of rows with their flattened tokens and row offsets. Each row ends with an empty token."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], _PORTION_BYTES):
            data, offsets = flatten_texts(pc.utf8_lower(batch["text"][chunk]))
            byte_classes = np.append(translate_bytes(data, _KINDS), np.uint8(_SPACE))
            is_boundary = np.r_[True, byte_classes[1:] != byte_classes[:-1]]
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            boundaries = np.insert(
                boundaries, np.searchsorted(boundaries, offsets[1:]), offsets[1:]
            )
            is_end = boundaries[1:] == boundaries[:-1]
            is_token = is_end | (byte_classes[boundaries[:-1]] != _SPACE)
            tokens = unflatten_bytes(data, boundaries, pa.binary()).filter(is_token)
            yield batch[chunk], tokens, np.r_[0, np.flatnonzero(is_end[is_token]) + 1]


def _token_requests(block: pa.Table, layout: _ShardLayout) -> pa.Table:
    """Group the block's distinct tokens into one lookup request per shard."""
    tokens = _distinct_tokens(block, layout)[0]
    return _pack_by_shard(
        block,
        tokens["shard"].to_numpy(),
        {"tokens": tokens["token"].combine_chunks()},
        _join_tokens,
    )


def _token_replies(requests: pa.Table, known: pa.Table) -> pa.Table:
    """Look up each requested token's one-based rank in its shard and its counts; all are 0 for unknown tokens."""
    requested_tokens = pc.split_pattern(requests["tokens"], " ")
    known = known.sort_by("token")
    offsets = lengths_to_offsets(pc.list_value_length(requested_tokens).to_numpy())
    ranks = (
        pc.index_in(pc.list_flatten(requested_tokens), known["token"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    replies = requests.select(["block", "shard"]).append_column(
        "ranks", _pack_integers(ranks, offsets)
    )
    for corpus in _CORPORA:
        replies = replies.append_column(
            corpus, _pack_integers(np.r_[0, known[corpus].to_numpy()][ranks], offsets)
        )
    return replies


def _bigram_requests(
    block: pa.Table, token_replies: pa.Table, layout: _ShardLayout
) -> pa.Table:
    """Group the block's distinct bigrams and their counts into one request per shard."""
    _, ids, offsets = _distinct_tokens(block, layout)
    shard_ids, bigrams, bigram_indices = _distinct_bigrams(
        ids, token_replies.sort_by("shard"), layout
    )
    counts = _count_by_corpus(
        bigram_indices, _target_token_mask(block, offsets), len(bigrams)
    )
    return _pack_by_shard(
        block, shard_ids, {"bigrams": bigrams} | counts, _pack_integers
    )


def _bigram_replies(requests: pa.Table) -> pa.Table:
    """Sum a shard's bigram counts across blocks and return the global counts for each request."""
    bigrams, offsets = _unpack_integers(requests["bigrams"])
    bigram_indices = np.unique(bigrams, return_inverse=True)[1]
    replies = requests.select(["block", "shard"])
    for corpus in _CORPORA:
        totals = np.bincount(
            bigram_indices, _unpack_integers(requests[corpus])[0]
        ).astype(np.int64)
        replies = replies.append_column(
            corpus, _pack_integers(totals[bigram_indices], offsets)
        )
    return replies


def _losses(
    block: pa.Table,
    replies: pa.Table,
    layout: _ShardLayout,
    totals: _CorpusTotals,
    prior_tokens: float,
) -> pa.Table:
    _, ids, offsets = _distinct_tokens(block, layout)
    token_replies = replies.filter(replies["ranks"].is_valid()).sort_by("shard")
    bigram_replies = replies.filter(replies["ranks"].is_null()).sort_by("shard")
    bigram_indices = _distinct_bigrams(ids, token_replies, layout)[2]
    result = {"doc_id": block["doc_id"], "n_tokens": np.diff(offsets)}
    for corpus, held_out in zip(
        _CORPORA, (_target_token_mask(block, offsets), 1), strict=True
    ):
        counts = _unpack_integers(token_replies[corpus])[0]
        total = totals.tokens[corpus]
        unigram_counts = np.where(
            _unpack_integers(token_replies["ranks"])[0] > 0,
            counts,
            totals.unknown[corpus],
        )[ids]
        scale = totals.tokens["target"] / max(total, 1)
        probs = (
            prior_tokens
            * (scale * (unigram_counts - held_out) + 1)
            / (scale * (total - held_out) + totals.size)
        )
        probs += scale * (
            _unpack_integers(bigram_replies[corpus])[0][bigram_indices] - held_out
        )
        probs /= scale * (np.roll(unigram_counts, 1) - held_out) + prior_tokens
        result[f"{corpus}_loss"] = (
            -np.add.reduceat(np.log2(probs), offsets[:-1]) / result["n_tokens"]
        )
    return pa.table(result)


def _distinct_tokens(
    block: pa.Table, layout: _ShardLayout
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's distinct tokens sorted by ``shard`` and ``token``, the inverse indices and the row offsets."""
    _, token_chunks, offsets = zip(*_tokenize_batches(block.to_batches()), strict=True)
    encoded = pa.concat_arrays(token_chunks).dictionary_encode()
    shard_ids = (
        np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        % layout.shards
    )
    tokens = pa.table({"shard": shard_ids, "token": encoded.dictionary})
    order = pc.sort_indices(
        tokens, [(name, "ascending") for name in tokens.column_names]
    ).to_numpy()
    lengths = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    return (
        tokens.take(order),
        _invert_permutation(order)[encoded.indices.to_numpy()],
        lengths_to_offsets(lengths),
    )


def _distinct_bigrams(
    ids: np.ndarray, token_replies: pa.Table, layout: _ShardLayout
) -> tuple[np.ndarray, ...]:
    """Return the shard ids (ascending) and keys of a block's distinct bigrams, and each token's bigram index.

    The context of a document's first token is the end-of-document token. A bigram's shard is the sum of its tokens'
    shards modulo the shard count, so the first token's shard and both ranks form a unique key within that shard.
    The unknown token has rank 0 in shard 0.
    """
    ranks, offsets = _unpack_integers(token_replies["ranks"])
    token_shards = np.repeat(token_replies["shard"].to_numpy(), np.diff(offsets)) * (
        ranks > 0
    )
    ids = np.where(ranks[ids] > 0, ids, ranks.argmin())
    pairs, bigram_indices = np.unique(
        np.roll(ids, 1) * len(ranks) + ids, return_inverse=True
    )
    first, second = np.divmod(pairs, len(ranks))
    bigram_shards = (token_shards[first] + token_shards[second]) % layout.shards
    keys = (token_shards[first] * layout.ranks + ranks[first]) * layout.ranks + ranks[
        second
    ]
    order = np.argsort(bigram_shards, kind="stable")
    return bigram_shards[order], keys[order], _invert_permutation(order)[bigram_indices]


def _pack_by_shard(
    block: pa.Table, shard_ids: np.ndarray, columns: dict, pack: Callable
) -> pa.Table:
    """Return one row per shard, packing its slice of each column into one value. `shard_ids` must be sorted."""
    shards, starts = np.unique(shard_ids, return_index=True)
    keys = {"block": np.full(len(shards), block["block"][0].as_py()), "shard": shards}
    return pa.table(
        keys
        | {
            name: pack(values, np.r_[starts, len(shard_ids)])
            for name, values in columns.items()
        }
    )


def _join_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each slice of tokens with spaces, which never occur inside a token."""
    return pc.binary_join(unflatten_lists(tokens, offsets), b" ")


def _pack_integers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of integers with byte stream split encoding, which compresses well in a shuffle."""
    byte_matrix = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)
    return pa.array(
        [byte_matrix[start:stop].T.tobytes() for start, stop in pairwise(offsets)],
        pa.binary(),
    )


def _unpack_integers(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `_pack_integers` into integers and offsets."""
    byte_matrices = [
        np.frombuffer(buffer, np.uint8).reshape(8, -1) for buffer in packed.to_pylist()
    ]
    return np.hstack(byte_matrices).T.ravel().view("<i8"), lengths_to_offsets(
        [matrix.shape[1] for matrix in byte_matrices]
    )


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def _target_token_mask(
    rows: pa.Table | pa.RecordBatch, offsets: np.ndarray
) -> np.ndarray:
    return np.repeat(rows["is_target"].to_numpy(zero_copy_only=False), np.diff(offsets))


def _count_by_corpus(
    indices: np.ndarray, target_mask: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    indices_by_corpus = zip(_CORPORA, (indices[target_mask], indices), strict=True)
    return {
        corpus: np.bincount(subset, minlength=size).astype(np.int32)
        for corpus, subset in indices_by_corpus
    }


def _extend_schema(frame: DataFrame, columns: str) -> StructType:
    return StructType([*frame.schema, *StructType.fromDDL(columns)])
