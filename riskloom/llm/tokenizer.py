"""Tokenization on executors, using the tokenizers library for ``.json`` files and sentencepiece for ``.model``."""

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from importlib.metadata import version
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from riskloom.errors import InputError
from riskloom.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    chunk_by_bytes,
    release_memory,
    flatten_texts,
    translate_bytes,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_PORTION_BYTES = 6 * 2**20
_MEMORY_BYTES = 16 * 2**20
_KEPT_SHARE = 0.7
_USE_DECAY = 0.9
_TEXTS_AT_ONCE = 32
_WORDS_PER_RUN = 128
_CLAUSE_MARKS = ".,;:!?"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[FOLDER_VARIABLE], name)


class Tokenizer:
    """Encodes text to the same token ids as the underlying library, without special tokens, truncation or padding.

    The tokenizer file is read on the driver and broadcast, so executors don't need a local copy.
    `digest` is a hash of the file contents and the library version.
    """

    def __init__(self, spark: SparkSession, path: str):
        library = _LIBRARIES.get(Path(path).suffix)
        if library is None:
            raise InputError(
                f"A tokenizer file ends in {' or '.join(_LIBRARIES)}, unlike {path}"
            )
        content = Path(path).read_bytes()
        self.digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        loaded = (
            _load_json(content)
            if library == "tokenizers"
            else (SentencePieceProcessor(model_proto=content), None)
        )
        # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        cache = {
            "words": pa.array([], pa.string()),
            "ids": pa.array([], pa.list_(pa.uint32())),
            "uses": np.empty(0),
        }
        self._shared = spark.sparkContext.broadcast((*loaded, cache))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode texts in chunks on an executor, yielding each chunk's slice, flattened token ids and offsets."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, token_bytes, cache = self._shared.value
        for chunk in chunk_by_bytes(texts, _PORTION_BYTES):
            distinct = texts[chunk].dictionary_encode(null_encoding="encode")
            if token_bytes is None:
                encoded = _encode(model, distinct.dictionary)
            else:
                encoded = _encode_by_word(
                    model, token_bytes, cache, distinct.dictionary
                )
            if len(distinct.dictionary) < len(distinct):
                encoded = _gather_token_ids(*encoded, distinct.indices)
            yield chunk, *encoded
        release_memory()


def _load_json(content: bytes) -> tuple[tokenizers.Tokenizer, np.ndarray | None]:
    """Return the tokenizer and, if it supports per-word encoding, the byte length of each token by id."""
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    spec = json.loads(model.to_str())
    if not _supports_per_word_encoding(spec):
        return model, None
    lengths = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    return model, np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _supports_per_word_encoding(spec: dict) -> bool:
    """Check for plain byte-level BPE in which no token, including added tokens, crosses a word boundary."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and not any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token[key]
            for token in spec["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        )
        and all(
            set(token["content"]).isdisjoint(f" \n{_CLAUSE_MARKS}")
            for token in spec["added_tokens"]
        )
    )


def _encode(
    model: tokenizers.Tokenizer | SentencePieceProcessor, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    def encode_batch(batch: Sequence[str]) -> list[list[int]]:
        if isinstance(model, SentencePieceProcessor):
            return model.encode(list(batch), num_threads=1)
        return [
            encoding.ids
            for encoding in model.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    encoded = chain.from_iterable(
        map(encode_batch, batched(texts.to_pylist(), _TEXTS_AT_ONCE))
    )
    id_arrays = [np.array(ids, np.uint32) for ids in encoded]
    return np.concatenate([np.empty(0, np.uint32), *id_arrays]), lengths_to_offsets(
        [len(ids) for ids in id_arrays]
    )


def _encode_by_word(
    model: tokenizers.Tokenizer, token_bytes: np.ndarray, cache: dict, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as `_encode`, but much faster, by encoding only distinct words missing from `cache`."""
    data, offsets = flatten_texts(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = unflatten_bytes(data, word_offsets).dictionary_encode()

    # Look up the cached words in the chunk's words, not the reverse, to build the smaller hash table.
    matches = pc.index_in(cache["words"], words.dictionary)
    cache_indices = np.full(len(words.dictionary), -1)
    cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    is_new = cache_indices < 0
    cache_indices[is_new] = len(cache["words"]) + np.arange(is_new.sum())
    new_words = words.dictionary.filter(is_new)
    word_ids = pa.concat_arrays(
        [cache["ids"], _encode_words(model, token_bytes, new_words)]
    )
    _update_word_cache(
        cache, pa.concat_arrays([cache["words"], new_words]), word_ids, cache_indices
    )

    ids, word_starts = _gather_token_ids(
        *flatten_lists(word_ids.take(cache_indices)), words.indices
    )
    return ids, word_starts.take(
        np.searchsorted(word_offsets, offsets.astype(np.int32))
    )


def _update_word_cache(
    cache: dict, words: pa.Array, ids: pa.ListArray, used_indices: np.ndarray
) -> None:
    """Update the cache and its use counts. On overflow, evict the least frequently used words and decay the counts."""
    use_counts = np.pad(cache["uses"], (0, len(words) - len(cache["uses"])))
    use_counts[used_indices] += 1
    if words.nbytes + ids.nbytes > _MEMORY_BYTES:
        sizes = (
            pc.binary_length(words).to_numpy()
            + 4 * pc.list_value_length(ids).to_numpy()
            + 8
        )
        order = np.argsort(-use_counts, kind="stable")
        retained = order[sizes.take(order).cumsum() <= _KEPT_SHARE * _MEMORY_BYTES]
        words = words.take(retained)
        ids = ids.take(retained)
        use_counts = _USE_DECAY * use_counts.take(retained)
    cache.update(words=words, ids=ids, uses=use_counts)


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened id lists at `indices` and their offsets. Arrow copies bytes much faster than lists."""
    _, byte_offsets, data = (
        unflatten_bytes(ids, offsets, pa.binary()).take(indices).buffers()
    )
    offsets = np.frombuffer(byte_offsets, np.int32, len(indices) + 1) // np.int64(
        ids.itemsize
    )
    return np.frombuffer(data or b"", ids.dtype, offsets[-1]), offsets


def _encode_words(
    model: tokenizers.Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Return each word's token ids. Per-word calls are slow, so concatenate words that the library will re-split."""
    word_bytes, offsets = flatten_texts(words)
    is_run_boundary = ~_find_word_boundaries(word_bytes)[offsets]
    is_run_boundary[::_WORDS_PER_RUN] = True
    ids = _encode(model, unflatten_bytes(word_bytes, offsets[is_run_boundary]))[0]
    return unflatten_lists(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where text can be split without changing its byte-level pre-tokenization.

    Splitting is safe between a visible character and a space or line feed, between an ASCII letter and
    clause-ending punctuation, and after a single line feed between visible characters.
    """
    visible = (data > 0x20) & (data < 0x7F)
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = visible | np.r_[False, is_two_byte_lead[:-1]]
    line_feed = data == 0x0A
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (line_feed[1:] | (data[1:] == 0x20))
    is_boundary[1:-1] |= _is_one_of(data[:-1], ascii_letters) & _is_one_of(
        data[1:], _CLAUSE_MARKS
    )
    is_boundary[2:-1] |= (
        ends_visible[:-2] & line_feed[1:-1] & (visible[2:] | is_two_byte_lead[2:])
    )
    return is_boundary


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return translate_bytes(
        data, bytes(chr(byte) in characters for byte in range(256))
    ).view(bool)
