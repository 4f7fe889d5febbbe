"""Token IDs and counts match the tokenizer library, and the cache is reused and append-only."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.errors import InputError
from riskloom.llm import tokenizer as tokenizing
from riskloom.llm.batches import chunk_by_bytes
from riskloom.llm.queries import TOKENIZER_FILE, token_counts
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokenizer import Tokenizer, tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
)

FRAGMENTS = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\x85", "\u3000", "\x1c"]
FRAGMENTS += ["a", "The", "é", "×", "'s", "'", "1", "!", ".", ",", ".\n", "日", "😀"]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|", "endoftext|>"])
    | st.text(max_size=2)
).map("".join)


def encode_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    encoded = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in encoded
        for start, stop in pairwise(offsets)
    ]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(TEXTS, max_size=6))
def test_deduplicated_word_encoding_matches_library_ids(tokenizer, library_ids, texts):
    assert encode_token_ids(tokenizer, texts) == [library_ids(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text(max_size=9)), st.integers(1, 20))
def test_chunks_cover_all_texts_in_order(texts, max_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in chunk_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(chunks) and sum(chunks, []) == texts


def test_supports_huggingface_and_sentencepiece_and_rejects_unknown_formats(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    hf_path = tokenizer_path("word_bpe_49k.json")
    sp_path = tokenizer_path("piece_bpe_32k.model")
    encodings = tokenizers.Tokenizer.from_file(hf_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_token_ids(Tokenizer(spark, hf_path), texts) == [
        encoding.ids for encoding in encodings
    ]
    assert encode_token_ids(Tokenizer(spark, sp_path), texts) == SentencePieceProcessor(
        model_file=sp_path
    ).encode(texts)
    with pytest.raises(InputError, match="ends in"):
        Tokenizer(spark, "vocabulary.txt")


def test_counts_every_document_without_truncation(spark, data_with, library_ids):
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:5],
            generate_text(1, 2_000),
            " a" * 1_024,
            " a" * 1_025,
        ]
    )
    counts = [
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            len(library_ids(row["text"])),
        )
        for row in rows
    ]
    assert_same_rows(
        token_counts(spark, data_with(documents=rows)),
        [(*row, row[2] > 1_024) for row in counts],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tokenizer, tmp_path, nothing_is_small
):
    documents_df = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "a b"), (None, None), (None, "c")]
    )
    expected = [(1, 3, 2), (1, 3, 2), (2, 3, 2), (None, 0, 0), (None, 1, 1)]
    assert_same_rows(
        count_tokens(documents_df, tokenizer, str(tmp_path / "real")), expected
    )
    partition_dir = f"tokenizer={tokenizer.digest}"
    entries = pq.read_table(tmp_path / "real" / partition_dir, partitioning=None)
    assert len(entries) == 3

    # Seed a cache with deliberately wrong counts to identify cache hits.
    fake_cache_dir = tmp_path / "forged" / partition_dir
    fake_cache_dir.mkdir(parents=True)
    pq.write_table(
        entries.set_column(1, "n_tokens", pa.array([99] * 3)),
        fake_cache_dir / "entries.parquet",
    )
    counts_df = count_tokens(
        documents(spark, [(7, "a b"), (8, "d e f")]),
        tokenizer,
        str(fake_cache_dir.parent),
    )
    assert_same_rows(counts_df, [(7, 3, 99), (8, 5, 3)])
    assert len(pq.read_table(fake_cache_dir)) == 4


def test_truncation_config_changes_digest_but_not_token_ids(spark, tokenizer, tmp_path):
    config = json.loads(Path(tokenizer_path(TOKENIZER_FILE)).read_text())
    config["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "changed.json").write_text(json.dumps(config))
    modified_tokenizer = Tokenizer(spark, str(tmp_path / "changed.json"))
    assert modified_tokenizer.digest != tokenizer.digest
    assert encode_token_ids(modified_tokenizer, ["a b c d"]) == encode_token_ids(
        tokenizer, ["a b c d"]
    )


def test_full_word_cache_admits_newly_frequent_words(spark, library_ids, monkeypatch):
    cache_misses = []
    encode_words = tokenizing._encode_words

    def spy_encode_words(model, token_bytes, words):
        cache_misses.extend(words.to_pylist())
        return encode_words(model, token_bytes, words)

    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2_000)
    monkeypatch.setattr(tokenizing, "_encode_words", spy_encode_words)
    fresh_tokenizer = Tokenizer(spark, tokenizer_path(TOKENIZER_FILE))
    for i in range(60):
        text = "".join(f" rare{i}x{j}" for j in range(5)) + " latecomer" * (i >= 30)
        assert encode_token_ids(fresh_tokenizer, [text, "", text]) == [
            library_ids(text),
            [],
            library_ids(text),
        ]
    assert cache_misses.count(" latecomer") == 1
