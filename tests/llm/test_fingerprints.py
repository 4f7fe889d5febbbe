"""Test that signatures map one-to-one to lexicon subsets and that similarity decreases with edit size."""

import math
from collections import Counter
from itertools import combinations
from statistics import fmean
from unittest.mock import patch

import regex
import xxhash

from riskloom.frames import lookup_join
from riskloom.llm.fingerprints import (
    NUM_HASH_FAMILIES,
    NUM_HALVINGS,
    build_lexicon,
    fingerprint_documents,
    signature_similarity,
)
from riskloom.llm.queries import document_fingerprints
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    documents,
    generate_text,
)


def hash_terms(text: str | None) -> set[int]:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return {xxhash.xxh64_intdigest(word.encode(), 42) for word in words}


def get_term_subsets(terms: set[int], family: int) -> list[frozenset]:
    subsets = []
    for step in range(NUM_HALVINGS + 1):
        subsets += [frozenset(terms)] if terms else []
        terms = {
            term
            for term in terms
            if not term >> (64 // NUM_HASH_FAMILIES * family + step) % 64 & 1
        }
    return subsets


def test_signatures_map_one_to_one_to_lexicon_subsets(spark, nothing_is_small):
    texts = [generate_text(i, 60) for i in range(30)]
    texts += [
        " ".join(reversed(texts[0].upper().split())) + " hapax!",
        texts[1][:-40],
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts))
    idf_range = (math.log(4), math.log(30))
    doc_freqs = Counter(term for text in texts for term in hash_terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if idf_range[0] <= math.log(len(texts) / count) <= idf_range[1]
    }

    lexicon = build_lexicon(docs, idf_range)
    assert {row.term % 2**64 for row in lexicon.collect()} == lexicon_terms
    fingerprints = collect_by_id(fingerprint_documents(docs, lexicon))
    pairs = {
        pair
        for i, text in enumerate(texts)
        if hash_terms(text) & lexicon_terms
        for family in range(NUM_HASH_FAMILIES)
        for pair in zip(
            get_term_subsets(hash_terms(text) & lexicon_terms, family),
            fingerprints[i].signatures[family],
            strict=True,
        )
    }
    assert (
        len(pairs)
        == len({subset for subset, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    assert (
        fingerprints[30].fingerprint
        == fingerprints[0].fingerprint
        != fingerprints[1].fingerprint
    )


def test_documents_without_lexicon_terms_match_only_duplicates(spark):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "one"), (3, "one"), (4, "One!"), (None, "two")]
    )
    fingerprints = collect_by_id(
        fingerprint_documents(docs, build_lexicon(docs, (8.0, 9.0)), carried=["a.b"])
    )
    matches = {
        pair
        for pair in combinations([1, 2, 3, 4, None], 2)
        if len({fingerprints[doc_id].fingerprint for doc_id in pair}) == 1
    }
    assert matches == {(1, 2), (3, 4)}
    assert {row["a.b"] for row in fingerprints.values()} == {"untouched"}


def test_terms_are_deduplicated_per_row_before_lookup_join(spark):
    docs = documents(
        spark,
        [
            (1, "again And AGAIN " * 500),
            (1, "and and"),
            (None, "one"),
            (2, None),
            (3, ""),
        ],
    )
    with patch(
        "riskloom.llm.fingerprints.lookup_join", wraps=lookup_join
    ) as lookup_spy:
        fingerprint_documents(docs, build_lexicon(docs, (0.0, 9.0)))
    terms = lookup_spy.call_args.args[0]
    assert dict(terms.groupBy("doc_id").count().collect()) == {
        1: 3,
        None: 1,
        2: 1,
        3: 1,
    }


def test_repeated_words_affect_fingerprint_only_without_lexicon_terms(spark):
    lexicon = build_lexicon(documents(spark, [(0, "listed")]), (0.0, 9.0))
    rows = [
        (1, "listed"),
        (2, "other listed Listed other"),
        (2, None),
        (3, "other"),
        (None, "other other"),
    ]
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_id(
            fingerprint_documents(documents(spark, rows), lexicon)
        ).items()
    }
    assert (
        fingerprints[1] == fingerprints[2]
        and len({fingerprints[2], fingerprints[3], fingerprints[None]}) == 3
    )


def test_hot_key_rows_merge_into_one_document_regardless_of_order(spark):
    texts = [generate_text(i, 60) for i in range(10)]
    lexicon = build_lexicon(documents(spark, enumerate(texts)))
    hot_key_rows = [(0, texts[0]), (0, texts[1])] * 500
    rows = [
        *hot_key_rows,
        (1, f"{texts[0]} {texts[1]}"),
        (2, "unlisted"),
        (2, "unheard"),
    ]
    first, second = (
        {
            doc_id: row.fingerprint
            for doc_id, row in collect_by_id(
                fingerprint_documents(documents(spark, input_rows), lexicon)
            ).items()
        }
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and first[0] == first[1] != first[2]


def test_query_fingerprints_each_row_with_duplicate_and_null_ids(spark, data_with):
    texts = [generate_text(i, 60) for i in range(12)]
    ids = [None, 4, 4, 9]
    unique_id_rows, duplicate_id_rows = (
        document_fingerprints(
            spark, data_with(documents=make_document_rows(texts, doc_id=doc_ids))
        ).collect()
        for doc_ids in (range(12), ids)
    )
    expected = Counter((ids[row.doc_id % 4], row.fingerprint) for row in unique_id_rows)
    assert (
        Counter((row.doc_id, row.fingerprint) for row in duplicate_id_rows) == expected
    )


def test_similarity_decreases_with_edit_size(spark):
    edit_sizes = (0, 10, 100, 400)
    rows = [
        (i, f"{generate_text(i, 400 - size)} {generate_text(1_000 + i, size)}", size)
        for i in range(40)
        for size in edit_sizes
    ]
    docs = documents(spark, rows, "cut int")
    fingerprints = fingerprint_documents(
        docs, build_lexicon(docs), keys=["doc_id", "cut"]
    )
    with_original = fingerprints.selectExpr(
        "*", "first(signatures) OVER (PARTITION BY doc_id ORDER BY cut) AS original"
    )
    similarities = with_original.selectExpr(
        "cut", f"{signature_similarity('signatures', 'original')} AS near"
    ).collect()
    no_edit, small_edit, quarter_edit, full_edit = (
        fmean(row.near for row in similarities if row.cut == size)
        for size in edit_sizes
    )
    assert (
        no_edit == 1
        and small_edit > 0.85
        and 0.4 < quarter_edit < 0.7
        and full_edit < 0.1
    )
