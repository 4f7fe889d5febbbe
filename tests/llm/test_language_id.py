"""Test cross parsing against a naive substring search, and language identification on held-out documents."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.language_id import (
    SEGMENT_BYTES,
    count_phrases,
    identify_languages,
    filter_by_language,
    train_language_automata,
    build_suffix_automaton,
    texts_to_symbols,
)
from riskloom.llm.queries import document_languages
from riskloom.llm.sampling import bounded_sample
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

SYLLABLES = {"aa": "ka lo mi nu pe ra", "bb": "sch ung ein ver keit ö"}
TRAINING_TEXTS = {
    lang: generate_text(1, 2_000, syllables) for lang, syllables in SYLLABLES.items()
}


@pytest.fixture(scope="module")
def automata(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] * 2
    rows += [(2, "unlabelled", None), (3, None, "cc"), (4, "42", "dd")]
    return train_language_automata(documents(spark, rows, "lang string"))


def normalise_text(text: str) -> bytes:
    return texts_to_symbols(pa.array([text]))[0].tobytes()


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text)
            and end % SEGMENT_BYTES
            and text[start : end + 1] in reference
        ):
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=5))
def test_suffix_automaton_accepts_exactly_the_substrings(reference, candidate):
    transitions = build_suffix_automaton(reference.encode())
    state = 0
    for symbol in candidate.encode():
        state = None if state is None else transitions[state].get(symbol)
    assert (state is not None) == (candidate in reference)
    assert len(transitions) <= 2 * len(reference) + 1


def test_phrase_counts_match_naive_search(automata):
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [
        generate_text(2, 400, SYLLABLES["aa"]),
        "k" * (SEGMENT_BYTES - 2),
    ]
    assert [automaton.lang for automaton in automata] == ["aa", "bb"]
    expected = [
        [
            count_greedy_phrases(normalise_text(text), normalise_text(reference))
            for text in texts
        ]
        for reference in TRAINING_TEXTS.values()
    ]
    assert (
        count_phrases(*texts_to_symbols(pa.array(texts)), automata).tolist() == expected
    )


def test_identification_handles_edge_cases_and_uses_full_text(spark, automata):
    mostly_bb_text = (
        generate_text(3, 3_000, SYLLABLES["aa"])
        + " "
        + generate_text(4, 9_000, SYLLABLES["bb"])
    )
    predictions = collect_by_id(
        identify_languages(
            documents(spark, enumerate([*EDGE_CASE_TEXTS, mostly_bb_text])), automata
        )
    )
    assert [tuple(predictions[doc_id])[1:3] for doc_id in range(4)] == [
        ("und", 0.0)
    ] * 4
    assert all(
        row.lang_pred in TRAINING_TEXTS and 0.5 <= row.score <= 1
        for doc_id, row in predictions.items()
        if doc_id >= 4
    )
    assert predictions[len(EDGE_CASE_TEXTS)].lang_pred == "bb"


def test_ties_resolve_to_first_language(spark, automata):
    tied_automata = [automata[0], automata[0]._replace(lang="zz")]
    assert identify_languages(documents(spark, [(1, "kalo")]), tied_automata).first()[
        1:3
    ] == ("aa", 0.5)


def test_language_filter_returns_matching_rows_unchanged(spark, automata):
    aa_text, bb_text = (
        generate_text(5, 30, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents(
        spark,
        [
            (1, aa_text),
            (1, aa_text),
            (None, bb_text),
            (3, None),
            (4, "12"),
            (5, "другой язык"),
        ],
    )
    rows = docs.collect()
    assert filter_by_language(docs, automata).collect() == rows[:3]
    assert filter_by_language(docs, automata, wanted=["bb"]).collect() == rows[2:3]
    assert filter_by_language(docs, []).collect() == [*rows[:3], rows[5]]


def test_invalid_bytes_are_replaced(spark, automata):
    docs = spark.sql("SELECT 1 AS doc_id, 'kalo mira ' || string(X'FFC3') AS text")
    assert identify_languages(docs, automata).first().lang_pred == "aa"


def test_held_out_accuracy(spark, medium_dir):
    predictions = collect_by_id(document_languages(spark, medium_dir))
    docs = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pylist()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("int(id > 2) AS kind", "id % 3000 AS value")
    sample = sorted(bounded_sample(df, 20, per="kind").collect())
    assert [row.kind for row in sample] == [0] * 3 + [1] * 20
    assert sample == sorted(bounded_sample(df.repartition(3), 20, per="kind").collect())
