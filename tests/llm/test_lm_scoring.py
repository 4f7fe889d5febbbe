"""Test losses against reference target and background bigram models, and the ranking of held-out documents."""

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean

from riskloom.llm.lm_scoring import (
    MAX_TOKEN_BYTES,
    PRIOR_TOKENS,
    cross_entropy_difference,
)
from riskloom.llm.queries import language_model_scores
from riskloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    documents,
    generate_text,
)

TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\x00-\x20]+")


def reference_losses(rows: list[tuple]) -> list[tuple]:
    tokenized = [
        (TOKEN_PATTERN.findall((text or "").lower().encode()), bool(is_target))
        for _, text, is_target in rows
    ]
    counts = Counter(token for tokens, _ in tokenized for token in tokens)
    vocab = {
        token
        for token, count in counts.items()
        if count >= 2 and len(token) <= MAX_TOKEN_BYTES
    }
    doc_bigrams = [
        list(pairwise([b"", *(t if t in vocab else None for t in tokens), b""]))
        for tokens, _ in tokenized
    ]
    target_bigrams = [
        bigram
        for bigrams, (_, is_target) in zip(doc_bigrams, tokenized)
        if is_target
        for bigram in bigrams
    ]

    def fit_model(train_bigrams: list[tuple]):
        bigram_counts = Counter(train_bigrams)
        unigram_counts = Counter(token for _, token in train_bigrams)
        scale = len(target_bigrams) / len(train_bigrams)

        def token_loss(context, token, leave_out: int) -> float:
            unigram_prob = (scale * (unigram_counts[token] - leave_out) + 1) / (
                scale * (len(train_bigrams) - leave_out) + len(vocab) + 2
            )
            smoothed_count = (
                scale * (bigram_counts[context, token] - leave_out)
                + PRIOR_TOKENS * unigram_prob
            )
            return -math.log2(
                smoothed_count
                / (scale * (unigram_counts[context] - leave_out) + PRIOR_TOKENS)
            )

        return lambda bigrams, leave_out: fmean(
            token_loss(*bigram, leave_out) for bigram in bigrams
        )

    target_loss = fit_model(target_bigrams)
    background_loss = fit_model(
        [bigram for bigrams in doc_bigrams for bigram in bigrams]
    )
    losses = [
        (target_loss(bigrams, is_target), background_loss(bigrams, 1))
        for bigrams, (_, is_target) in zip(doc_bigrams, tokenized)
    ]
    return [
        (row[0], len(bigrams), *loss, loss[0] - loss[1])
        for row, bigrams, loss in zip(rows, doc_bigrams, losses)
    ]


def test_losses_match_reference_implementation(spark):
    texts = [generate_text(i, i) + ".!" * (i % 3) for i in range(120)]
    texts += [text for text in EDGE_CASE_TEXTS if text and "İ" not in text]
    rows = [(i, text, [True, False, None][i % 3]) for i, text in enumerate(texts)]
    rows += [
        rows[30],
        rows[31],
        (None, None, True),
        (None, "", False),
        (7, "y" * 99 + " " + "y" * 99, True),
    ]
    scores = cross_entropy_difference(
        documents(spark, rows, "wanted boolean"), "wanted", block_tokens=4_000
    )
    assert_same_rows(scores, reference_losses(rows))


def test_vocabulary_includes_word_seen_twice_in_millions_of_tokens(spark):
    # Add synthetic filler so that each rare word in the last rows is less than a millionth of the corpus.
    rows = [(i, "a b c " * 35_000, False) for i in range(20)]
    rows += [
        (20, "a b c a c", True),
        (21, "rare pair once", False),
        (22, "rare pair", False),
        (23, "odd one", False),
    ]
    scores = cross_entropy_difference(
        documents(spark, rows, "wanted boolean"), "wanted"
    )
    assert_same_rows(scores, reference_losses(rows))


def test_scores_are_zero_without_target_documents(spark, data_with):
    scores = language_model_scores(
        spark, data_with(documents=make_document_rows(["a b a", None, "b"]), labels=[])
    )
    assert [row.score for row in scores.collect()] == [0.0] * 3


def test_held_out_high_quality_documents_score_below_low_quality(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    )
    scores = collect_by_id(
        cross_entropy_difference(docs, "quality = 1 AND doc_id % 2 = 0")
    )
    held_out = (
        docs.filter("quality IS NOT NULL AND doc_id % 2 = 1")
        .select("doc_id", "quality")
        .collect()
    )
    bad_scores, good_scores = (
        [scores[row.doc_id].score for row in held_out if row.quality == label]
        for label in (0, 1)
    )
    assert fmean(good < bad for good in good_scores for bad in bad_scores) > 0.95
