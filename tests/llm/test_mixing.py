"""Test that source mixing matches a full sort of each source and that targets follow the weights."""

import math
from collections import Counter, defaultdict

import pytest

from riskloom.frames import create_small_dataframe
from riskloom.llm.mixing import SEED, assign_cyclic_weights, mix_sources, explode_epochs
from riskloom.llm.queries import source_mix
from riskloom.llm.sampling import hash_to_uniform
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    documents,
    generate_text,
)


def reference_mixing_targets(
    sizes: dict, weights: dict, total_share: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_targets_and_sampled_word_counts_match_reference(spark, data_with):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(i, 1 + i % 50 * (1 + i % 7 % 3)) for i in range(400)),
    ]
    rows = make_document_rows(texts, source=["b", None, "B", "é", "😀", "\uffff", "b"])
    rows.append({"doc_id": 9_999, "text": None, "source": "wordless"})
    mixed = collect_by_id(source_mix(spark, data_with(documents=rows)))

    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        result = mixed[row["doc_id"]]
        assert result.size == len(
            (row["text"] or "").encode().split()
        ) and result.taken in (0, result.size, 2 * result.size)
        sizes[row["source"]] += result.size
        sampled_words[row["source"]] += result.taken
    weights = dict(
        zip(
            ["B", "b", "wordless", "é", "\uffff", "😀", None],
            [3, 1, 2, 3, 1, 2, 3],
            strict=True,
        )
    )
    targets = reference_mixing_targets(sizes, weights, 1.5, 2)
    for result in mixed.values():
        assert (result.source_size, result.target) == (
            sizes[result.source],
            pytest.approx(targets[result.source]),
        )
    assert all(
        abs(sampled_words[source] - targets[source])
        <= max(result.size for result in mixed.values()) / 2
        for source in sizes
    )


def test_weighted_sampling_matches_full_sort_and_favours_quality(
    spark, nothing_is_small
):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "string(least(id % 10, 2)) AS source",
        "1 + id % 13 AS tokens",
        "IF(id % 7 < 3, 5, 1) AS grade",
        f"{hash_to_uniform(f'xxhash64(id, {SEED})')} AS draw",
    )
    weights = create_small_dataframe(
        spark, [("0", 1.0), ("1", 9.0), ("2", 2.0)], "source string, weight double"
    )
    mixed = mix_sources(
        docs, weights, total_share=0.7, max_epochs=2.5, size="tokens", quality="grade"
    ).collect()

    cumulative_sizes = Counter()
    copies = defaultdict(list)
    for row in sorted(mixed, key=lambda row: -math.log(row.draw) / row.grade):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        cumulative_sizes[row.source] += row.size
        copies[row.source, row.grade].append(row.copies)
    assert {row.target / row.source_size for row in mixed if row.source == "1"} == {2.5}
    assert sum(copies["2", 5]) > 2 * sum(copies["2", 1])


def test_handles_duplicate_rows_invalid_quality_and_unweighted_sources(spark):
    rows = [(1, "a b", "kept", 1.0)] * 2 + [
        (None, "c d e f", "kept", math.inf),
        (4, "", "kept", 1.0),
    ]
    rows += [
        (doc_id, "g h", "kept", quality)
        for doc_id, quality in ((5, None), (6, math.nan), (7, -1.0))
    ] + [(8, "i j", "other", 1.0)]
    docs = documents(spark, rows, "source string, grade double")
    weights = assign_cyclic_weights(docs.filter("source = 'kept'"), [1])
    sampled_rows = explode_epochs(
        mix_sources(docs, weights, total_share=0.5, quality="grade")
    ).collect()
    assert Counter(
        (row.doc_id, row.epoch, row.plan, row["a.b"]) for row in sampled_rows
    ) == {
        (1, 1, "untouched", "untouched"): 2,
        (None, 1, "untouched", "untouched"): 1,
    }
