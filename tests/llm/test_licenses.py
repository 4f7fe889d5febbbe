"""Test exact matching of license names and fuzzy matching of license notices."""

import random
import re
from itertools import combinations, product

import pytest

from riskloom.errors import InputError
from riskloom.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from riskloom.llm.licenses import find_licenses
from riskloom.llm.queries import license_report
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    documents,
    generate_text,
)


def test_license_names_match_naive_search(spark, data_with):
    rng = random.Random(5)
    parts = [
        "MIT",
        "license",
        "License",
        "apache",
        "General Public",
        "public",
        "x",
        "mité",
        "LİCENSE",
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice(" \n_-\u00a0") for _ in range(num_parts))
        for num_parts in range(80)
    ]
    rows = make_document_rows(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "mit license " * 3_000,
            generate_text(1, 50_000) + " the MIT License",
        ]
    )
    report = collect_by_id(license_report(spark, data_with(documents=rows)))
    assert len(report) == len(rows)
    for row in rows:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (row["text"] or "").encode().lower())
        matches = {
            position: template.label
            for template in NAME_TEMPLATES
            for phrase in [template.text.encode().split()]
            for position in range(len(words))
            if words[position : position + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        bounds = min(matches, default=None), max(matches, default=None)
        assert report[row["doc_id"]][1:] == (
            len(words),
            len(matches),
            *bounds,
            labels,
            labels,
            float(bool(matches)),
        )


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark, data_with):
    chars = [
        *map(chr, range(0x101)),
        *"\u0130\u212a\u2028\ud7ff\ue000\ufffd\uffff\U00010000\U0010ffff",
    ]
    rows = make_document_rows(f"MIT{char}license" for char in chars)
    delimiter_flags = [char.isascii() and not char.isalnum() for char in chars]
    report = (
        license_report(spark, data_with(documents=rows)).orderBy("doc_id").collect()
    )
    assert [(row.n_words, row.n_base) for row in report] == [
        (2, 1) if is_delimiter else (1, 0) for is_delimiter in delimiter_flags
    ]


def test_word_regex_avoids_negated_character_class(spark, data_with, capsys):
    license_report(
        spark, data_with(documents=make_document_rows([NOTICE_TEMPLATES[3].text]))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "regexp_extract_all" in plan and "[^" not in plan


def test_report_counts_words_per_row_and_matches_per_id(spark, data_with):
    texts = [
        "MIT License",
        "MIT License",
        "no such words",
        None,
        "",
        "the Apache License",
        "...",
        "mit",
    ]
    rows = make_document_rows(texts, doc_id=[1, 1, 1, 2, 3, None, None, 4])
    report = license_report(spark, data_with(documents=rows)).select(
        "doc_id", "n_words", "n_base", "labels"
    )
    duplicate_id_rows = [
        (1, 2, 1, "mit"),
        (1, 2, 1, "mit"),
        (1, 3, 1, "mit"),
        (None, 3, 1, "apache"),
        (None, 0, 1, "apache"),
    ]
    assert_same_rows(
        report, [*duplicate_id_rows, (2, 0, 0, ""), (3, 0, 0, ""), (4, 1, 0, "")]
    )


def test_notice_matching_extends_base_labels(spark, data_with):
    edited_notice = NOTICE_TEMPLATES[3].text.replace(
        "binary forms", "compiled binary form"
    )
    rows = make_document_rows(
        [
            f"Apache License. {edited_notice}. Licensed under CC BY-NC 4.0.",
            edited_notice,
        ]
    )
    combined, notice_only = (
        license_report(spark, data_with(documents=rows)).orderBy("doc_id").collect()
    )
    assert (combined.n_base, combined.base_labels, combined.labels, combined.score) == (
        1,
        "apache",
        "apache,bsd,cc-by-nc",
        1.0,
    )
    assert (
        notice_only.n_base,
        notice_only.first_word,
        notice_only.labels,
        notice_only.score,
    ) == (0, None, "bsd", pytest.approx(1 - 2 / 21))


def test_matches_only_within_edit_tolerance(spark):
    words = [f"w{i}" for i in range(30)]
    variants = {
        1: ["before", *words, "between", *words],
        2: words[:10] + ["one", "two"] + words[10:20] + words[21:],
        3: words[2:15] + ["other"] + words[16:],
        4: words[:20],
        5: words[15:] + words[:15],
        6: [
            word
            for start in (5, 0, 15, 10, 25, 20)
            for word in words[start : start + 5]
        ],
        None: words,
    }
    docs = documents(
        spark, [(doc_id, " ".join(variant)) for doc_id, variant in variants.items()] * 2
    )
    matches = find_licenses(docs, [Template("own", " ".join(words), 0.2)]).drop(
        "template_no", "label"
    )
    assert_same_rows(
        matches,
        [
            (1, 1, 31, 1.0),
            (1, 32, 62, 1.0),
            (2, 0, 31, 0.9),
            (3, 0, 28, 0.9),
            (None, 0, 30, 1.0),
        ],
    )


def reference_edit_distance(template_words: list[str], words: list[str]) -> int:
    """Return the minimum edit distance between the template and any contiguous span of `words`."""
    distances = []
    for start in range(len(words)):
        costs = list(range(len(template_words) + 1))
        for word in words[start:]:
            prev_costs, costs = costs, [costs[0] + 1]
            for i, template_word in enumerate(template_words):
                costs.append(
                    min(
                        costs[i] + 1,
                        prev_costs[i + 1] + 1,
                        prev_costs[i] + (template_word != word),
                    )
                )
            distances.append(costs[-1])
    return min(distances)


@pytest.mark.parametrize("shuffled", [False, True], ids=["broadcast", "shuffled"])
def test_edited_notice_scores_match_reference_edit_distance(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("nothing_is_small")
    template_words = re.findall("[a-z]+", NOTICE_TEMPLATES[3].text.lower())
    variants = []
    # Build synthetic variants by substituting, deleting or inserting a word at each selected position.
    for positions in [
        *combinations([1, 3, 7, 13, 17, 19], 2),
        (3, 7, 11, 15),
        (1, 3, 5, 7, 9),
    ]:
        for edit_types in product(range(3), repeat=len(positions)):
            words = list(template_words)
            for position, edit_type in zip(
                reversed(positions), edit_types, strict=True
            ):
                words[position : position + 1] = [
                    ["other"],
                    [],
                    ["added", words[position]],
                ][edit_type]
            variants.append(["before"] * 6 + words + ["after"] * 6)
    distances = [reference_edit_distance(template_words, words) for words in variants]
    matches = find_licenses(
        documents(spark, enumerate(map(" ".join, variants))), [NOTICE_TEMPLATES[3]]
    )
    assert_same_rows(
        matches.select("doc_id", "score"),
        [
            (i, 1 - distance / 21)
            for i, distance in enumerate(distances)
            if distance <= 4
        ],
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(InputError, match="each have a word"):
        find_licenses(documents(spark, []), [Template("none", "...")])
