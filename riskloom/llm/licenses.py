"""License detection by diagonal voting, as used in sequence alignment (Pearson and Lipman 1988).

Each word n-gram is hashed and joined to its positions in the templates. A hit votes for its diagonal: the word
offset at which the template would start. Insertions and deletions shift the diagonal slightly, so nearby diagonals
are merged. A template that allows no edits matches where all its n-grams vote for the same diagonal. Other candidate
spans with enough votes are joined back to their text and verified by word-level edit distance. Documents are
therefore read twice, and shuffled only if the candidate spans are too large to broadcast.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.frames import aggregate, broadcast_if_small, create_small_dataframe
from riskloom.functions.sql import literals, number_array
from riskloom.llm.license_templates import TEMPLATES, Template
from riskloom.llm.texts import VALID_UTF8_TEXT, lower_ascii
from riskloom.workspace import materialize_to_parquet

GRAM_WORDS = 4
MAX_TEMPLATE_WORDS = 1_000_000

# Java matches this character class many times faster than the equivalent negated class of separator ranges.
_WORD_PATTERN = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"
_WORD_BYTES_PATTERN = rb"[A-Za-z0-9\x80-\xFF]+"
_WORDS = f"regexp_extract_all({lower_ascii('text')}, r'{_WORD_PATTERN}', 0) AS words"

# Number of words scanned per text. The pattern also matches uppercase letters, so no lowercasing is needed.
SCANNED_WORD_COUNT = f"bigint(regexp_count(coalesce(text, ''), r'{_WORD_PATTERN}'))"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``template_no``, ``label``, ``start_word``, ``end_word`` and ``score``.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Offsets are zero-based and
    the end is exclusive. The score is 1 minus the edit distance per template word. A template with zero tolerance
    matches at every exact occurrence, including overlapping ones. Rows are searched independently, and spans are
    deduplicated per id (including null), so duplicate rows add no matches.
    """
    template_words = [
        [
            word.decode()
            for word in re.findall(_WORD_BYTES_PATTERN, t.text.encode().lower())
        ]
        for t in templates
    ]
    if (
        not (template_words and all(template_words))
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise InputError(
            f"Templates must each have a word, and {MAX_TEMPLATE_WORDS} words at most in all"
        )
    max_edits = [
        int(template.tolerance * len(words))
        for template, words in zip(templates, template_words, strict=True)
    ]
    # At least one n-gram of this size is unaffected by the allowed edits. Documents are hashed for at most two sizes.
    intact_sizes = [
        max(1, len(words) // (edits + 1))
        for words, edits in zip(template_words, max_edits, strict=True)
    ]
    ngram_sizes = [
        gram_words if size >= gram_words else min(intact_sizes) for size in intact_sizes
    ]
    # Each edit invalidates at most n of the n-grams.
    min_votes = [
        len(words) + 1 - n * (edits + 1)
        for words, n, edits in zip(template_words, ngram_sizes, max_edits, strict=True)
    ]
    length_sql, max_edits_sql, min_votes_sql = (
        f"{number_array(v, 'int')}[template_no]"
        for v in (map(len, template_words), max_edits, min_votes)
    )

    texts = docs.selectExpr(
        "doc_id", "xxhash64(doc_id, text) AS version", f"{VALID_UTF8_TEXT} AS text"
    )
    spans = _merge_diagonals(
        _count_diagonal_votes(texts, template_words, ngram_sizes), max_edits_sql
    ).filter(f"votes >= {min_votes_sql}")
    spans = spans.selectExpr(
        "*",
        "greatest(low, 0) AS start_word",
        f"least(high + {length_sql}, n_words) AS end_word",
    )
    spans = materialize_to_parquet(spans)

    keys = ["doc_id", "template_no", "start_word", "end_word"]
    exact_matches = spans.filter(f"{max_edits_sql} = 0").selectExpr(*keys, "0 AS edits")
    fuzzy_matches = _verify_spans(
        texts, spans.filter(f"{max_edits_sql} > 0"), template_words, max_edits_sql
    ).select(*keys, "edits")
    return aggregate(
        exact_matches.union(fuzzy_matches), keys, {"edits": "min(edits)"}
    ).selectExpr(
        "doc_id",
        "template_no",
        f"array({literals(template.label for template in templates)})[template_no] AS label",
        "bigint(start_word)",
        "bigint(end_word)",
        f"1 - edits / {length_sql} AS score",
    )


def _count_diagonal_votes(
    texts: DataFrame,
    template_words: Sequence[Sequence[str]],
    ngram_sizes: Sequence[int],
) -> DataFrame:
    """Count votes per text, template and diagonal, with at most one vote per template position."""

    def ngram_hash_sql(words_col: str, position_col: str, n: int) -> str:
        return f"xxhash64({n}, {', '.join(f'get({words_col}, {position_col} + {offset})' for offset in range(n))})"

    distinct_sizes = sorted(set(ngram_sizes))
    rows = [
        (template_no, words, n)
        for template_no, (words, n) in enumerate(
            zip(template_words, ngram_sizes, strict=True)
        )
    ]
    hash_cases = " ".join(
        f"WHEN {n} THEN {ngram_hash_sql('wording', 'slot', n)}" for n in distinct_sizes
    )
    template_index = (
        create_small_dataframe(
            texts.sparkSession,
            rows,
            "template_no int, wording array<string>, width int",
        )
        .selectExpr("*", "explode(sequence(0, size(wording) - width)) AS slot")
        .selectExpr(
            "template_no",
            "slot",
            "slice(wording, slot + 1, width) AS run",
            f"CASE width {hash_cases} END gram",
        )
    )
    ngrams = (
        texts.selectExpr("doc_id", "version", _WORDS)
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            "*",
            f"explode(array({', '.join(ngram_hash_sql('words', 'place', n) for n in distinct_sizes)})) AS gram",
        )
    )
    # Use null-safe equality: with plain equality, Spark would infer a filter on the words and tokenize each text twice.
    hits = ngrams.join(F.broadcast(template_index), "gram").filter(
        "slice(words, place + 1, size(run)) <=> run"
    )
    hits = hits.selectExpr("*", "place - slot AS diagonal", "size(words) AS n_words")
    aggregations = {"n_words": "max(n_words)", "votes": "size(collect_set(slot))"}
    return aggregate(
        hits, ["doc_id", "version", "template_no", "diagonal"], aggregations
    )


def _merge_diagonals(diagonals: DataFrame, max_gap_sql: str) -> DataFrame:
    """Merge consecutive diagonals at most `max_gap_sql` apart into ranges from ``low`` to ``high``."""
    window = "OVER (PARTITION BY doc_id, version, template_no ORDER BY diagonal)"
    with_range_starts = diagonals.selectExpr(
        "*",
        f"IF(diagonal - lag(diagonal) {window} <= {max_gap_sql}, NULL, diagonal) AS opening",
    )
    return aggregate(
        with_range_starts.selectExpr("*", f"max(opening) {window} AS low"),
        ["doc_id", "version", "template_no", "low"],
        {"high": "max(diagonal)", "n_words": "max(n_words)", "votes": "sum(votes)"},
    )


def _verify_spans(
    texts: DataFrame,
    spans: DataFrame,
    template_words: Sequence[Sequence[str]],
    max_edits_sql: str,
) -> DataFrame:
    """Keep the materialized spans whose edit distance to their template, ``edits``, is at most `max_edits_sql`."""

    def compute_edit_distances(template_nos: pa.Array, excerpts: pa.Array) -> pa.Array:
        pairs = zip(template_nos.to_pylist(), excerpts, strict=True)
        return pa.array(
            [
                _substring_edit_distance(
                    template_words[i], np.array(words.as_py(), object)
                )
                for i, words in pairs
            ],
            pa.int32(),
        )

    spans_by_text = aggregate(
        spans,
        ["version"],
        {"spans": "collect_list(struct(template_no, start_word, end_word))"},
    )
    candidate_docs = texts.join(
        broadcast_if_small(spans_by_text), "version"
    ).selectExpr("doc_id", "spans", _WORDS)
    # Pad the span, since insertions before the first hit or after the last can extend the match beyond it.
    start_sql = f"greatest(start_word - {max_edits_sql}, 0)"
    excerpt_sql = f"slice(words, {start_sql} + 1, end_word + {max_edits_sql} - {start_sql}) AS stretch"
    candidates = candidate_docs.selectExpr(
        "doc_id", "words", "inline(spans)"
    ).selectExpr("* EXCEPT (words)", excerpt_sql)
    edit_distance_udf = F.arrow_udf(compute_edit_distances, "int").asNondeterministic()
    return candidates.withColumn(
        "edits", edit_distance_udf("template_no", "stretch")
    ).filter(f"edits <= {max_edits_sql}")


def _substring_edit_distance(pattern: Sequence[str], span: np.ndarray) -> int:
    """Return the minimum word-level edit distance between `pattern` and any substring of `span` (Sellers 1980)."""
    positions = np.arange(len(span) + 1)
    costs = np.zeros_like(positions)
    for word in pattern:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (span != word))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())
