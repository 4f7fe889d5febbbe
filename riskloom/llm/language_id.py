"""Language identification by cross parsing (Ziv and Merhav 1993).

Each language has a suffix automaton built from a labelled reference text. A document is parsed greedily, from left
to right, into the longest phrases that occur in that reference. A better-matching language yields longer phrases, so
the language with the fewest phrases is predicted. Prediction is a projection and does not shuffle documents.
"""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.frames import unique_column_name
from riskloom.llm.batches import (
    lengths_to_offsets,
    chunk_by_bytes,
    release_memory,
    flatten_texts,
    translate_bytes,
)
from riskloom.llm.sampling import bounded_sample
from riskloom.llm.texts import VALID_UTF8_TEXT
from riskloom.workspace import checkpoint

UNDETERMINED = "und"
SAMPLE_TEXTS = 128
REFERENCE_BYTES = 65_536
MAX_LANGUAGES = 256

# Text in an unknown script parses into nearly one phrase per byte.
MIN_MEAN_MATCH = 1.5

# Parsing is vectorized over all segments in a batch; phrases cannot cross segment boundaries.
SEGMENT_BYTES = 512

_CHUNK_BYTES = 8 * 2**20
_LETTER = r"\p{L}"
_SPACE, _PADDING = ord(" "), 0
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)

# Approximate cost of encoding a phrase's length, in addition to its position in the reference.
_PHRASE_BITS = 8

_AUTOMATON_SCHEMA = "lang string, reference_bytes long, sources array<int>, symbols array<short>, targets array<int>"
_PREDICTION_SCHEMA = "lang_pred string, score double, mean_match double"


class Automaton(NamedTuple):
    """The transitions of one language's suffix automaton: at most three per byte of its reference text."""

    lang: str
    reference_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def train_language_automata(
    labelled: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    reference_bytes: int = REFERENCE_BYTES,
) -> list[Automaton]:
    """Train one automaton per ``lang``, each in a separate task, from a bounded sample of its ``text``.

    Up to `sample_texts` distinct texts are sampled per language and concatenated into a reference of at most
    `reference_bytes`, shortest first so that no single text dominates. Rows with no label or no letters are ignored.
    """
    valid_df = labelled.selectExpr("string(lang) AS lang", "text").filter(
        f"lang IS NOT NULL AND text RLIKE r'{_LETTER}'"
    )
    cumulative_bytes = "sum(octet_length(text)) OVER (PARTITION BY lang ORDER BY octet_length(text), text)"
    sample = bounded_sample(valid_df, sample_texts, per="lang").selectExpr(
        "*", f"{cumulative_bytes} - octet_length(text) AS start"
    )
    sample = checkpoint(
        sample.filter(f"start < {reference_bytes}").withColumn(
            "text", F.expr(VALID_UTF8_TEXT)
        )
    )
    if (num_languages := sample.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise InputError(
            f"{num_languages} languages are more than the {MAX_LANGUAGES} that one model can hold"
        )

    def build_automaton(texts: pa.Table) -> pa.Table:
        reference = texts_to_symbols(texts.sort_by("start")["text"].combine_chunks())[
            0
        ][:reference_bytes]
        transitions = build_suffix_automaton(reference.tobytes())
        edges = np.array(
            [
                (state, *edge)
                for state, outgoing in enumerate(transitions)
                for edge in outgoing.items()
            ],
            np.int32,
        )
        automaton = (
            texts["lang"][0].as_py(),
            len(reference),
            edges[:, 0],
            edges[:, 1].astype(np.int16),
            edges[:, 2],
        )
        return pa.table([[field] for field in automaton], names=Automaton._fields)

    automata_table = (
        sample.groupBy("lang")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    return [
        Automaton(
            lang.as_py(), size.as_py(), *(np.array(field.values) for field in edges)
        )
        for lang, size, *edges in zip(*automata_table.columns, strict=True)
    ]


def identify_languages(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``mean_match`` (bytes per phrase) for each row.

    The score is the predicted language's softmax probability: each extra phrase makes a language e times less likely.
    Ties are broken by language name. Null texts and texts without letters are labelled ``und`` with a score of 0,
    as are all texts if `automata` is empty.
    """
    return docs.select(
        "doc_id", _prediction_column(docs, automata).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    automata: Sequence[Automaton],
    wanted: Collection[str] | None = None,
    min_score: float = 0.0,
    min_mean_match: float = MIN_MEAN_MATCH,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted`, which defaults to all trained languages.

    Texts without letters are dropped, as are those whose best match is below `min_score` or `min_mean_match`.
    If `automata` is empty, no prediction is possible, so only texts without letters are dropped.
    """
    if not automata:
        return docs.filter(f"text RLIKE r'{_LETTER}'")
    temp_col = unique_column_name(docs, "found")
    prediction = F.col(temp_col)
    wanted = (
        [automaton.lang for automaton in automata] if wanted is None else list(wanted)
    )
    is_accepted = (
        prediction.lang_pred.isin(wanted)
        & (prediction.score >= min_score)
        & (prediction.mean_match >= min_mean_match)
    )
    return (
        docs.withColumn(temp_col, _prediction_column(docs, automata))
        .filter(is_accepted)
        .drop(temp_col)
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the minimal suffix automaton, with start state 0 (Blumer 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = suffix_links[last]
                state = suffix_links[state]
    return transitions


def texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded UTF-8 bytes and offsets, collapsing runs of ASCII non-letters to one space."""
    data, offsets = flatten_texts(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    symbols = translate_bytes(data, _LETTER_TRANSLATION_TABLE)
    is_extra_space = np.r_[False, (symbols[1:] == _SPACE) & (symbols[:-1] == _SPACE)]
    is_extra_space[offsets[:-1]] = False
    return symbols[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def count_phrases(
    symbols: np.ndarray, offsets: np.ndarray, automata: Sequence[Automaton]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per text."""
    lengths = np.diff(offsets)
    segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    segment_lengths = np.full(segment_offsets[-1], SEGMENT_BYTES, np.int16)
    segment_lengths[segment_offsets[1:] - 1] = (lengths - 1) % SEGMENT_BYTES + 1
    padded_segments = np.full((len(segment_lengths), SEGMENT_BYTES), _PADDING, np.uint8)
    padded_segments[
        np.arange(SEGMENT_BYTES, dtype=np.int16) < segment_lengths[:, None]
    ] = symbols
    symbols_by_step = np.ascontiguousarray(padded_segments.T)
    return np.array(
        [
            np.add.reduceat(
                _count_segment_phrases(symbols_by_step, automaton), segment_offsets[:-1]
            )
            for automaton in automata
        ]
    )


def _count_segment_phrases(
    symbols_by_step: np.ndarray, automaton: Automaton
) -> np.ndarray:
    """Count the phrases in each segment. Row i of `symbols_by_step` holds the i-th symbol of every segment.

    Each transition table entry is twice the next state's row offset, plus 1 if the symbol starts a new phrase.
    """
    alphabet = automaton.symbols[automaton.sources == 0]
    symbol_to_column = np.ones(256, np.uint8)
    symbol_to_column[_PADDING], symbol_to_column[alphabet] = 0, 2 + np.arange(
        len(alphabet)
    )
    width = len(alphabet) + 2
    restart_row = np.r_[
        0, 1, 2 * width * automaton.targets[automaton.sources == 0] + 1
    ].astype(np.int32)
    table = np.tile(restart_row, automaton.targets.max() + 1)
    table[width * automaton.sources + symbol_to_column[automaton.symbols]] = (
        2 * width * automaton.targets
    )
    table[:width] = restart_row

    entries, phrase_counts = np.zeros((2, symbols_by_step.shape[1]), np.int32)
    for column_indices in translate_bytes(symbols_by_step, symbol_to_column.tobytes()):
        entries = table.take((entries >> 1) + column_indices)
        phrase_counts += entries & 1
    return phrase_counts


def _predict(texts: pa.Array, automata: Sequence[Automaton]) -> pa.StructArray:
    symbols, offsets = texts_to_symbols(texts)
    phrase_counts = count_phrases(symbols, offsets, automata)
    # A longer reference gives longer matches by chance alone, but its positions take more bits to encode.
    phrase_bits = np.array(
        [math.log2(automaton.reference_bytes) + _PHRASE_BITS for automaton in automata]
    )
    costs = phrase_counts * (phrase_bits / phrase_bits.max())[:, None]
    best_indices = costs.argmin(axis=0)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    labels = pa.array([UNDETERMINED, *(automaton.lang for automaton in automata)])
    fields = {
        "lang_pred": labels.take(has_letter * (best_indices + 1)),
        "score": has_letter / np.exp(costs.min(axis=0) - costs).sum(axis=0),
        "mean_match": has_letter
        * np.diff(offsets)
        / phrase_counts[best_indices, np.arange(len(texts))],
    }
    return pa.record_batch(fields).to_struct_array()


def _prediction_column(docs: DataFrame, automata: Sequence[Automaton]) -> Column:
    if not automata:
        return F.expr(
            f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D, 'mean_match', 0D)"
        )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in automata]
    )

    def predict_language(texts: pa.Array) -> pa.Array:
        local_automata = [Automaton(*fields) for fields in broadcast_automata.value]
        predictions = pa.concat_arrays(
            [
                _predict(texts[chunk], local_automata)
                for chunk in chunk_by_bytes(texts, _CHUNK_BYTES)
            ]
        )
        release_memory()
        return predictions

    # Marked nondeterministic only so that filtering on the result does not evaluate the UDF twice.
    return F.arrow_udf(predict_language, _PREDICTION_SCHEMA).asNondeterministic()(
        F.expr(VALID_UTF8_TEXT)
    )
