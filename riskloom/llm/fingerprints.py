"""Document fingerprinting using I-Match with randomized lexicons (Chowdhury et al. 2002; Kolcz et al. 2004).

The lexicon holds terms with mid-range inverse document frequency (IDF): common terms don't distinguish documents,
and rare ones are mostly noise. A signature is the hash of a document's sorted, distinct lexicon terms, so changing
one term changes it. To tolerate edits, each hash family adds signatures by repeatedly halving the lexicon at random.
Large subsets tolerate small edits and small subsets tolerate large ones, regardless of document length.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, lookup_join
from riskloom.functions.sql import literal, quoted
from riskloom.workspace import materialize_to_parquet

# Keep terms with a document frequency between 1 in 2,000 and 1 in 5.
IDF_BAND = (math.log(5), math.log(2_000))

NUM_HASH_FAMILIES = 8
NUM_HALVINGS = 12

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), r'[\p{L}\p{N}]+', 0)"


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of every term within `idf_band` (inclusive), computed over all rows.

    A term is a lowercased sequence of letters and digits. The upper IDF bound caps the lexicon size at
    ``exp(idf)`` times the mean number of terms per document, regardless of corpus size.
    """
    terms = docs.selectExpr(f"explode(array_distinct({_WORDS})) AS word").selectExpr(
        "xxhash64(word) AS term"
    )
    term_idfs = aggregate(terms, ["term"], {"idf": f"ln({docs.count()} / count(*))"})
    return materialize_to_parquet(
        term_idfs.filter(
            f"idf BETWEEN {literal(idf_band[0])} AND {literal(idf_band[1])}"
        )
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each document's `keys`, `carried` passthrough columns, ``signatures`` and compact ``fingerprint``.

    There is one list of signatures per hash family, from the full lexicon down to the last subset that contains one of
    the document's terms. A document with no lexicon terms is hashed on all its words, so it matches only duplicates.

    Rows with equal keys, including nulls, are merged into one document with deduplicated lexicon terms. Passthrough
    columns come from the row whose words have the smallest hash. Grouping the terms needs no shuffle if the
    documents are already partitioned by one of the keys.
    """
    keys, carried = [quoted(name) for name in keys], [quoted(name) for name in carried]
    tokenized = docs.selectExpr(*keys, *carried, f"{_WORDS} AS _words")
    metadata_sql = f"IF(_place > 0, NULL, struct({', '.join(['xxhash64(_words) AS _all', *carried])})) AS _once"
    # Deduplicate before exploding, because Spark sorts the whole partition to group the terms.
    terms = tokenized.selectExpr(
        "*", "posexplode_outer(array_distinct(_words)) AS (_place, _word)"
    ).selectExpr(*keys, metadata_sql, "xxhash64(_word) AS _term")
    joined = lookup_join(
        terms,
        lexicon.selectExpr("term AS _term", "term AS _listed"),
        ["_term"],
        terms.columns[:-2],
    )
    doc_terms = aggregate(
        joined.filter("_listed IS NOT NULL OR _once IS NOT NULL"),
        terms.columns[:-2],
        {
            "_once": "min_by(_once, _once._all)",
            "_terms": "sort_array(collect_set(_listed))",
        },
    )
    signatures_sql = _signatures("IF(size(_terms) > 0, _terms, array(_once._all))")
    hashed_docs = doc_terms.selectExpr(
        *keys, *(f"_once.{name}" for name in carried), f"{signatures_sql} AS signatures"
    )
    digest_sql = "concat_ws('', transform(slice(family, 2, size(family)), hash -> lpad(hex(hash & 65535), 4, '0')))"
    hex_sql = f"concat_ws('-', lpad(hex(signatures[0][0]), 16, '0'), transform(signatures, family -> {digest_sql}))"
    return hashed_docs.selectExpr("*", f"lower({hex_sql}) AS fingerprint")


def signature_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of hash families in which two documents share a signature.

    It is 1 for equal sets of lexicon terms, 0 for disjoint ones, and on average slightly below their Jaccard index.
    """
    collisions_sql = (
        f"zip_with({left}, {right}, (own, other) -> arrays_overlap(own, other))"
    )
    return (
        f"size(filter({collisions_sql}, collides -> collides)) / {NUM_HASH_FAMILIES}D"
    )


def _signatures(sorted_terms: str) -> str:
    """Return SQL for the signatures. Terms are hashes, so filtering on one bit per step samples a random half."""
    families = (
        ", ".join(
            f"shiftleft(1L, {(64 // NUM_HASH_FAMILIES * family + step) % 64})"
            for step in range(NUM_HALVINGS + 1)
        )
        for family in range(NUM_HASH_FAMILIES)
    )
    init_sql = f"named_struct('subset', {sorted_terms}, 'hashes', CAST(array() AS array<bigint>))"
    step_sql = """named_struct(
        'subset', filter(state.subset, term -> (term & coin) = 0),
        'hashes', IF(size(state.subset) > 0, array_append(state.hashes, xxhash64(state.subset)), state.hashes)
    )"""
    masks = f"array({', '.join(f'array({family})' for family in families)})"
    return f"transform({masks}, coins -> aggregate(coins, {init_sql}, (state, coin) -> {step_sql}, state -> state.hashes))"
