"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import aggregate, broadcast_if_small, spread
from riskloom.llm.fingerprints import build_lexicon, fingerprint_documents
from riskloom.llm.language_id import identify_languages, train_language_automata
from riskloom.llm.license_templates import (
    MARKER_TEMPLATES,
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
)
from riskloom.llm.licenses import SCANNED_WORD_COUNT, find_licenses
from riskloom.llm.lm_scoring import cross_entropy_difference
from riskloom.llm.mixing import PROSE_QUALITY, assign_cyclic_weights, mix_sources
from riskloom.llm.neighbors import build_index, nearest_neighbors
from riskloom.llm.packing import split_into_pieces, pack_pieces
from riskloom.llm.repeats import with_occurrence_index
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.texts import WORD_COUNT
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokenizer import Tokenizer, tokenizer_path
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_by_keywords,
    train_url_model,
)
from riskloom.sources.tables import read_table
from riskloom.workspace import make_unique_path, materialize_to_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_ID = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

NEIGHBORS = 10
QUERY_VECTORS = "vec_id % 100 = 0"

_HELD_OUT = "(crc32(string(doc_id)) % 4 <=> 2)"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        spread(docs), train_language_automata(docs.filter(f"NOT {_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score", "mean_match"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes, including repeats, to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    stat_exprs = f"{WORD_COUNT} AS size", f"{PROSE_QUALITY} AS quality"
    stats = materialize_to_parquet(docs.selectExpr("doc_id", "source", *stat_exprs))
    mixed = mix_sources(
        stats,
        assign_cyclic_weights(stats, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
        "size",
        "quality",
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's signatures and fingerprint from the corpus lexicon, even for duplicate or null ids."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_documents(
        with_occurrence_index(docs), build_lexicon(docs), ["doc_id", "serial"]
    ).drop("serial")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the sequence limit. Runs can share a `cache_dir`."""
    docs = spread(read_table(spark, data_dir, "documents"))
    tokenizer = Tokenizer(spark, tokenizer_path(TOKENIZER_FILE))
    counts = count_tokens(
        docs, tokenizer, cache_dir or make_unique_path(spark, "token_counts")
    )
    return counts.selectExpr("*", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on hostname keyword labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(label_by_keywords(pages)), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = spread(read_table(spark, data_dir, "documents"))
    tokenizer = Tokenizer(spark, tokenizer_path(TOKENIZER_FILE))
    pieces = split_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license name matches (count, positions, labels), all matched labels and the top score."""
    docs = spread(read_table(spark, data_dir, "documents"))
    name_filter = f"FILTER (WHERE template_no < {len(NAME_TEMPLATES)})"
    metrics = {
        "n_base": f"count(*) {name_filter}",
        "first_word": f"min(start_word) {name_filter}",
        "last_word": f"max(start_word) {name_filter}",
        "base_labels": f"concat_ws(',', sort_array(collect_set(label) {name_filter}))",
        "labels": "concat_ws(',', sort_array(collect_set(label)))",
        "score": "max(score)",
    }
    matches = aggregate(
        find_licenses(docs, NAME_TEMPLATES + MARKER_TEMPLATES + NOTICE_TEMPLATES),
        ["doc_id"],
        metrics,
    )
    sizes = docs.selectExpr("doc_id", f"{SCANNED_WORD_COUNT} AS n_words")
    matches = matches.withColumnRenamed("doc_id", "owner")
    report = sizes.join(matches, F.expr("doc_id <=> owner"), "left").drop("owner")
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality and non-toxic; a lower ``score`` is more similar."""
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    targets = broadcast_if_small(
        materialize_to_parquet(
            target_labels.selectExpr("doc_id", "true AS is_target").distinct()
        )
    )
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cross_entropy_difference(docs.join(targets, "doc_id", "left"))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        build_index(vectors), vectors.filter(QUERY_VECTORS), NEIGHBORS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(spread(read_table(spark, data_dir, "documents")))
