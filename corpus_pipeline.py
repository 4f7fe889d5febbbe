"""Build packed training sequences from raw documents: language filtering, near-deduplication, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import spread
from riskloom.llm.language_id import filter_by_language, train_language_automata
from riskloom.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from riskloom.llm.packing import split_into_pieces, pack_pieces
from riskloom.llm.queries import (
    END_ID,
    MAX_EPOCHS,
    MIX_SHARE,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tokenizer import Tokenizer, tokenizer_path
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on the documents' labels; drop texts with no letters or an unknown language."""
    return filter_by_language(spread(docs), train_language_automata(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the lowest id in each cluster."""
    return drop_near_duplicates(spread(docs), shingle_words=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Texts without words are dropped."""
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    mixed_df = mix_sources(
        nested_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )
    return explode_epochs(mixed_df).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and sequence offsets. Duplicate rows are each packed."""
    pieces_df = split_into_pieces(
        spread(docs),
        Tokenizer(spark, tokenizer_path(TOKENIZER_FILE)),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
