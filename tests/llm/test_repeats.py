"""Test that exact duplicate rows, including their IDs, cause neither task skew nor incorrect results."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import lm_scoring, token_counts
from riskloom.llm.mixing import assign_cyclic_weights, mix_sources
from riskloom.llm.repeats import with_occurrence_index
from tests.compare import assert_same_rows
from tests.llm.samples import documents

SKEWED_ROWS = (
    [(1, "a b")] * 900
    + [(None, "c d")] * 60
    + [(2, "e f"), (2, "g h"), (2, None), (3, "a b")]
)


def test_occurrence_index_is_independent_of_row_order_and_partitioning(
    spark, monkeypatch
):
    docs = documents(spark, SKEWED_ROWS)
    indexed = with_occurrence_index(docs, "no")
    assert indexed.dtypes == [*docs.dtypes, ("no", "bigint")]
    rows = [tuple(row) for row in indexed.select("doc_id", "text", "no").collect()]
    id_counts = {1: 900, None: 60, 2: 3, 3: 1}
    assert sorted((row[:2] for row in rows), key=repr) == sorted(SKEWED_ROWS, key=repr)
    assert {row[::2] for row in rows} == {
        (doc_id, i) for doc_id, count in id_counts.items() for i in range(count)
    }

    monkeypatch.setattr("riskloom.frames.BROADCAST_BYTES", -1)
    reordered = documents(spark, reversed(SKEWED_ROWS)).repartition(3)
    assert_same_rows(
        with_occurrence_index(reordered, "no").select("doc_id", "text", "no"), rows
    )


def test_duplicate_rows_are_tokenized_once(spark, tokenizer, tmp_path, monkeypatch):
    num_encoded = spark.sparkContext.accumulator(0)

    def count_encoded_texts(texts: pa.Array) -> pa.Array:
        num_encoded.add(len(texts))
        return pa.array([0] * len(texts), pa.int64())

    monkeypatch.setattr(
        token_counts,
        "_token_count",
        lambda _, column: F.arrow_udf(count_encoded_texts, "bigint")(column),
    )
    assert token_counts.count_tokens(
        documents(spark, SKEWED_ROWS), tokenizer, str(tmp_path)
    ).count() == len(SKEWED_ROWS)
    assert num_encoded.value == len({text for _, text in SKEWED_ROWS})


def test_duplicate_rows_are_distributed_across_scoring_blocks(spark, monkeypatch):
    def report_block_size(block: pa.Table, *_) -> pa.Table:
        sizes = [len(block)] * len(block)
        losses = [0.0] * len(block)
        names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
        return pa.table([block["doc_id"], sizes, losses, losses], names=names)

    monkeypatch.setattr(lm_scoring, "_losses", report_block_size)
    rows = lm_scoring.cross_entropy_difference(
        documents(spark, SKEWED_ROWS), "true", block_tokens=300
    ).collect()
    assert (
        len(rows) == len(SKEWED_ROWS)
        and max(row.n_tokens for row in rows) < len(SKEWED_ROWS) / 5
    )


def test_source_with_duplicate_rows_meets_mixing_target(spark):
    docs = documents(spark, SKEWED_ROWS).selectExpr("*", "'web' AS source")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), total_share=1.5
    ).collect()
    assert len(mixed) == len(SKEWED_ROWS) and {row.serial for row in mixed} == {
        "untouched"
    }
    assert sum(row.copies * row.size for row in mixed) == pytest.approx(
        mixed[0].target, abs=1
    )
