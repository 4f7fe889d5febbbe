"""Test that the corpus pipeline stages run in sequence and handle empty tables."""

import json
import re
from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm.__main__ import QUERIES, main
from riskloom.llm.fingerprints import build_lexicon, fingerprint_documents
from riskloom.workspace import materialize_to_parquet
from tests.llm.samples import make_document_rows, documents, generate_text


def test_each_stage_consumes_previous_stage_output(spark, library_ids):
    clean = [
        (i, generate_text(i, 300 + 10 * i), "aa", ["x", "y", None][i % 3])
        for i in range(30)
    ]
    duplicates = [
        clean[0],
        (40, clean[1][1].upper(), None, "x"),
        (41, clean[29][1] + " ka", "aa", "z"),
    ]
    rejected = [
        (50, None, "aa", "x"),
        (51, "123 !!", None, None),
        (52, "другой язык", None, "y"),
    ]
    docs, id_counts = (
        documents(spark, clean + duplicates + rejected, "lang string, source string"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize_to_parquet(stage(spark, docs, "unused"))
        assert docs.dtypes == stage_input.dtypes and set(docs.collect()) <= set(
            stage_input.collect()
        )
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert id_counts[0] == Counter(row[0] for row in clean + duplicates)
    assert id_counts[1] == Counter(range(30))
    sampled_words = sum(
        count * (300 + 10 * doc_id) for doc_id, count in id_counts[2].items()
    )
    assert max(id_counts[2].values()) == 2 and sampled_words == pytest.approx(
        1.5 * sum(range(300, 600, 10)), abs=900
    )
    packed_lengths = dict(
        corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert packed_lengths == {
        doc_id: count * (len(library_ids(clean[doc_id][1])) + 1)
        for doc_id, count in id_counts[2].items()
    }


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, data_with, query):
    assert (
        query(
            spark, data_with(documents=[], pages=[], embeddings=[], labels=[])
        ).collect()
        == []
    )


def test_cli_reuses_cache_between_runs(spark, data_with, tmp_path, capsys):
    data_dir = data_with(documents=make_document_rows(["a b", "c", "a b"]))
    cache_files = []
    for _ in range(2):
        main(
            f"token_counts --data-dir {data_dir} --output {tmp_path} --cache-dir {tmp_path}/cache".split()
        )
        assert json.loads(capsys.readouterr().out) == {
            "output": f"{tmp_path}/token_counts",
            "row_count": 3,
        }
        cache_files.append(sorted((tmp_path / "cache").rglob("*.parquet")))
    assert cache_files[0] and cache_files[0] == cache_files[1]


def test_fingerprinting_empty_input_returns_no_rows_and_uses_no_python_udfs(
    spark, capsys
):
    docs = documents(spark, [(1, "text")]).where("doc_id = 2")
    fingerprints = fingerprint_documents(
        materialize_to_parquet(docs), build_lexicon(docs)
    )
    assert fingerprints.collect() == []
    fingerprints.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_mixing_does_not_recompute_word_counts(spark, capsys):
    docs = materialize_to_parquet(
        documents(
            spark, [(1, "a b", "x"), (2, " \n", "x"), (3, None, "x")], "source string"
        )
    )
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "unused")
    mixed.explain()
    assert r"\x0D]+" not in capsys.readouterr().out
    assert {row.doc_id for row in mixed.collect()} == {1}
