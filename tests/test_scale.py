"""Scalability tests for shuffles, skew, predicate pushdown, column pruning, codegen and shared storage."""

import re
from types import SimpleNamespace

import pytest

from riskloom.frames import coalesce_for_scan, is_broadcastable, lookup_join
from riskloom.plans.catalog import discover_queries
from riskloom.workspace import (
    checkpoint,
    materialize_to_parquet,
    session_settings,
    get_shared_dir,
)
from tests.compare import assert_same_rows

QUERIES = discover_queries()
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "stratified_split",
        "balanced_class_weights",
        "feature_matrix",
        "impute_missing_values",
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, small_dir, explain, name
):
    assert not re.search(
        "Exchange|Python|Arrow|remark", explain(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "roc_auc_exact",
        "threshold_curve",
        "isotonic_calibration",
        "error_rates_by_feature",
    ],
)
def test_evaluation_pushes_down_filters_and_avoids_cross_joins(
    spark, small_dir, explain, name
):
    plan = explain(QUERIES[name](spark, small_dir))
    assert re.search(r"PushedFilters: .*In\(true_label", plan)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|scored_at", plan)


@pytest.mark.parametrize(
    "name", ["monthly_tier_summary", "upload_preview", "training_file_validation"]
)
def test_scoring_and_parsing_codegen_stays_within_jit_limit(
    spark, small_dir, explain, name
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = explain(QUERIES[name](spark, small_dir), "codegen")
    assert "Python" not in code
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_JIT_METHOD_BYTES
    )


def test_duplicate_leakage_salts_hot_keys(spark, small_dir, explain):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(QUERIES["split_twin_leakage"](spark, small_dir))
    shuffles = re.findall(r"hashpartitioning.*ENSURE_REQUIREMENTS", plan)
    assert shuffles and all("salt" in shuffle for shuffle in shuffles)


def test_duplicate_leakage_uses_one_shuffle_and_no_shuffle_join(
    spark, small_dir, explain
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(QUERIES["split_twin_leakage"](spark, small_dir))
    assert plan.count("hashpartitioning") == 1
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, nothing_is_small
):
    skewed_df = spark.range(9_000).selectExpr(
        "id AS salt", "IF(id % 3 = 0, id, -1) AS key"
    )
    lookup_df = spark.range(-1, 300).selectExpr("id AS key", "2 * id AS entry")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], ["salt"])
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        partition_ids = (
            joined_df.selectExpr("entry", "spark_partition_id() AS task")
            .toPandas()
            .task
        )
    assert partition_ids.value_counts().max() < 4_000


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert is_broadcastable(spark.range(100_000))
    assert not is_broadcastable(
        spark.range(40).selectExpr("repeat(string(id % 10), 1000000)")
    )


def test_coalesce_for_scan_limits_partition_bytes(spark, monkeypatch):
    monkeypatch.setattr("riskloom.frames.LONG_TASK_BYTES", 8_000)
    assert (
        coalesce_for_scan(spark.range(0, 200_000, 1, 500)).rdd.getNumPartitions() == 201
    )


def test_intermediate_results_are_stored_in_shared_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    paths = [
        spark.sparkContext.getCheckpointDir(),
        *materialize_to_parquet(spark.range(3)).inputFiles(),
    ]
    assert all(get_shared_dir(spark).removeprefix("file:") in path for path in paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.legacy.javaCharsets": "true"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.legacy.javaCharsets", None) is None
