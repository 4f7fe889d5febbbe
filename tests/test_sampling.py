"""Tests for stratified splits, fold assignment and duplicate leakage detection."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from riskloom.frames import aggregate, create_small_dataframe
from riskloom.operators import sampling
from riskloom.plans import sampling as queries
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.schema import FIELDS
from tests.compare import assert_same_rows


def make_labelled_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).selectExpr(
        "id * 3 AS record_id", f"int(id >= {negatives}) AS label"
    )


@pytest.mark.parametrize(
    ("negatives", "positives"), [(0, 0), (1, 2), (7, 0), (200_003, 18)]
)
def test_split_and_fold_sizes_are_exact_within_each_label(spark, negatives, positives):
    split_df = sampling.with_split(
        make_labelled_df(spark, negatives, positives), folds=5
    )
    sizes = {
        tuple(row[:3]): row[3]
        for row in split_df.groupBy("label", "split_name", "fold").count().collect()
    }
    assert sum(sizes.values()) == negatives + positives
    for label, total in enumerate((negatives, positives)):
        holdout_sizes = [
            sizes.get((label, name, None), 0) for name in ("test", "validation")
        ]
        fold_sizes = [sizes.get((label, "train", fold), 0) for fold in range(5)]
        assert all(abs(size - 0.2 * total) <= 0.5 for size in holdout_sizes)
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert sum(holdout_sizes) + sum(fold_sizes) == total


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 900, 100)
    split_df = sampling.with_split(df)
    assert_same_rows(
        sampling.with_split(
            df.repartition(13).sortWithinPartitions("label", ascending=False)
        ),
        split_df,
    )
    assert sampling.with_split(df, seed=7).exceptAll(split_df).count() > 400


def test_split_folds_match_folds_computed_on_train_rows(spark):
    train_df = sampling.with_split(make_labelled_df(spark, 903, 98), folds=5).where(
        "split_name = 'train'"
    )
    assert_same_rows(sampling.with_folds(train_df.drop("fold")), train_df)


def test_rejects_invalid_split_and_fold_settings(spark):
    with pytest.raises(ValueError, match="leave rows"):
        sampling.with_split(make_labelled_df(spark, 5, 5), 0.5, 0.5)
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_folds(make_labelled_df(spark, 5, 5), 1)


@pytest.mark.parametrize(
    ("query", "column", "shares"),
    [
        (
            queries.stratified_split,
            "split_name",
            {"train": 0.6, "validation": 0.2, "test": 0.2},
        ),
        (queries.stratified_folds, "fold", dict.fromkeys(range(5), 0.2)),
    ],
)
def test_assignments_cover_all_labelled_rows_and_ignore_id_order(
    spark, awkward_dir, query, column, shares
):
    assigned_df = query(spark, awkward_dir)
    assert_same_rows(
        assigned_df.drop(column),
        read_labelled_screenings(spark, awkward_dir).select("record_id", "label"),
    )
    rows = assigned_df.toPandas().sort_values("record_id", ignore_index=True)
    for subset, share in shares.items():
        assert all(
            abs((group == subset).sum() - share * len(group)) <= 1
            for _, group in rows.groupby("label")[column]
        )
        assert abs(np.corrcoef(rows.index, rows[column] == subset)[0, 1]) < 0.08


@pytest.mark.parametrize("hot_groups", [1, 10_000])
def test_duplicate_counts_match_for_broadcast_and_shuffled_groups(
    spark, awkward_dir, monkeypatch, hot_groups
):
    monkeypatch.setattr(sampling, "_HOT_GROUPS", hot_groups)
    result_df = queries.split_twin_leakage(spark, awkward_dir)
    split_df = queries.stratified_split(spark, awkward_dir)
    rows = (
        read_labelled_screenings(spark, awkward_dir)
        .join(split_df, ["record_id", "label"])
        .collect()
    )
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[field] for field in FIELDS), []).append(row)
    expected = []
    for group in groups.values():
        for row in group:
            train_duplicates = sum(
                other.split_name == "train" for other in group if other is not row
            )
            leaked = row.split_name != "train" and train_duplicates > 0
            expected.append(
                (
                    row.record_id,
                    row.label,
                    row.split_name,
                    len(group) - 1,
                    train_duplicates,
                    leaked,
                )
            )
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("hot_groups", [1, 8, 10_000])
def test_duplicate_leakage_handles_nulls_signed_zeros_and_repeated_ids(
    spark, monkeypatch, hot_groups
):
    monkeypatch.setattr(sampling, "_HOT_GROUPS", hot_groups)
    values = (
        [(None, None)] * 20
        + [(0.0, "a"), (-0.0, "a")] * 6
        + [(None, "a"), (1.0, None)] * 3
    )
    values += [(float(i), "A") for i in range(30)]
    ids = [None, 7, 7, 8, 9]
    split_names = ["train", "test", "train", "validation", "train", None, "train"]
    rows = [
        (ids[i % 5], i % 2, split_names[i % 7], *features)
        for i, features in enumerate(values)
    ]
    group_sizes = Counter(values)
    train_counts = Counter(row[3:] for row in rows if row[2] == "train")
    expected = []
    for record_id, label, split_name, *features in rows:
        train_duplicates = train_counts[tuple(features)] - (split_name == "train")
        leaked = train_duplicates > 0 and (
            None if split_name is None else split_name != "train"
        )
        expected.append(
            (
                record_id,
                label,
                split_name,
                group_sizes[tuple(features)] - 1,
                train_duplicates,
                leaked,
            )
        )
    schema = "record_id long, label int, split_name string, age double, gender string"
    assert_same_rows(
        sampling.flag_duplicate_leakage(
            create_small_dataframe(spark, rows, schema), ["age", "gender"]
        ),
        expected,
    )
    assert_same_rows(
        sampling.flag_duplicate_leakage(
            create_small_dataframe(spark, [], schema), ["age", "gender"]
        ),
        [],
    )


def test_detects_hot_key_without_aggregating_all_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_HOT_GROUPS", 50)
    split_df = make_labelled_df(spark, 10_000, 0).selectExpr(
        "*", "'train' AS split_name", "IF(record_id % 5 = 0, 0, record_id) x"
    )
    with patch.object(sampling, "aggregate", wraps=aggregate) as aggregate_spy:
        counts_df = (
            sampling.flag_duplicate_leakage(split_df, ["x"])
            .groupBy("twin_count")
            .count()
        )
    assert_same_rows(counts_df, [(1_999, 2_000), (0, 8_000)])
    (aggregate_input_df,) = (
        call.args[0] for call in aggregate_spy.call_args_list if "x" in call.args[1]
    )
    assert aggregate_input_df.select("x").distinct().count() < 200
