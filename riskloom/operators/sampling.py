"""Exact stratified splits and folds, class weights, and detection of duplicate leakage across splits.

Rows are ordered by a seeded hash of their ID. Instead of sorting each class, two narrow scans find
the hash at each split boundary. Assignment is then a projection that needs no shuffle and is
deterministic regardless of row order, file layout or cluster size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, coalesce_for_scan, with_columns
from riskloom.functions.sql import count_true, literal, lookup, quoted
from riskloom.operators.cleaning import is_numeric
from riskloom.operators.ordering import running_totals
from riskloom.workspace import checkpoint

SEED = 42
FOLDS = 5
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2

_HISTOGRAM_BITS = 16
_HOT_GROUPS = 10_000
_IN_TRAIN = "count_if(split_name = 'train')"


def with_folds(df: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold`` from 0 to folds - 1. Within each label, fold sizes differ by at most one row."""
    return _with_split_index(df, _fold_boundaries("0", folds), seed, "fold")


def with_split(
    df: DataFrame,
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
    folds: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, stratified by label, with test and validation sizes rounded to the nearest row.

    If `folds` is given, training rows also get the ``fold`` that `with_folds` would assign them.
    """
    if min(test_share, validation_share) < 0 or test_share + validation_share >= 1:
        raise ValueError("The test and validation shares must leave rows to train on")
    test_size = f"floor(rows_total * {literal(test_share)} + 0.5D)"
    held_out_size = (
        f"({test_size} + floor(rows_total * {literal(validation_share)} + 0.5D))"
    )
    boundaries = [
        test_size,
        held_out_size,
        *(_fold_boundaries(held_out_size, folds) if folds else []),
    ]
    exprs = {"split_name": lookup("_part", {0: "test", 1: "validation"}, "'train'")}
    if folds:
        exprs["fold"] = "IF(_part >= 2, _part - 2, NULL)"
    return with_columns(_with_split_index(df, boundaries, seed, "_part"), exprs).drop(
        "_part"
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``class_rows`` and a ``weight`` that gives every class the same total weight."""
    class_sizes = dict(df.groupBy("label").count().collect())
    class_rows = (
        f"bigint(IF(label = 1, {class_sizes.get(1, 0)}, {class_sizes.get(0, 0)}))"
    )
    weight = (
        f"try_divide({sum(class_sizes.values())}, {len(class_sizes)} * {class_rows})"
    )
    return with_columns(df, {"class_rows": class_rows, "weight": weight})


def flag_duplicate_leakage(split: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count each row's duplicates on `fields` and flag held-out rows with a duplicate in the training set.

    Rows are shuffled once and counted over a window. To handle skew, the counts of hot keys are broadcast and
    their rows salted, so no window partition holds more than 1/10,000 of the rows, however frequent a key is.
    """
    # Null join keys never match. Cleaned values are never NaN or empty, so those are safe null sentinels.
    sentinels = {
        field: "double('nan')" if is_numeric(split, field) else "''" for field in fields
    }
    df = with_columns(
        split,
        {
            field: f"coalesce({quoted(field)}, {value})"
            for field, value in sentinels.items()
        },
    )
    df = df.join(F.broadcast(_find_skewed_groups(df, fields)), list(fields), "left")
    key_cols = [quoted(field) for field in fields]
    salt_expr = "IF(hot_size IS NULL, 0, record_id) AS salt"
    df = df.selectExpr(
        "record_id",
        "label",
        "hot_size",
        "hot_in_train",
        salt_expr,
        *key_cols,
        "split_name",
    )
    window = f"OVER (PARTITION BY {', '.join(key_cols)}, salt)"
    counts_df = df.selectExpr(
        "*", f"count(*) {window} AS size", f"{_IN_TRAIN} {window} AS in_train"
    ).selectExpr(
        "record_id",
        "label",
        "split_name",
        "coalesce(hot_size, size) - 1 AS twin_count",
        "coalesce(hot_in_train, in_train) - IF(split_name = 'train', 1, 0) AS train_twins",
    )
    return counts_df.selectExpr(
        "*", "split_name != 'train' AND train_twins > 0 AS leaked"
    )


def _find_skewed_groups(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``hot_size`` and ``hot_in_train`` for duplicate groups with more than 1 / `_HOT_GROUPS` of the rows.

    There are always fewer than `_HOT_GROUPS` such groups. Each makes its hash bucket more than twice the
    mean size, so only rows in those skewed buckets are grouped by value.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(map(quoted, fields))}), {2 * _HOT_GROUPS}) AS _bucket"
    histogram_df = aggregate(
        coalesce_for_scan(rows.selectExpr(bucket_expr)),
        ["_bucket"],
        {"rows": "count(*)"},
    )
    skewed_buckets_df = (
        histogram_df.selectExpr(
            "*", f"greatest(sum(rows) OVER () div {_HOT_GROUPS}, 1) AS _most"
        )
        .filter("rows > _most")
        .drop("rows")
    )
    candidates_df = rows.selectExpr("*", bucket_expr).join(
        F.broadcast(skewed_buckets_df), "_bucket"
    )
    groups_df = aggregate(
        candidates_df,
        [*fields, "_most"],
        {"hot_size": "count(*)", "hot_in_train": _IN_TRAIN},
    )
    return checkpoint(groups_df.filter("hot_size > _most").drop("_most"))


def _fold_boundaries(start: str, folds: int) -> list[str]:
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return [
        f"{start} + ((rows_total - {start}) * {fold}) div {folds}"
        for fold in range(1, folds)
    ]


def _with_split_index(
    df: DataFrame, boundaries: Sequence[str], seed: int, name: str
) -> DataFrame:
    """Add the split index: the number of boundaries at or before a row in its label's hash order.

    Each boundary is a 0-based rank, given as a SQL expression over ``rows_total``, the label's row count.
    """
    # xxhash64 is one-to-one on a single bigint, so distinct IDs never collide.
    hashed_df = df.selectExpr("*", f"xxhash64({literal(seed)}, record_id) AS _draw")
    bucketed_df = hashed_df.selectExpr(
        "label", "_draw", f"shiftright(_draw, {64 - _HISTOGRAM_BITS}) AS bucket"
    )
    histogram_df = aggregate(
        coalesce_for_scan(bucketed_df), ["label", "bucket"], {"rows": "count(*)"}
    )
    boundary_buckets_df = (
        running_totals(histogram_df, ["label"], "bucket", ["rows"], edges=[])
        .selectExpr("*", f"posexplode(array({', '.join(boundaries)})) AS (cut_no, cut)")
        .filter("cut >= rows_before AND cut < rows_before + rows")
        .selectExpr("label", "bucket", "cut_no", "cut - rows_before + 1 AS wanted")
    )
    # Rank only the rows in boundary buckets; there is one bucket per label and boundary.
    boundary_rows = (
        bucketed_df.join(F.broadcast(boundary_buckets_df), ["label", "bucket"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY label, cut_no ORDER BY _draw) AS place",
        )
        .filter("place = wanted")
        .select("label", "_draw")
        .collect()
    )
    conditions = [
        f"label = {label} AND _draw >= {boundary_hash}"
        for label, boundary_hash in sorted(boundary_rows)
    ]
    return with_columns(
        hashed_df, {name: count_true(conditions) if conditions else "0"}
    ).drop("_draw")
