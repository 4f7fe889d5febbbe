"""Apply fitted preprocessing to records. Transformations are projections and require no shuffle."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    aggregate_and_explode,
    coalesce_for_scan,
    require_columns,
    with_columns,
)
from riskloom.functions.sql import (
    count_true,
    literal,
    literals,
    number_array,
    quoted,
    explode_rows,
)
from riskloom.functions.values import month_start
from riskloom.model import Feature
from riskloom.operators.cleaning import clean_columns, clean_value
from riskloom.operators.ordering import number_rows
from riskloom.operators.profiles import NO_FOLD, ValueProfile
from riskloom.workspace import checkpoint

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def raw_value(value_expr: str, category: str | None) -> str:
    """Return SQL for a feature before imputation and scaling: the cleaned number or a `category` indicator."""
    return (
        f"double({value_expr})"
        if category is None
        else f"double({value_expr} = {literal(category)})"
    )


def feature_value(feature: Feature | None, value_expr: str) -> str:
    """Return SQL that computes a feature from a cleaned value, or null if no feature was fitted for the field."""
    if feature is None:
        return "double(NULL)"
    feature_expr = raw_value(value_expr, feature.category)
    if (feature.center, feature.spread) != (0, 1):
        feature_expr = (
            f"({feature_expr} - {literal(feature.center)}) / {literal(feature.spread)}"
        )
    return f"coalesce({feature_expr}, {literal((feature.fill - feature.center) / feature.spread)})"


def feature_names(features: Sequence[Feature]) -> str:
    """Return SQL for the array of feature names."""
    return f"CAST(array({literals(feature.name for feature in features)}) AS array<string>)"


def with_features(df: DataFrame, features: Mapping[str, Feature]) -> DataFrame:
    """Add a column per feature, applying the same cleaning as in training. Source columns are unchanged."""
    cleaned_df, clean_cols = _with_clean_copies(df, list(features.values()))
    exprs = (
        f"{feature_value(feature, clean_cols[feature.field])} AS {name}"
        for name, feature in features.items()
    )
    return cleaned_df.selectExpr(*map(quoted, df.columns), *exprs)


def with_feature_vector(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add the ``features`` array column. The generated code does not grow with the number of categories."""
    cleaned_df, clean_cols = _with_clean_copies(df, features)
    array_exprs = ["CAST(array() AS array<double>)"]
    for (field, is_one_hot), group in groupby(
        features, key=lambda feature: (feature.field, _is_one_hot(feature))
    ):
        if is_one_hot:
            array_exprs.append(_one_hot_array(list(group), clean_cols[field]))
        else:
            array_exprs += [
                f"array({feature_value(feature, clean_cols[field])})"
                for feature in group
            ]
    return cleaned_df.selectExpr(
        *map(quoted, df.columns), f"concat({', '.join(array_exprs)}) AS features"
    )


def fill_missing(df: DataFrame, profile: ValueProfile) -> DataFrame:
    """Clean the profiled fields, impute nulls with the fitted medians and modes, and count ``missing_fields``."""
    exprs = {
        "missing_fields": count_true(
            f"{quoted(field)} IS NULL" for field in profile.fields
        )
    }
    for field_no, (field, numeric) in enumerate(
        zip(profile.fields, profile.numeric, strict=True)
    ):
        stats = profile.stats.get((NO_FOLD, field_no))
        fill_value = stats and (stats.median if numeric else stats.mode)
        exprs[field] = (
            f"coalesce({'double' if numeric else 'string'}({quoted(field)}), {literal(fill_value)})"
        )
    return with_columns(clean_columns(df, profile.fields), exprs)


def scale_out_of_fold(df: DataFrame, fields: Sequence[str], folds: int) -> DataFrame:
    """Add ``scaled``: cleaned numeric fields, imputed and standardised using out-of-fold statistics only."""
    profile = ValueProfile(df, fields, folds)
    when_clauses = []
    for fold in range(folds):
        features = profile.numeric_features(held_out=fold)
        features_sql = ", ".join(
            feature_value(features.get(field), quoted(field)) for field in fields
        )
        when_clauses.append(f"WHEN {fold} THEN array({features_sql})")
    return with_columns(df, {"scaled": f"CASE fold {' '.join(when_clauses)} END"})


def monthly_drift(df: DataFrame, profile: ValueProfile) -> DataFrame:
    """Compute drift statistics per arrival month and numeric field, standardised against the training set."""
    features = profile.numeric_features()
    field_stats_expr = explode_rows(
        {
            "field_name": literal(field),
            "row_count": "count(*)",
            "filled_rows": f"count_if({quoted(field)} IS NULL)",
            "scaled_mean": f"avg({feature_value(features.get(field), quoted(field))})",
            "scaled_std": f"stddev_pop({feature_value(features.get(field), quoted(field))})",
        }
        for field in profile.fields
    )
    with_month_df = with_columns(
        clean_columns(df, profile.fields), {"month_start": month_start("received_at")}
    )
    return aggregate_and_explode(with_month_df, ["month_start"], field_stats_expr)


def feature_ranges(profile: ValueProfile) -> DataFrame:
    """Compute each feature's minimum, maximum and sum of squares over the profiled rows, at any cardinality."""
    scaled_expr = f"(number - {profile.stat('mean', 'double')}) / {profile.stat('spread', 'double')} AS value"
    agg_exprs = {
        "min_value": "min(value)",
        "max_value": "max(value)",
        "square_sum": "sum(rows * value * value)",
    }
    numeric_df = aggregate(
        profile.filled_numbers().selectExpr("*", scaled_expr),
        ["held_out", "field_no"],
        agg_exprs,
    )
    one_hot_df = profile.encoded_categories().selectExpr(
        "*",
        f"double(rows = {profile.stat('all_rows', 'bigint')}) AS min_value",
        "1D AS max_value",
        "double(rows) AS square_sum",
    )
    ranges_df = numeric_df.unionByName(one_hot_df, allowMissingColumns=True).filter(
        f"held_out = {NO_FOLD}"
    )
    ranges_df = checkpoint(
        ranges_df.selectExpr("*", "category IS NOT NULL AS is_category")
    )
    return number_rows(
        ranges_df, [], ["is_category", "field_no", "category"], "place"
    ).selectExpr(
        f"{profile.feature_name()} AS feature_name",
        "int(place - 1) AS feature_no",
        *agg_exprs,
    )


def estimated_quantiles(
    cleaned_df: DataFrame, fields: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate percentiles of cleaned numeric fields to 0.05% rank error, without shuffling the values."""
    fractions_expr = (
        f"array({literals(percentile / 100 for percentile in percentiles)})"
    )
    stats_expr = explode_rows(
        {
            "field_name": literal(field),
            "present_rows": f"count({quoted(field)})",
            "estimates": f"percentile_approx(double({quoted(field)}), {fractions_expr}, {_QUANTILE_ACCURACY})",
        }
        for field in fields
    )
    unpivot_expr = explode_rows(
        {
            "percentile": literal(percentile),
            "present_rows": "present_rows",
            "estimate": f"get(estimates, {i})",
        }
        for i, percentile in enumerate(percentiles)
    )
    return aggregate_and_explode(
        coalesce_for_scan(cleaned_df), [], stats_expr
    ).selectExpr("field_name", unpivot_expr)


def _is_one_hot(feature: Feature) -> bool:
    return feature.category is not None and (feature.center, feature.spread) == (0, 1)


def _one_hot_array(features: Sequence[Feature], value_expr: str) -> str:
    """Return SQL that one-hot encodes a value by slicing a constant array, offset by its category's position."""
    size = len(features)
    fill_values = number_array(feature.fill for feature in features)
    position = f"int(array_position(array({literals(feature.category for feature in features)}), {value_expr}))"
    padded_array = number_array([0] * size + [1] + [0] * size)
    return f"coalesce(slice({padded_array}, IF({position} = 0, 1, {size + 2} - {position}), {size}), {fill_values})"


def _with_clean_copies(
    df: DataFrame, features: Sequence[Feature]
) -> tuple[DataFrame, dict[str, str]]:
    fields = list(dict.fromkeys(feature.field for feature in features))
    require_columns(df, fields)
    clean_cols = {field: f"_clean_{i}" for i, field in enumerate(fields)}
    clean_exprs = (
        f"{clean_value(df, field)} AS {alias}" for field, alias in clean_cols.items()
    )
    return df.selectExpr("*", *clean_exprs), clean_cols
