"""Queries that fit and apply preprocessing and feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import create_small_dataframe
from riskloom.operators import features
from riskloom.operators.cleaning import clean_columns
from riskloom.operators.neighbors import neighbor_information
from riskloom.operators.profiles import NO_FOLD, ValueProfile
from riskloom.operators.sampling import FOLDS, with_folds
from riskloom.operators.selection import ranked_features, select_features
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.schema import FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from riskloom.sources.preprocessing import load_features, save_features
from riskloom.sources.tables import read_table
from riskloom.workspace import make_unique_path

REPORTED_PERCENTILES = (1, 25, 50, 75, 99)
LINE_ITEM_COLUMNS = (
    "l_quantity",
    "l_returnflag",
    "l_extendedprice",
    "l_linestatus",
    "l_discount",
    "l_tax",
)


def numeric_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric field's exact median for imputation, and its mean and standard deviation for scaling."""
    stats = _join_numeric_field_names(
        _build_value_profile(spark, data_dir, NUMERIC_FIELDS).numeric_stats()
    )
    return stats.select(
        "field_name", "present_rows", "median", "mean", "std", "spread"
    ).fillna(0, "present_rows")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted categories, mode and one-hot feature names for each text field."""
    return _build_value_profile(spark, data_dir, TEXT_FIELDS).category_dictionary()


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in intake records with the training medians and modes."""
    imputed = features.fill_missing(
        read_table(spark, data_dir, "intake_records"),
        _build_value_profile(spark, data_dir),
    )
    return imputed.select("record_id", *FIELDS, "missing_fields")


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save imputation, scaling and one-hot encoding, then build feature vectors for intake records."""
    fitted_features = _build_value_profile(spark, data_dir).all_features
    save_features(
        spark, fitted_features, output_dir or make_unique_path(spark, "feature_matrix")
    )
    vectors = features.with_feature_vector(
        read_table(spark, data_dir, "intake_records"), fitted_features
    )
    return vectors.select("record_id", "features")


def selected_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save preprocessing and feature selection, then build model input vectors for intake records."""
    output_dir = output_dir or make_unique_path(spark, "selected_feature_matrix")
    selected = select_features(_build_value_profile(spark, data_dir))[NO_FOLD]
    save_features(spark, [entry.feature for entry in selected], output_dir)
    saved_features = load_features(spark, output_dir)
    vectors = features.with_feature_vector(
        read_table(spark, data_dir, "intake_records"), saved_features
    )
    return vectors.selectExpr(
        "record_id",
        f"{features.feature_names(saved_features)} AS feature_names",
        "features",
    )


def out_of_fold_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale each labelled record's numeric fields using statistics from the other folds only."""
    scaled = features.scale_out_of_fold(
        with_folds(read_labelled_screenings(spark, data_dir)), NUMERIC_FIELDS, FOLDS
    )
    return scaled.select("record_id", "label", "fold", "scaled")


def preprocess_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same type-driven preprocessing to ``lineitem`` and return the resulting features and their ranges."""
    line_items = read_table(spark, data_dir, "lineitem").select(*LINE_ITEM_COLUMNS)
    profile = ValueProfile(
        clean_columns(line_items, LINE_ITEM_COLUMNS), LINE_ITEM_COLUMNS
    )
    return features.feature_ranges(profile)


def intake_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift of intake records from the training data, in standard deviations."""
    records = read_table(spark, data_dir, "intake_records")
    return features.monthly_drift(
        records, _build_value_profile(spark, data_dir, NUMERIC_FIELDS)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of each numeric field."""
    return features.estimated_quantiles(
        read_labelled_screenings(spark, data_dir), NUMERIC_FIELDS, REPORTED_PERCENTILES
    )


def mutual_information_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by mutual information with the label and flag the selected ones."""
    return ranked_features(_build_value_profile(spark, data_dir))


def neighbor_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric field's mutual information with the label using k-nearest neighbours (k-NN)."""
    profile = _build_value_profile(spark, data_dir, NUMERIC_FIELDS)
    row_count_expr = f"bigint({sum(profile.class_sizes())}) AS row_count"
    return _join_numeric_field_names(neighbor_information(profile)).selectExpr(
        "field_name", row_count_expr, "score"
    )


def neighbor_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by k-NN mutual information to show whether binning affects feature selection."""
    return ranked_features(
        _build_value_profile(spark, data_dir), scorer=neighbor_information
    )


def _join_numeric_field_names(results: DataFrame) -> DataFrame:
    """Left join the numeric field names to `results`, keeping fields that have no result."""
    fields = create_small_dataframe(
        results.sparkSession,
        enumerate(NUMERIC_FIELDS),
        "field_no int, field_name string",
    )
    return fields.join(results, "field_no", "left")


def _build_value_profile(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = FIELDS
) -> ValueProfile:
    return ValueProfile(read_labelled_screenings(spark, data_dir), fields)
