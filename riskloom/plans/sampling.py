"""Queries that assign splits, folds and class weights to labelled records."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sampling
from riskloom.plans.inputs import read_labelled_screenings
from riskloom.schema import FIELDS


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled records to a stratified 60/20/20 split with exact proportions per class."""
    return sampling.with_split(
        read_labelled_screenings(spark, data_dir).select("record_id", "label")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled records to five shuffled, equally sized folds, stratified by label."""
    return sampling.with_folds(
        read_labelled_screenings(spark, data_dir).select("record_id", "label")
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled record so that both classes have the same total weight."""
    return sampling.with_balanced_weights(
        read_labelled_screenings(spark, data_dir).select("record_id", "label")
    )


def split_twin_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdout records that have a duplicate in the training split, since this leakage inflates metrics."""
    return sampling.flag_duplicate_leakage(
        sampling.with_split(read_labelled_screenings(spark, data_dir)), FIELDS
    )
