"""Shared input views over the tables in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import labelled_records
from riskloom.operators.evaluation import filter_valid_scores
from riskloom.sources.tables import read_table


def read_labelled_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned training records that have a valid label."""
    return labelled_records(read_table(spark, data_dir, "screenings"))


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged holdout scores that have a ground-truth label and a valid probability."""
    return filter_valid_scores(read_table(spark, data_dir, "past_scores"))
