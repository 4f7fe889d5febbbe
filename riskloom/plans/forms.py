"""Queries for the data entry form and its submissions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.scoring import score_posts
from riskloom.operators import forms
from riskloom.sources.model_store import load_model
from riskloom.sources.tables import read_table
from riskloom.workspace import make_unique_path


def score_form_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid form submissions with the best model and report the first invalid field of each rejected one."""
    posts = read_table(spark, data_dir, "form_posts")
    model = load_model(spark, data_dir)
    scores, rejected_posts = score_posts(
        posts, model, output_dir or make_unique_path(spark, "score_form_posts")
    )
    return rejected_posts.select("post_id", "failed_field").unionByName(
        scores.drop("clinic_id"), allowMissingColumns=True
    )


def form_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation failures for each submission so they can be fixed together."""
    return forms.rule_failures(read_table(spark, data_dir, "form_posts"))


def form_defaults_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each submission's omitted fields with defaults, as the form would redisplay it."""
    return forms.fill_form_defaults(read_table(spark, data_dir, "form_posts"))


def display_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the coded values in each intake record to the form's display labels."""
    return forms.decode_choices(read_table(spark, data_dir, "intake_records"))
