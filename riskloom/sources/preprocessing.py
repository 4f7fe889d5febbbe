"""Save and load standalone fitted preprocessing parameters for externally trained models."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.errors import ModelError
from riskloom.frames import create_small_dataframe
from riskloom.model import Feature
from riskloom.sources.sinks import write_table
from riskloom.workspace import exists

_TABLE_NAME = "preprocessing"
_SCHEMA = "slot int, feature_name string, field_name string, category string, fill_value double, center double, spread double"


def save_features(
    spark: SparkSession, features: Sequence[Feature], output_dir: str
) -> None:
    """Write the ``preprocessing`` table, with one row per feature holding its name and parameters."""
    rows = [
        (
            slot,
            feature.name,
            feature.field,
            feature.category,
            feature.fill,
            feature.center,
            feature.spread,
        )
        for slot, feature in enumerate(features)
    ]
    write_table(
        create_small_dataframe(spark, rows, _SCHEMA).coalesce(1),
        output_dir,
        _TABLE_NAME,
    )


def load_features(spark: SparkSession, output_dir: str) -> tuple[Feature, ...]:
    """Load the features written by `save_features`, in their original order."""
    if not exists(spark, f"{output_dir}/{_TABLE_NAME}"):
        raise ModelError(f"No preprocessing is saved in {output_dir}")
    rows = sorted(
        spark.read.schema(_SCHEMA).parquet(f"{output_dir}/{_TABLE_NAME}").collect()
    )
    return tuple(
        Feature(row.field_name, row.category, row.fill_value, row.center, row.spread)
        for row in rows
    )
