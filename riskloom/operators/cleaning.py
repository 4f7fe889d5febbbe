"""Missing-value normalisation for all column types, and binary label encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from riskloom.frames import require_columns, with_columns
from riskloom.functions.sql import quoted
from riskloom.functions.values import finite_or_null, encode_label, trim_to_null
from riskloom.schema import DIABETES_TARGET, FIELDS, FORM_CHOICES, Target


def is_numeric(df: DataFrame, column: str) -> bool:
    """Check whether a column has a numeric type. Numeric columns are scaled; all others are categorical."""
    return isinstance(df.schema[column].dataType, NumericType)


def clean_value(df: DataFrame, column: str) -> str:
    """Return a SQL expression that trims strings and converts blank, NaN and infinite values to null."""
    data_type = df.schema[column].dataType
    name = quoted(column)
    if isinstance(data_type, DoubleType | FloatType):
        return finite_or_null(name)
    if isinstance(data_type, NumericType):
        return name
    return trim_to_null(
        name if isinstance(data_type, StringType) else f"string({name})",
        FORM_CHOICES.get(column, ()),
    )


def label_value(records: DataFrame, target: Target = DIABETES_TARGET) -> str:
    """Return a SQL expression for the label: 1, 0 or null. Numeric and boolean targets are cast to int first."""
    if isinstance(records.schema[target.column].dataType, NumericType | BooleanType):
        return encode_label(
            f"string(try_cast({quoted(target.column)} AS int))", target.labels
        )
    return encode_label(f"string({quoted(target.column)})", target.labels)


def clean_columns(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Replace the given columns with their cleaned values. This is idempotent and does not impute nulls."""
    require_columns(df, columns)
    return with_columns(df, {column: clean_value(df, column) for column in columns})


def clean_records(
    records: DataFrame, fields: Sequence[str] = FIELDS, target: Target = DIABETES_TARGET
) -> DataFrame:
    """Clean the fields and target of all records and add ``label``, which is null if the target is unknown."""
    require_columns(records, [*fields, target.column])
    cleaned = {
        column: clean_value(records, column) for column in (*fields, target.column)
    }
    return with_columns(records, cleaned | {"label": label_value(records, target)})


def labelled_records(
    records: DataFrame, fields: Sequence[str] = FIELDS, target: Target = DIABETES_TARGET
) -> DataFrame:
    """Return ``record_id``, cleaned fields and ``label`` for records with a valid label, keeping duplicates."""
    require_columns(records, ["record_id", *fields, target.column])
    cleaned = (f"{clean_value(records, field)} AS {quoted(field)}" for field in fields)
    labelled = records.selectExpr(
        "record_id", *cleaned, f"{label_value(records, target)} AS label"
    )
    return labelled.filter("label IS NOT NULL")


def unlabelled_records(
    records: DataFrame, target: Target = DIABETES_TARGET
) -> DataFrame:
    """Return the unmodified records whose target maps to neither class."""
    return records.filter(f"{label_value(records, target)} IS NULL")
