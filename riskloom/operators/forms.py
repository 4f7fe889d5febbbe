"""Validation rules, defaults and display labels for records posted through the entry form.

A post may be delivered more than once; duplicates can differ only in their arrival time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, require_columns, with_columns
from riskloom.functions.sql import (
    count_true,
    literal,
    literals,
    lookup,
    names_where,
    quoted,
    explode_rows,
)
from riskloom.functions.values import decimal_number, trimmed
from riskloom.operators.cleaning import clean_columns
from riskloom.schema import (
    FIELDS,
    FLAG_FIELDS,
    FORM_CHOICES,
    FORM_DEFAULTS,
    MEASUREMENT_FIELDS,
    NUMERIC_FIELDS,
)


def deduplicate_posts(
    df: DataFrame, agg_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Deduplicate posts, keeping the earliest ``received_at`` and adding any extra aggregates."""
    dedup_keys = ("post_id", "clinic_id", "posted_at", *FIELDS)
    return aggregate(
        df, dedup_keys, {"received_at": "min(received_at)", **(agg_exprs or {})}
    )


def rule_failures(df: DataFrame) -> DataFrame:
    """Return one row per post and invalid field, with the failure reason and the trimmed value."""
    validation_expr = explode_rows(
        {
            "field_name": literal(field),
            "reason": _failure_reason(field),
            "given_value": _submitted_column_name(field),
        }
        for field in FIELDS
    )
    return (
        _with_submitted_values(df)
        .selectExpr("post_id", validation_expr)
        .filter("reason IS NOT NULL")
        .distinct()
    )


def with_failed_field(df: DataFrame) -> DataFrame:
    """Add ``failed_field``, the first invalid field, and its ``reason``. Both are null for valid posts."""
    checked_df = with_columns(
        _with_submitted_values(df),
        {f"_fault_{field}": _failure_reason(field) for field in FIELDS},
    )
    cases = " ".join(
        f"WHEN _fault_{field} IS NOT NULL THEN {literal(field)}" for field in FIELDS
    )
    reason = f"coalesce({', '.join(f'_fault_{field}' for field in FIELDS)})"
    return checked_df.selectExpr(
        *map(quoted, df.columns),
        f"CASE {cases} END AS failed_field",
        f"{reason} AS reason",
    )


def posts_to_records(valid_df: DataFrame) -> DataFrame:
    """Convert validated posts to records by casting their numeric fields to double."""
    cast_exprs = {
        field: f"try_cast({trimmed(field)} AS double)" for field in NUMERIC_FIELDS
    }
    return with_columns(valid_df, cast_exprs)


def fill_form_defaults(df: DataFrame) -> DataFrame:
    """Deduplicate posts and fill omitted fields with the form defaults."""
    return (
        df.select("post_id", *FIELDS)
        .distinct()
        .selectExpr(
            "post_id",
            *(
                f"coalesce({field}, {literal(FORM_DEFAULTS[field])}) AS {field}"
                for field in FIELDS
            ),
            f"{names_where({field: f'{field} IS NULL' for field in FIELDS})} AS defaulted_fields",
        )
    )


def decode_choices(df: DataFrame) -> DataFrame:
    """Map stored codes to the form's display labels. Unknown codes are passed through and counted."""
    codes = {field: f"string({field})" for field in FORM_CHOICES}
    unknown_count = count_true(
        f"{codes[field]} NOT IN ({literals(choices)})"
        for field, choices in FORM_CHOICES.items()
    )
    return clean_columns(df, list(FORM_CHOICES)).selectExpr(
        "record_id",
        *(
            f"{lookup(codes[field], choices, codes[field])} AS {field}"
            for field, choices in FORM_CHOICES.items()
        ),
        f"{unknown_count} AS unknown_codes",
    )


def _submitted_column_name(field: str) -> str:
    return f"_given_{field}"


def _with_submitted_values(df: DataFrame) -> DataFrame:
    require_columns(df, FIELDS)
    return with_columns(
        df,
        {
            _submitted_column_name(field): f"coalesce({trimmed(field)}, '')"
            for field in FIELDS
        },
    )


def _failure_reason(field: str) -> str:
    """Return SQL for a field's validation failure reason. Ranges and choice lists are advisory, not enforced."""
    column = _submitted_column_name(field)
    if field in FLAG_FIELDS:
        return f"IF({column} IN ('0', '1'), NULL, 'not_a_flag')"
    if field in MEASUREMENT_FIELDS:
        return f"CASE WHEN {column} = '' THEN 'blank' WHEN {decimal_number(column)} IS NULL THEN 'not_a_number' END"
    return f"IF({column} = '', 'blank', NULL)"
