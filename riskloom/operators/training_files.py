"""Parsing, validation and column type inference for labelled CSV training files."""

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.functions.cells import (
    decode_missing_headers,
    missing_headers_mask,
    cell_for_column,
    column_position,
)
from riskloom.functions.values import decimal_number, encode_label
from riskloom.schema import FIELDS, NUMERIC_FIELDS, TARGET, TRAINING_COLUMNS
from riskloom.sources.csv_files import parse_csv_rows, decode_files

_FILE_KEYS = ("file_id", "encoding")
_VALIDATION_COLUMNS = ("is_data", "broken", "absent", TARGET, "label")


def parse_training_files(files: DataFrame) -> DataFrame:
    """Parse each file into a header (``row_no`` 0) and data rows, with typed fields, a label and the raw cells."""
    rows = parse_csv_rows(decode_files(files), _FILE_KEYS).selectExpr(
        "*",
        "row_no > 0 AS is_data",
        f"{missing_headers_mask(TRAINING_COLUMNS)} AS absent",
        *(f"{cell_for_column(field)} AS {field}" for field in FIELDS),
        f"IF(row_no > 0, {cell_for_column(TARGET)}, NULL) AS {TARGET}",
    )
    return with_columns(
        rows,
        {field: decimal_number(field) for field in NUMERIC_FIELDS}
        | {"label": encode_label(TARGET)},
    )


def validate_training_files(rows: DataFrame) -> DataFrame:
    """Validate each file and return its ``encoding``, ``status``, ``missing_columns`` and ``row_count``."""
    return _aggregate_file_checks(rows.selectExpr("*", "1 AS copies"), {})


def build_file_reports(rows: DataFrame) -> DataFrame:
    """Return the `validate_training_files` report plus ``incomplete_rows`` and ``repeated_rows`` counts.

    Incomplete and duplicate rows do not cause a file to be rejected.
    """
    padded_expr = "concat(cells, array_repeat(string(NULL), size(header) - size(cells))) AS padded"
    distinct_rows = aggregate(
        rows.selectExpr("*", padded_expr),
        [*_FILE_KEYS, *_VALIDATION_COLUMNS, "padded"],
        {"copies": "count(*)"},
    )
    count_exprs = {
        "incomplete_rows": "IF(exists(padded, cell -> cell IS NULL), copies, 0)",
        "repeated_rows": "copies - 1",
    }
    return _aggregate_file_checks(distinct_rows, count_exprs)


def infer_column_types(rows: DataFrame) -> DataFrame:
    """Return the inferred type, null count and feature count for each column of every readable, non-empty file."""
    cells = rows.selectExpr(
        "file_id",
        "is_data",
        "broken",
        "cells",
        f"{column_position(TARGET)} + 1 AS target_no",
        "posexplode(header) AS (place, column_name)",
    ).selectExpr(
        "*", "place + 1 AS column_no", "IF(is_data, get(cells, place), NULL) AS cell"
    )
    column_keys = ["file_id", "column_no", "column_name", "target_no"]
    value_counts = aggregate(
        cells,
        [*column_keys, "cell"],
        {"copies": "count_if(is_data)", "broken": "bool_or(broken)"},
    )
    agg_exprs = {
        "usable": "sum(copies) > 0 AND NOT bool_or(broken)",
        "all_numbers": f"bool_and(cell IS NULL OR {decimal_number('cell')} IS NOT NULL)",
        "missing_cells": "sum(IF(cell IS NULL, copies, 0))",
        "distinct_values": "count(cell)",
    }
    type_expr = "CASE WHEN column_no = target_no THEN 'target' WHEN all_numbers THEN 'numeric' ELSE 'categorical' END"
    feature_count_expr = """CASE
        WHEN column_no = target_no OR distinct_values = 0 THEN 0
        WHEN all_numbers OR distinct_values = 2 THEN 1
        ELSE distinct_values
    END"""
    column_stats = aggregate(value_counts, column_keys, agg_exprs).filter("usable")
    return column_stats.selectExpr(
        "file_id",
        "column_no",
        "column_name",
        f"{type_expr} AS kind",
        "missing_cells",
        f"{feature_count_expr} AS feature_count",
    )


def _aggregate_file_checks(rows: DataFrame, count_exprs: dict[str, str]) -> DataFrame:
    """Validate files from rows weighted by a ``copies`` column, summing `count_exprs` over the data rows."""
    count_exprs = {"row_count": "copies"} | count_exprs
    agg_exprs = {
        "readable": "NOT bool_or(broken)",
        "absent": "max(absent)",
        "targets": f"count(DISTINCT {TARGET})",
        "unlabelled": "bool_or(is_data AND label IS NULL)",
    }
    agg_exprs |= {
        name: f"sum(IF(is_data, {expr}, 0))" for name, expr in count_exprs.items()
    }
    status_expr = """CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN absent != 0 THEN 'missing_columns'
        WHEN row_count = 0 THEN 'empty'
        WHEN targets != 2 THEN 'not_binary'
        WHEN unlabelled THEN 'unexpected_label'
        ELSE 'accepted'
    END"""
    return aggregate(rows, _FILE_KEYS, agg_exprs).selectExpr(
        *_FILE_KEYS,
        f"{status_expr} AS status",
        f"IF(readable, {decode_missing_headers('absent', TRAINING_COLUMNS)}, NULL) AS missing_columns",
        *(f"IF(readable, {name}, NULL) AS {name}" for name in count_exprs),
    )
