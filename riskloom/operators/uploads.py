"""Parsing and validation of files uploaded for scoring.

Each file is accepted or rejected as a whole; an invalid file never fails the job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.frames import aggregate
from riskloom.functions.cells import (
    decode_missing_headers,
    missing_headers_mask,
    cell_for_column,
)
from riskloom.functions.values import decimal_number
from riskloom.schema import FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from riskloom.sources.csv_files import parse_csv_rows, decode_utf8
from riskloom.sources.workbooks import workbook_rows

IS_ACCEPTED = "status = 'accepted'"
IS_WORKBOOK = "coalesce(endswith(lower(file_name), '.xlsx') OR endswith(lower(file_name), '.xlsm'), false)"
IS_CSV = "coalesce(endswith(lower(file_name), '.csv'), false)"

_UPLOAD_KEYS = ("upload_id", "refusal")


def parse_uploads(uploads: DataFrame, include_workbooks: bool = False) -> DataFrame:
    """Parse each upload into a header (``row_no`` 0) and data rows.

    Rows contain typed fields and the error flags required by `validate_uploads`.
    Reading workbooks is opt-in because it requires a second scan and parsing in Python.
    """
    rejection_expr = f"CASE WHEN {IS_WORKBOOK} THEN 'workbook' WHEN NOT {IS_CSV} THEN 'unsupported' END"
    decoded_uploads = (
        uploads.filter(f"NOT {IS_WORKBOOK}") if include_workbooks else uploads
    ).selectExpr(
        "upload_id",
        f"{rejection_expr} AS refusal",
        f"IF({IS_CSV}, {decode_utf8('file_bytes')}, NULL) AS text",
    )
    rows = parse_csv_rows(decoded_uploads, _UPLOAD_KEYS)
    if include_workbooks:
        workbooks = uploads.filter(IS_WORKBOOK).selectExpr(
            "upload_id", "string(NULL) AS refusal", "file_bytes"
        )
        rows = rows.unionByName(workbook_rows(workbooks, _UPLOAD_KEYS))

    passthrough_cols = (*_UPLOAD_KEYS, "row_no", "broken")
    cells = rows.selectExpr(
        *passthrough_cols,
        f"{missing_headers_mask(FIELDS)} AS absent",
        *(f"{cell_for_column(field)} AS {field}_cell" for field in FIELDS),
    )
    has_invalid_number = " OR ".join(
        f"({field}_cell IS NOT NULL AND {field} IS NULL)" for field in NUMERIC_FIELDS
    )
    return cells.selectExpr(
        *passthrough_cols,
        "absent",
        *(f"{field}_cell AS {field}" for field in TEXT_FIELDS),
        *(f"{decimal_number(f'{field}_cell')} AS {field}" for field in NUMERIC_FIELDS),
        f"row_no > 0 AND ({has_invalid_number}) AS bad_number",
    )


def validate_uploads(
    rows: DataFrame,
    count_conditions: Mapping[str, str] | None = None,
    gathered: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate each upload and return its ``status``, ``missing_columns`` and ``row_count``.

    Each entry in `count_conditions` adds a count of matching data rows, which is 0 for a rejected upload.
    Each entry in `gathered` adds a custom aggregate over the upload's rows.
    """
    count_conditions, gathered = count_conditions or {}, gathered or {}
    agg_exprs = {
        "readable": "NOT bool_or(broken)",
        "absent": "max(absent)",
        "data_rows": "count_if(row_no > 0)",
        "bad_number": "bool_or(bad_number)",
        **gathered,
    }
    agg_exprs |= {
        name: f"count_if(row_no > 0 AND {condition})"
        for name, condition in count_conditions.items()
    }
    status_expr = """CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN NOT readable THEN 'unreadable'
        WHEN absent != 0 THEN 'missing_columns'
        WHEN data_rows = 0 THEN 'empty'
        WHEN bad_number THEN 'bad_number'
        ELSE 'accepted'
    END"""
    return aggregate(rows, _UPLOAD_KEYS, agg_exprs).selectExpr(
        "upload_id",
        f"{status_expr} AS status",
        f"IF(readable, {decode_missing_headers('absent', FIELDS)}, NULL) AS missing_columns",
        "IF(readable, data_rows, NULL) AS row_count",
        *(f"IF({IS_ACCEPTED}, {name}, 0) AS {name}" for name in count_conditions),
        *gathered,
    )


def get_latest_upload_per_clinic(uploads: DataFrame) -> DataFrame:
    """Return each clinic's latest upload by ``received_at``, breaking ties by the highest ``upload_id``.

    Uploads with a null ``clinic_id`` form their own group.
    """
    latest_uploads = aggregate(
        uploads, ["clinic_id"], {"newest": "max(struct(received_at, upload_id))"}
    )
    return latest_uploads.select("clinic_id", "newest.*")
