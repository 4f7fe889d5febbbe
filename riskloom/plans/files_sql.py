"""DuckDB reference SQL for the upload queries in `files`.

DuckDB cannot decode GB18030, so the training file queries have no reference SQL.
"""

from riskloom.plans.inputs_sql import (
    RISK_COLUMNS,
    RISK_COLUMNS_WITH_NOTE,
    parse_number_sql,
    score_records_sql,
    trim_sql,
)
from riskloom.schema import FIELDS, FILE_HEADERS, MISSING_TOKENS, NUMERIC_FIELDS

_CELL_PATTERN = r'"(?:[^"]|"")*"|[^",\n]*'

# Match each cell with its trailing comma or line terminator; the count of preceding line terminators is its row index.
_UPLOAD_ROWS = rf"""(
    WITH texts AS (
        SELECT upload_id, regexp_replace(try(decode(file_bytes)), '^\x{{FEFF}}', '') || chr(13) || chr(10) AS body
        FROM uploads WHERE lower(file_name) LIKE '%.csv'
    ), tokens AS (
        SELECT upload_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no FROM (
            SELECT upload_id, regexp_extract_all(body, '(?:{_CELL_PATTERN})(?:,|\r?\n)') AS found FROM texts
            WHERE regexp_full_match(body, '(?:(?:{_CELL_PATTERN})(?:,|\r?\n))*')
        )
    ), raw_cells AS (
        SELECT upload_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
            count(*) FILTER (ends_with(token, chr(10))) OVER (
                PARTITION BY upload_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS line_no
        FROM tokens
    ), lines AS (
        SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS sample_id,
            list(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) ORDER BY token_no) AS cells
        FROM raw_cells GROUP BY upload_id, line_no HAVING list(raw) != ['']
    ), by_header AS (
        SELECT upload_id, sample_id, header, len(cells) > len(header) AS too_long,
            {", ".join(trim_sql(f"cells[list_position(header, '{FILE_HEADERS[f]}')]") + f" AS {f}" for f in FIELDS)}
        FROM lines JOIN (SELECT upload_id, cells AS header FROM lines WHERE sample_id = 0) USING (upload_id)
    )
    SELECT * REPLACE ({", ".join(f"if({f} IN {MISSING_TOKENS}, NULL, {f}) AS {f}" for f in FIELDS)}) FROM by_header
)"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND {parse_number_sql(name)} IS NULL)"
    for name in NUMERIC_FIELDS
)

UPLOAD_ADMISSION_REPORT = f"""
SELECT upload_id, CASE
    WHEN lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xlsm' THEN 'workbook'
    WHEN file_name IS NULL OR lower(file_name) NOT LIKE '%.csv' THEN 'unsupported'
    WHEN row_count IS NULL THEN 'unreadable'
    WHEN len(missing_columns) > 0 THEN 'missing_columns'
    WHEN row_count = 0 THEN 'empty'
    WHEN bad_number THEN 'bad_number'
    ELSE 'accepted'
END AS status, missing_columns, row_count
FROM uploads LEFT JOIN (
    SELECT upload_id, count(*) - 1 AS row_count, bool_or(sample_id > 0 AND ({_HAS_INVALID_NUMBER})) AS bad_number,
        any_value([name FOR name IN {[FILE_HEADERS[name] for name in FIELDS]} IF NOT list_contains(header, name)])
        AS missing_columns
    FROM {_UPLOAD_ROWS} GROUP BY upload_id HAVING NOT bool_or(too_long)
) USING (upload_id)
"""

_ACCEPTED_ROWS = f"""(
    SELECT * REPLACE ({", ".join(f"{parse_number_sql(name)} AS {name}" for name in NUMERIC_FIELDS)})
    FROM {_UPLOAD_ROWS} JOIN ({UPLOAD_ADMISSION_REPORT}) USING (upload_id) WHERE status = 'accepted' AND sample_id > 0
)"""

SCORED_UPLOAD_ROWS = score_records_sql(_ACCEPTED_ROWS, "upload_id, sample_id")

SCORE_CSV_UPLOADS = (
    f"SELECT upload_id, sample_id, {RISK_COLUMNS_WITH_NOTE} FROM {SCORED_UPLOAD_ROWS}"
)

UPLOAD_PREVIEW = f"""
SELECT upload_id, sample_id, row_count AS total_rows, {RISK_COLUMNS} FROM {SCORED_UPLOAD_ROWS} WHERE sample_id <= 30
"""

LATEST_UPLOAD_DOWNLOAD = f"""
SELECT clinic_id, upload_id, sample_id, {RISK_COLUMNS} FROM {SCORED_UPLOAD_ROWS} JOIN uploads USING (upload_id)
QUALIFY rank() OVER (PARTITION BY clinic_id ORDER BY received_at DESC, upload_id DESC) = 1
"""
