"""Parse CSV files stored in a binary column, each with its own header.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting, so these files are
parsed with regular expressions in the JVM. Each file is first split into blocks of lines, which are
repartitioned so that many tasks can parse a single large file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.cells import HEADER_POSITIONS
from riskloom.functions.sql import literal
from riskloom.functions.values import nullify_missing_tokens, trimmed
from riskloom.schema import BYTE_ORDER_MARK
from riskloom.workspace import session_settings

LINES_PER_BLOCK = 1_000

# Spark needs these settings to support GB18030 and to decode invalid bytes without failing.
LENIENT_DECODING_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long input.
_LINE_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_BLOCK_PATTERN = rf"(?:{_LINE_PATTERN}(?:\r?\n)*+){{1,{LINES_PER_BLOCK}}}+"
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"

# Fast path: a line of printable ASCII with no quotes, and spaces only inside cells, needs no unquoting or trimming.
_SIMPLE_LINE_PATTERN = r"\A(?:[!#-~]++|(?<=[^,]) (?=[^,]))*+\z"


def decode_utf8(bytes_expr: str) -> str:
    """Return a SQL expression that decodes bytes as UTF-8, or yields null if they are invalid."""
    return f"try_validate_utf8(string({bytes_expr}))"


def decode_files(files_df: DataFrame) -> DataFrame:
    """Add the detected ``encoding`` of ``file_bytes`` (utf-8, else gb18030, else null) and the decoded ``text``."""
    # Invalid bytes decode to replacement characters, so they fail the round-trip check.
    encoding_expr = """CASE
        WHEN is_valid_utf8(string(file_bytes)) THEN 'utf-8'
        WHEN encode(decode(file_bytes, 'GB18030'), 'GB18030') = file_bytes THEN 'gb18030'
    END"""
    text_expr = "CASE encoding WHEN 'utf-8' THEN string(file_bytes) WHEN 'gb18030' THEN decode(file_bytes, 'GB18030') END"
    with session_settings(files_df.sparkSession, LENIENT_DECODING_CONF):
        return files_df.selectExpr(
            "*", f"{encoding_expr} AS encoding", f"{text_expr} AS text"
        )


def parse_csv_rows(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse each file's ``text`` into rows of `keys`, ``header``, ``places``, ``row_no``, ``cells`` and ``broken``.

    Every file yields a header row (row 0), even if it has no header. Cells are unquoted and trimmed, and missing
    values become null. A row is flagged ``broken`` if it is missing, has malformed quoting or is wider than the header.
    """
    body_expr = (
        f"IF(startswith(text, {literal(BYTE_ORDER_MARK)}), substring(text, 2), text)"
    )
    bodies_df = files_df.selectExpr(
        *keys,
        f"{body_expr} AS body",
        f"regexp_extract(body, r'{_LINE_PATTERN}', 0) AS first_line",
    )
    file_cols = (*keys, "header", "places", "width")
    blocks_df = (
        bodies_df.selectExpr("*", f"{split_cells('first_line')} AS header")
        .selectExpr("*", f"{HEADER_POSITIONS} AS places", "array_size(header) AS width")
        .selectExpr(
            *file_cols,
            f"posexplode_outer(regexp_extract_all(body, r'{_BLOCK_PATTERN}', 0)) AS (block_no, block)",
        )
    )
    lines_df = blocks_df.repartition(*keys, "block_no").selectExpr(
        *file_cols,
        "block_no",
        f"posexplode_outer(regexp_extract_all(block, r'{_LINE_PATTERN}', 0)) AS (line_no, line)",
    )
    trimmed_cells_expr = f"transform({split_cells('line')}, cell -> {trimmed('cell')})"
    cells_expr = f"IF(line RLIKE r'{_SIMPLE_LINE_PATTERN}', split(line, ',', -1), {trimmed_cells_expr})"
    return lines_df.selectExpr(
        *keys,
        "header",
        "places",
        f"coalesce(bigint(block_no) * {LINES_PER_BLOCK} + line_no, 0) AS row_no",
        f"transform({cells_expr}, cell -> {nullify_missing_tokens('cell')}) AS cells",
        "coalesce(array_size(cells) > width, true) AS broken",
    )


def split_cells(line_expr: str) -> str:
    """Return a SQL expression that splits a line into unquoted cells, or yields null if its quoting is malformed."""
    unquote_expr = """IF(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE
        WHEN NOT contains({line_expr}, '"') THEN split({line_expr}, ',', -1)
        WHEN {line_expr} RLIKE r'{_VALID_LINE_PATTERN}'
            THEN transform(regexp_extract_all({line_expr} || ',', r'({_CELL_PATTERN}),', 1), raw -> {unquote_expr})
    END"""
