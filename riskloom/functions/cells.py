"""Look up the cells of a parsed file by header. Parsed rows have ``places``, ``row_no`` and ``cells`` columns."""

from collections.abc import Sequence

from riskloom.functions.sql import literals, names_where
from riskloom.schema import FILE_HEADERS

# Index of each known column in a file's ``header``, or -1 if missing. Duplicate names use the first occurrence.
HEADER_POSITIONS = f"transform(array({literals(FILE_HEADERS.values())}), name -> int(array_position(header, name)) - 1)"


def column_position(column: str) -> str:
    """Return the zero-based index of a column in the file."""
    return f"places[{list(FILE_HEADERS).index(column)}]"


def cell_for_column(column: str) -> str:
    """Return a row's value for a column, or null if the row is too short or the file lacks the column."""
    return f"get(cells, {column_position(column)})"


def missing_headers_mask(columns: Sequence[str]) -> str:
    """Return a bitmask with a bit set for each column missing from the file."""
    return " | ".join(
        f"IF({column_position(column)} >= 0, 0, {1 << bit})"
        for bit, column in enumerate(columns)
    )


def decode_missing_headers(mask: str, columns: Sequence[str]) -> str:
    """Decode a `missing_headers_mask` into an array of header names."""
    return names_where(
        {
            FILE_HEADERS[column]: f"getbit({mask}, {bit}) = 1"
            for bit, column in enumerate(columns)
        }
    )
