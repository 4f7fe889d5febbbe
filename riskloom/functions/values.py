"""Expressions for trimming strings, normalizing missing values, parsing numbers and encoding labels."""

from collections.abc import Collection, Mapping

from riskloom.functions.sql import literal, literals
from riskloom.schema import LABELS, MISSING_TOKENS

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# A record's event time: the screening time, falling back to the time it was received.
VISIT_TIME = "coalesce(screened_at, received_at)"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim_to_null(text: str, common_values: Collection[str] = ()) -> str:
    """Trim a string, returning null if the result is empty. Values in `common_values` skip the expensive trim."""
    trim_expr = f"nullif({trimmed(text)}, '')"
    return (
        f"IF({text} IN ({literals(common_values)}), {text}, {trim_expr})"
        if common_values
        else trim_expr
    )


def nullify_missing_tokens(trimmed_cell: str) -> str:
    """Replace a cell with null if it matches a missing-value token."""
    return f"IF({trimmed_cell} IN ({literals(MISSING_TOKENS)}), NULL, {trimmed_cell})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def decimal_number(trimmed_text: str) -> str:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a finite double; null if invalid."""
    return f"IF({trimmed_text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({trimmed_text} AS double)')}, NULL)"


def encode_label(target: str, label_mapping: Mapping[str, int] = LABELS) -> str:
    """Encode a target string as 1 or 0, or null if unknown. The string is trimmed only if it has no exact match."""
    map_expr = (
        f"map({literals(item for pair in label_mapping.items() for item in pair)})"
    )
    return f"coalesce(try_element_at({map_expr}, {target}), try_element_at({map_expr}, {trimmed(target)}))"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS date), 'month')"
