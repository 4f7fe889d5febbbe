"""Render Python names and values as Spark SQL expressions."""

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral

_PLAIN_TEXT = re.compile(r"[\w .,;:/+-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, Integral):
        return str(int(value))
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def literals(values: Iterable) -> str:
    """Render comma-separated literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def number_array(values: Iterable[float], element_type: str = "double") -> str:
    """Build a numeric array whose values parse as one token at any length and are constant-folded before execution."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"


def lookup(key: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a CASE expression that looks up a key in a small constant mapping."""
    cases = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {default} END"


def struct(members: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in members.items())})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into the given rows of named expressions."""
    return f"inline(array({', '.join(map(struct, rows))}))"


def names_where(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, in order. Names must not contain commas."""
    names = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_remove(split(concat_ws(',', {names}), ','), '')"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the given columns is null."""
    return "(" + " OR ".join(f"{quoted(column)} IS NULL" for column in columns) + ")"
