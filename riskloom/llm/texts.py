"""Spark SQL text expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

VALID_UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"
WORD_COUNT = r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+'))"
HAS_WORDS = r"text RLIKE r'[^\x20\x09-\x0D]'"


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases only A-Z, with a fast path for pure ASCII text."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translated})"
