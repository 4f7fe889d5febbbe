"""Sample documents for the tests. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 ... !!!",
    "One",
    "Two WORDS",
    "ÉCOLE École İstanbul \u212aelvin no\u00a0break\u3000wide \x00 zero\x0bvertical\x1cseparator",
    "日本語 😀😀 it's  we'll   \n\n x <|endoftext|>  <|endoftext|>y é é ",
    "x" * 3_000,
    "again and " * 35_000,
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "key",
        "_key",
        "node",
        "root",
        "found",
        "plan",
        "origin",
        "own",
        "size",
        "epoch",
        "a.b",
    ),
    *("serial", "id", "row", "place", "content", "count"),
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze ba do"
) -> str:
    """Generate a text of random words, each with one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_document_rows(texts: Iterable[str | None], **columns: Sequence) -> list[dict]:
    """Build document rows with non-contiguous IDs, cycling through the values of each extra column."""
    return [
        {"doc_id": 3 * i - 5, "text": text}
        | {name: values[i % len(values)] for name, values in columns.items()}
        for i, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and the `CONFLICTING_COLUMN_NAMES` columns."""
    df = create_small_dataframe(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return df.selectExpr(
        "*", *(f"'untouched' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
