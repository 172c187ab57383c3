"""Synthetic test documents."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key block node spans shard group point words content new_text rest place kept distance"
    " ids piece length score part turns segments digest payload rank"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wü xa yo zu".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    """Generate ``count`` random words with sentence punctuation and line breaks."""
    rng = random.Random(str(seed))
    parts = []
    separator = "."
    for word in words(seed, count):
        word = word.capitalize() if "." in separator else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append(word + separator)
    return "".join(parts).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (
            doc_id,
            text,
            *(metadata or ("en", "web")),
            None if text is None else len(text),
        )
        for doc_id, text, *metadata in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows covering null, empty and very long texts, a very long word, null and duplicate
    IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, generate_text("long", long_text_words)),
        (9006, "x" * 20_000),
        (9007, "Ünï\u00a0code 𝔘 😀 İ K ΟΔΟΣ e\u0301 \x00 \ufeff end"),
        (9008, generate_text("twice", 70)),
        (9008, generate_text("twice", 70)),
        (9009, generate_text("one id", 70)),
        (9009, generate_text("two texts", 70)),
        (9010, generate_text("no peers", 70), None, None),
        (None, generate_text("no id", 70)),
        (-5, generate_text("negative", 70)),
    ]
