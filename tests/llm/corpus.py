"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key block bucket shard kind digest content size words count kept rank score node chunk "
    "others document copy site line keys page weight target text_hash n_tokens"
).split() + ["odd.name"]

SYLLABLES = {
    "en": "th ing er wh ou ly ed sh ea".split(),
    "de": "sch ung keit ei ä ß pf ge tz".split(),
    "ru": "ст но ов ра ко ли же ый ть".split(),
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words from the given language's syllables."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Cover nulls in each column, blank, letterless and long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_row = (907, generate_text(rng, 30), "en", "b")
    return [
        (900, None, "en", "a"),
        (901, "", "de", "a"),
        (902, " \t\r\n\x0b\x0c", None, None),
        (903, "123 456 !!!", "en", "b"),
        (904, "é É \x00 \U0001f600 漢字", None, "é"),
        (905, generate_text(rng, 40_000, "de"), "de", None),
        (906, "x" * 3000, None, "a"),
        duplicate_row,
        duplicate_row,
        (908, generate_text(rng, 20), "en", "b"),
        (908, generate_text(rng, 20, "ru"), "ru", "b"),
        (None, generate_text(rng, 25), "en", "a"),
        (None, duplicate_row[1], "en", "a"),
        (None, None, None, None),
    ]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
