"""Tokenization, normalization and hashing of forum text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    sha2,
    translate,
    unhex,
)

# A token is a word, optionally with internal dots and hyphens ('BRK.B'), or any other single
# visible character. Parentheses and colons are delimiters, so '(NYSE:ABC)' yields 'NYSE' and 'ABC'.
# \p{Alnum} is equivalent to [A-Za-z0-9] but three times faster on the JVM. Possessive quantifiers
# avoid a stack overflow on words with thousands of dots.
TOKEN = r"\p{Alnum}++(?:[-.]\p{Alnum}++)*+|[^\s():]"

# Delimiter characters, which are never part of a token.
SEPARATORS = " \t\n\v\f\r():"

# Matches '$ABC', but not as a prefix of a longer symbol such as '$ABC1' or '$ABC.B'.
CASHTAG = r"\$([A-Z]{1,5})(?![-.^]?\p{Alnum})"

# A standalone word of two to five uppercase letters.
SYMBOL_LIKE = r"(?<!\p{Alnum})[A-Z]{2,5}(?!\p{Alnum})"


def tokens(text: Column) -> Column:
    """Split text into an ordered array of tokens."""
    return regexp_extract_all(text, lit(TOKEN), 0)


def cashtags(text: Column) -> Column:
    """Extract the distinct cashtag symbols, without the dollar sign."""
    return array_distinct(regexp_extract_all(text, lit(CASHTAG), 1))


def extract_symbol_candidates(text: Column) -> Column:
    """Extract every occurrence of a word that looks like a ticker symbol, listed or not."""
    return regexp_extract_all(text, lit(SYMBOL_LIKE), 0)


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z only. Unicode rules would also turn sharp s (U+00DF) into the ticker 'SS'."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 hash for use as a key in joins, shuffles and streaming state."""
    return unhex(sha2(text, 256))
