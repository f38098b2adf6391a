"""Sentence segmentation and tokenization, with abbreviations learned from corpus counts.

Based on Kiss and Strunk, "Unsupervised Multilingual Sentence Boundary Detection": a short word
that is nearly always followed by a period is an abbreviation, and its period ends a sentence only
before a frequent sentence starter. The model is two word lists, applied as JVM regexes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    try_divide,
)

from buzztape.operators.rows import top_per_group
from buzztape.sources.workspace import stage

# General English: abbreviations that never end a sentence, those that may, and sentence starters.
TITLES = ("mr", "mrs", "ms", "dr", "prof", "vs", "approx")
ABBREVIATIONS = ("inc", "corp", "ltd", "co", "bros", "etc", "jr", "sr", "st", "dept")
SENTENCE_STARTERS = (
    "i",
    "we",
    "you",
    "he",
    "she",
    "it",
    "they",
    "the",
    "this",
    "that",
    "but",
    "my",
)

MAX_ABBREVIATION_LETTERS = 6

# Abbreviations need a minimum share of occurrences with a trailing period, and a minimum share of
# those must be clearly mid-sentence. Starters need a minimum lift over the corpus-wide start rate.
MIN_DOTTED_SHARE = 0.75
MIN_CONTINUED_SHARE = 0.2
MIN_STARTER_LIFT = 2

# Z-score of the Wilson lower bound, which keeps rare words from qualifying by chance.
WILSON_Z_SCORE = 2

# Matches a word, plus any unambiguous sentence end before it, trailing period and continuation cue.
_WORD_OCCURRENCE = r"(?U)(?:[!?\n]\h*+)?(?<![\w'’.])\p{L}++(?!\w)(?:\.(?![.\w])(?:[,;:]| (?=[\p{Ll}\d]))?)?"

_ALNUM = r"[\p{L}\p{M}\p{N}]"
_INITIALS = r"(?:\p{L}\.){2,4}"
_NEGATION_SUFFIX = rf"(?i:n['’]t)(?!{_ALNUM})"

# Fast path: most text is plain ASCII words separated by single spaces. No boundary or token rule
# applies within such a run, so it is consumed without evaluating any.
_PLAIN_WORD = r"(?-U:\p{Alnum}++)"
_NON_BOUNDARY_SPAN = rf"(?:(?: ?+{_PLAIN_WORD})++|(?s:.))"


@dataclass(frozen=True)
class SentenceModel:
    """Sentence splitter whose word lists contain letters only and are matched ignoring case."""

    abbreviations: tuple[str, ...] = ABBREVIATIONS
    starters: tuple[str, ...] = SENTENCE_STARTERS

    def cut(self, text: Column, spaced: bool = False) -> Column:
        """Split text into sentences, each a non-empty token array. Null or blank text yields none.

        Tokens cover every character except Unicode whitespace. With `spaced`, each token also keeps
        its leading whitespace. A line break always ends a sentence.
        """
        return self._cut(text, self._token(), spaced)

    def lines(self, text: Column, spaced: bool = False) -> Column:
        """Split text like `cut`, but return each sentence as a string of space-separated tokens.

        This is cheaper to store and transfer, and runs of plain words need no tokenizing.
        """
        sentences = self._cut(
            text, rf"(?: ?+{_PLAIN_WORD}(?![^ ]))++|{self._token()}", spaced
        )
        return transform(sentences, lambda sentence: concat_ws(" ", sentence))

    def _cut(self, text: Column, pattern: str, spaced: bool) -> Column:
        token_regex = lit(rf"(?U)\G\s*+({pattern})")
        # Avoid `split`, which would recompile the pattern (it grows with the word lists) per row.
        sentence_regex = lit(
            rf"\G{_NON_BOUNDARY_SPAN}(?:(?!{self._boundary()}){_NON_BOUNDARY_SPAN})*+"
        )
        sentences = transform(
            regexp_extract_all(coalesce(text, lit("")), sentence_regex, 0),
            lambda sentence: regexp_extract_all(
                sentence, token_regex, 0 if spaced else 1
            ),
        )
        return F.filter(sentences, lambda tokens: size(tokens) > 0)

    def _token(self) -> str:
        abbreviation = _regex_alternation((*TITLES, *self.abbreviations))
        patterns = (
            rf"{_PLAIN_WORD}(?![^ ])",
            rf"(?=\p{{L}}++\.)(?:{_INITIALS}|{abbreviation}\.)(?!\.|{_ALNUM})",
            rf"\d++(?:[.,:/]\d++)++{_ALNUM}*+",
            _NEGATION_SUFFIX,
            rf"(?={_ALNUM}++['’]){_ALNUM}+?(?={_NEGATION_SUFFIX})",
            rf"{_ALNUM}++(?:-{_ALNUM}++|\.(?:\p{{L}}|\d++)(?!{_ALNUM}))*+",
            rf"(?<=[\w.])['’](?i:s|m|d|ll|re|ve)(?!{_ALNUM})",
            r"\.++",
            # Any other character, with its combining marks, skin tone modifiers and joined emoji.
            r"\S(?:[\p{M}\x{1F3FB}-\x{1F3FF}]|\u200d\p{So})*+",
        )
        return "|".join(patterns)

    def _boundary(self) -> str:
        title, abbreviation = (
            rf"\b{_regex_alternation(words)}\."
            for words in (TITLES, self.abbreviations)
        )
        abbreviation_or_initials = rf"{abbreviation}|\b\p{{L}}\.\p{{L}}\."
        starter = rf"\s++(?=\p{{Lu}}){_regex_alternation(self.starters)}\b"
        sentence_end = rf"(?<=[.!?…][\"'’”)\]]{{0,3}})(?<!{title})(?:(?<!{abbreviation_or_initials})|(?={starter}))"
        return rf"(?U)(?=\s)(?<=\S)(?:(?=\h*+\v)|{sentence_end})|(?<=[。！？])(?![。！？\p{{Pe}}\p{{Pf}}])"


def train_sentence_model(texts: DataFrame, max_words: int = 500) -> SentenceModel:
    """Train on the `text` column, adding up to `max_words` most frequent candidates to each list.

    Occurrences are pre-aggregated by exact spelling, so only distinct values are parsed.
    """
    occurrence, count = col("use"), col("count")
    occurrences = regexp_extract_all(
        concat(lit("\n"), "text"), lit(_WORD_OCCURRENCE), 0
    )
    conditions = {
        "uses": lit(True),
        "dotted": occurrence.contains("."),
        "continued": occurrence.rlike(r"\.."),
        "openings": occurrence.rlike(r"\A\P{L}"),
    }
    word_stats = stage(
        texts.select(explode_outer(occurrences).alias("use"))
        .groupBy("use")
        .count()
        .groupBy(lower(regexp_extract(occurrence, r"\p{L}+", 0)).alias("word"))
        .agg(
            *(
                F.sum(count * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            )
        ),
        opening_share=try_divide(F.sum("openings"), F.sum("uses")),
    )
    is_abbreviation = (
        length("word").between(2, MAX_ABBREVIATION_LETTERS)
        & (_wilson_lower_bound("dotted") >= MIN_DOTTED_SHARE)
        & (col("continued") >= MIN_CONTINUED_SHARE * col("dotted"))
    )
    is_starter = _wilson_lower_bound("openings") >= MIN_STARTER_LIFT * (
        word_stats.totals["opening_share"] or 1
    )
    candidates = word_stats.rows.filter(is_abbreviation | is_starter).withColumn(
        "shortened", is_abbreviation
    )
    frequency_order = [desc("uses"), "word"]
    top_words = top_per_group(
        candidates, ["shortened"], frequency_order, max_words, "rank"
    ).collect()
    word_stats.discard()
    return SentenceModel(
        tuple(
            sorted({*ABBREVIATIONS, *(row.word for row in top_words if row.shortened)})
        ),
        tuple(
            sorted(
                {
                    *SENTENCE_STARTERS,
                    *(row.word for row in top_words if not row.shortened),
                }
            )
        ),
    )


def _wilson_lower_bound(count_col: str) -> Column:
    """Return the lower bound of the Wilson score interval for `count_col` / `uses`."""
    successes = col(count_col)
    trials = col("uses")
    z_squared = WILSON_Z_SCORE**2
    margin = WILSON_Z_SCORE * sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?i:{'|'.join(words)})"
