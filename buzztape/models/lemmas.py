"""Lemmatization learned from the tagged corpus.

English spelling rules generate candidate stems for an inflected word, and the corpus is used to
pick one: 'movies' could come from 'movy' or 'movie', but only the latter occurs. No dictionary is
needed, and jargon such as 'tendies' or 'yoloed' is handled like any other word. The lemma table is
built from aggregations and one join, so it scales to any vocabulary size.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    create_map,
    inline_outer,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    struct,
    try_element_at,
    when,
)

from buzztape.operators.rows import first_per_key
from buzztape.sources.workspace import stage

# Part-of-speech tags of words that may be inflected, and of words that can be stems.
INFLECTED_TAGS = ("NNS", "VBZ", "VBD", "VBG", "VBL", "BE", "HV", "DO")
STEM_TAGS = ("NN", "NNP", "JJ", "VB", "VBL")

# Common irregular words in general English. Each entry is a lemma followed by its forms.
IRREGULAR = """
    be am is are was were been being 'm 're 's | have has had having 've 's | do does did done
    | go goes went gone | make made | take took taken | see saw seen | know knew known
    | think thought | come came | give gave given | find found | tell told | leave left | keep kept
    | begin began begun | bring brought | write wrote written | say said | speak spoke spoken
    | mean meant | lose lost | pay paid | meet met | spend spent | win won | buy bought | sell sold
    | send sent | build built | sit sat | stand stood | hear heard | eat ate eaten | hold held
    | run ran | fall fell fallen | rise rose risen | break broke broken | forget forgot forgotten
    | choose chose chosen | get got gotten | feel felt | become became | man men | woman women
    | child children | life lives | wife wives"""

# Short syllables double their final consonant, so 'hoping' cannot come from 'hop'.
_SHORT_SYLLABLE = r"\A(?:qu|[^aeiou])+[aeiou][^aeiouwxy]"
_LOST_E = (
    rf"{_SHORT_SYLLABLE}|[cvu]|[^sz][sz]|[bcdfgkptz]l|[dr]g|[lp]et"
    r"|[^aeiou](?:at|id|in|ir|ud|um|ur|ut)"
)
_VERBAL = "(?:ed|ing)"

# (suffix, replacement) pairs in priority order. Stems found in the corpus take precedence.
RULES = (
    (r"(?<=.[^aeiou])ie[sd]", "y"),
    (r"(?<=ss|zz|x|[cs]h)es", ""),
    (r"(?<=..)(?<!s)s", ""),
    (r"(?<=.[soz])es", ""),
    (r"(?<=..)ves", "f"),
    (r"(?<=.[ei]e)d", ""),
    (r"(?<=\A.)ying", "ie"),
    (rf"(?<=[^aeio][aeiou])([bdgmnprt])\1{_VERBAL}", "$1"),
    (rf"({_LOST_E}){_VERBAL}", "$1e"),
    (rf"\A(?!{_SHORT_SYLLABLE}{_VERBAL}\z)([^aeiouy]*+[aeiouy].*){_VERBAL}", "$1"),
    (rf"\A([^aeiouy]*+[aeiouy].*){_VERBAL}", "$1e"),
    (rf"(?<=...)(l)l{_VERBAL}", "$1"),
)


def learn_lemmas(sentences: DataFrame) -> DataFrame:
    """Return `lemma` and `uses` per lowercased `word` and `tag` in the `tokens` and `tags` arrays.

    `lemma_uses` counts how often the lemma itself occurs as a stem; 0 means it was chosen by the
    spelling rules alone. An uninflected word is its own lemma. Tokens without a letter are dropped,
    and empty input produces no rows.
    """
    tagged = sentences.select(inline_outer(arrays_zip("tokens", "tags")))
    # Pre-aggregate by exact spelling so that only distinct tokens are lowercased and filtered.
    token_counts = stage(tagged.groupBy("tokens", "tags").count()).rows
    word_counts = stage(
        token_counts.groupBy(
            lowercase_token(col("tokens")).alias("word"), col("tags").alias("tag")
        )
        .agg(F.sum("count").alias("uses"))
        .filter(col("word").rlike(r"\p{L}"))
    ).rows
    stem_counts = (
        word_counts.filter(col("tag").isin(*STEM_TAGS))
        .groupBy(col("word").alias("lemma"))
        .agg(F.sum("uses").alias("lemma_uses"))
    )
    candidates = word_counts.select(
        "*", posexplode(_candidate_lemmas()).alias("preference", "lemma")
    )
    sort_key = struct(isnull("lemma_uses"), "preference")
    lemmas = first_per_key(
        candidates.join(stem_counts, "lemma", "left"), ["word", "tag"], sort_key
    )
    return lemmas.select("word", "tag", "lemma", "uses", "lemma_uses").fillna(
        0, "lemma_uses"
    )


def lowercase_token(token: Column) -> Column:
    """Lowercase a token and normalize its apostrophes to produce the `word` lookup key."""
    return replace(lower(token), lit("’"), lit("'"))


def _candidate_lemmas() -> Column:
    """Return the candidate lemmas for `word` and `tag`, most likely first."""
    word, tag = col("word"), col("tag")
    entries = (entry.split() for entry in IRREGULAR.split("|"))
    lemma_by_form = {form: lemma for lemma, *forms in entries for form in forms}
    irregular_lemma = try_element_at(
        create_map(*map(lit, chain(*lemma_by_form.items()))), word
    )
    known_lemma = (
        when(tag == "BE", "be")
        .when(tag.isin(*INFLECTED_TAGS), irregular_lemma)
        .otherwise(word)
    )
    rule_stems = [
        when(
            word.rlike(rf"{suffix}\z"),
            regexp_replace(word, rf"{suffix}\z", replacement),
        )
        for suffix, replacement in RULES
    ]
    candidates = array_compact(array(coalesce(*rule_stems, word), *rule_stems))
    return when(known_lemma.isNotNull(), array(known_lemma)).otherwise(
        array_distinct(candidates)
    )
