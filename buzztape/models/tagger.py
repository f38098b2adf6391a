"""A part-of-speech tagger that learns from unlabelled text and decodes whole sentences.

It is a hidden Markov model, initialized from a small English grammar and fitted to the corpus by
expectation maximisation. In each iteration, every task runs forward-backward over its sentences
and Spark sums the expected counts. Two safeguards keep unsupervised training from drifting:

- Forum text is full of lists, spam and other languages, so each sentence is weighted by the
  probability that it came from the HMM rather than from a unigram background model.
- Every estimate is a geometric mean of the corpus estimate and the grammar prior, regardless of
  corpus size, so a frequently repeated phrase cannot push its words to a tag with a tiny prior.

`max_words` bounds the model size. Out-of-vocabulary words are scored and counted by word shape.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    split,
    struct,
)

from buzztape.functions.text import SEPARATORS, tokens
from buzztape.models import grammar, hmm
from buzztape.models.sentences import SentenceModel, train_sentence_model
from buzztape.sources.workspace import stage
from buzztape.workers import ship_library

ITERATIONS = 3
MAX_WORDS = 100_000
MIN_WORD_COUNT = 3

# Weight of the corpus in each estimate, and the pseudocount for smoothing toward the grammar prior.
CORPUS_WEIGHT = 0.5
GRAMMAR_PSEUDOCOUNT = 5

# Approximate limits on the tokens and sentences whose lattices a Python worker holds at once.
BATCH_TOKENS = 50_000
BATCH_SENTENCES = 320

_IS_NOUN = np.isin(list(grammar.TAGS), grammar.NOUN_TAGS)
_COUNT_COLUMNS = [f"state_{index}" for index in range(len(grammar.STATES))]
_MODEL_SCHEMA = pa.schema(
    {"part": pa.string(), "name": pa.string(), "chances": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class Tagger:
    """A sentence splitter combined with an HMM part-of-speech model.

    `chances` holds the tag probabilities, with one row per word shape followed by one per word.
    `rows` maps each normalized word to its row index. `transitions` is indexed by grammar state.
    """

    sentences: SentenceModel
    rows: dict[str, int]
    chances: np.ndarray
    transitions: np.ndarray

    def tag_sentences(self, df: DataFrame, text: str) -> DataFrame:
        """Explode the `text` column into one row per sentence: `sentence_no`, `tokens` and `tags`.

        Texts are not truncated and there is no shuffle. Null or blank texts produce no rows. Other
        columns are passed through, unless their names collide with the three new ones.
        """
        ship_library(df.sparkSession)
        passthrough = struct("*").withField(
            _quote_identifier(text), lit(None).cast("string")
        )
        sentence_tokens = self.sentences.cut(col(_quote_identifier(text)))
        tokenized = df.select(passthrough.alias("row"), sentence_tokens.alias("cut"))
        tagged = tokenized.withColumn(
            "tags", _apply_arrow_udf(self._tags, "array<array<string>>", "cut")
        )
        sentences = tagged.select("row", posexplode(arrays_zip("cut", "tags")))
        passthrough_cols = df.drop(text, "sentence_no", "tokens", "tags").columns
        return sentences.select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            (col("pos") + 1).alias("sentence_no"),
            col("col.cut").alias("tokens"),
            "col.tags",
        )

    def with_nouns(
        self,
        rows: DataFrame,
        text: Column,
        symbols: Sequence[str] | None = None,
        probabilities: bool = True,
    ) -> DataFrame:
        """Add the ticker search's `search_tokens`, with per-token `is_noun` and `noun_probability`.

        The tagger uses its own sentence splitting and tokenization. Search tokens are coarser, so
        each gets the prediction of the tagger token in which it ends.

        If `symbols` is given, only those present in a text are predicted, in all their case
        variants there, and other tokens get null. Their sentences are still decoded in full.
        Disabling `probabilities` omits `noun_probability` and saves a second decoding pass.
        """
        ship_library(rows.sparkSession)
        schema = "is_noun array<boolean>"
        decoders = {"is_noun": _predict_is_noun}
        if probabilities:
            schema += ", noun_probability array<double>"
            decoders["noun_probability"] = _noun_probabilities
        symbol_array = None if symbols is None else pa.array(symbols, pa.string())
        predict_nouns = partial(self._nouns, decoders, symbol_array)
        predictions = _apply_arrow_udf(
            predict_nouns,
            schema,
            self.sentences.lines(text, spaced=True),
            "search_tokens",
        )
        tagged = rows.withColumn("search_tokens", tokens(text)).withColumn(
            "reading", predictions
        )
        return tagged.select("*", "reading.*").drop("reading")

    def save(self, path: str) -> None:
        """Write the model as a Parquet table using the active SparkSession."""
        parts = {
            "abbreviation": dict.fromkeys(self.sentences.abbreviations),
            "starter": dict.fromkeys(self.sentences.starters),
            "state": dict(zip(grammar.STATES, self.transitions)),
            "shape": dict(zip(grammar.SHAPES, self.chances)),
            "word": {word: self.chances[row] for word, row in self.rows.items()},
        }
        entries = [
            (part, *entry)
            for part, probs_by_name in parts.items()
            for entry in probs_by_name.items()
        ]
        table = pa.table(list(zip(*entries)), schema=_MODEL_SCHEMA)
        SparkSession.active().createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> Tagger:
        """Load a model written by `save`."""
        entries = SparkSession.active().read.parquet(path).toArrow().to_pylist()

        def get_part(name: str) -> dict[str, list[float]]:
            return {
                entry["name"]: entry["chances"]
                for entry in entries
                if entry["part"] == name
            }

        states = get_part("state")
        shapes = get_part("shape")
        words = get_part("word")
        if set(states) != set(grammar.STATES) or set(shapes) != set(grammar.SHAPES):
            raise ValueError(
                f"The model in {path} was learned from another grammar; retrain it."
            )
        return cls(
            SentenceModel(
                *(tuple(sorted(get_part(name))) for name in ("abbreviation", "starter"))
            ),
            _build_word_index(list(words)),
            np.array([*map(shapes.get, grammar.SHAPES), *words.values()]),
            np.array([states[state] for state in grammar.STATES]),
        )

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partition's expected counts for the rows of `transitions`, then of `chances`.

        The batches contain sentences in the format of `SentenceModel.lines`.
        """
        transition_counts = np.zeros(self.transitions.shape)
        tag_counts = np.zeros(self.chances.shape)
        boundary_prob = hmm.stationary_distribution(self.transitions)[-1]
        stop_prob = boundary_prob / (1 - boundary_prob)
        for batch in batches:
            for _, token_ids, emissions, lengths in self._slices(
                pc.split_pattern(batch[0], " ")
            ):
                posteriors = hmm.Posteriors(self.transitions, emissions, lengths)
                background_log_likelihood = np.log(stop_prob) + (
                    lengths - 1
                ) * np.log1p(-stop_prob)
                sentence_weights = np.exp(
                    -np.logaddexp(
                        0, background_log_likelihood - posteriors.log_likelihood
                    )
                )
                transition_counts += posteriors.transition_counts(sentence_weights)
                posteriors.count_states(tag_counts, token_ids, sentence_weights)
        counts = np.vstack([transition_counts, np.pad(tag_counts, [(0, 0), (0, 1)])])
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *_COUNT_COLUMNS]
        )

    @cached_property
    def _emissions(self) -> np.ndarray:
        # By Bayes' rule, and up to a factor per word, P(word | tag) is P(tag | word) / P(tag).
        tag_priors = hmm.stationary_distribution(self.transitions)[:-1]
        return self.chances * (tag_priors.sum() / tag_priors)

    def _slices(self, sentences: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches of (token positions, token IDs, emissions, sentence lengths).

        Sentences are bucketed by length, since a batch takes as many steps as its longest sentence.
        """
        lengths = sentences.value_lengths().to_numpy()
        encoded = sentences.flatten().dictionary_encode()
        words = map(grammar.fold, encoded.dictionary.to_pylist())
        vocab_ids = np.array(
            [self.rows.get(word) or grammar.get_shape_index(word) for word in words],
            int,
        )
        token_ids = vocab_ids[encoded.indices.to_numpy()]
        offsets = _offsets(lengths)
        length_order = np.argsort(-lengths, kind="stable")
        cumulative_sizes = _offsets(
            np.maximum(lengths[length_order], BATCH_TOKENS // BATCH_SENTENCES)
        )
        _, batch_starts = np.unique(
            cumulative_sizes[:-1] // BATCH_TOKENS, return_index=True
        )
        for start, stop in pairwise([*batch_starts, len(lengths)]):
            indices = length_order[start:stop]
            batch_offsets = _offsets(lengths[indices])
            positions = np.arange(batch_offsets[-1]) + np.repeat(
                offsets[indices] - batch_offsets[:-1], lengths[indices]
            )
            batch_token_ids = token_ids[positions]
            yield positions, batch_token_ids, self._emissions.take(
                batch_token_ids, axis=0
            ), lengths[indices]

    def _decode(self, sentences: pa.ListArray, *decoders: Callable) -> np.ndarray:
        """Run the decoders, returning one row per decoder and one column per token."""
        values = np.empty((len(decoders), len(sentences.flatten())))
        for positions, _, *batch in self._slices(sentences):
            values[:, positions] = [
                decoder(self.transitions, *batch) for decoder in decoders
            ]
        return values

    def _tags(self, texts: pa.ListArray) -> pa.ListArray:
        sentences = texts.flatten()
        (states,) = self._decode(sentences, hmm.best_states)
        tags = pa.array(grammar.STATES).take(states.astype(int))
        return _unflatten_like(texts, _unflatten_like(sentences, tags))

    def _nouns(
        self,
        decoders: dict[str, Callable],
        symbols: pa.Array | None,
        lines: pa.ListArray,
        search_tokens: pa.ListArray,
    ) -> pa.StructArray:
        texts = _unflatten_like(lines, pc.split_pattern(lines.flatten(), " "))
        symbol_mask = _symbol_token_mask(symbols, search_tokens)
        positions = _align_tokens(texts, search_tokens)
        decode_mask = symbol_mask & (positions >= 0)
        sentences, positions = _drop_blank_tokens(
            *_select_sentences(texts.flatten(), positions[decode_mask])
        )
        predictions = np.zeros((len(decoders), len(decode_mask)))
        predictions[:, decode_mask] = self._decode(sentences, *decoders.values())[
            :, positions
        ]
        flat_arrays = (
            pa.array(values, mask=~symbol_mask)
            for values in (predictions[0] > 0, *predictions[1:])
        )
        list_arrays = [_unflatten_like(search_tokens, values) for values in flat_arrays]
        return pa.StructArray.from_arrays(list_arrays, list(decoders))


def train_tagger(
    rows: DataFrame,
    text: Column,
    iterations: int = ITERATIONS,
    max_words: int = MAX_WORDS,
) -> Tagger:
    """Train the sentence splitter and the tagger on the full `text` of all rows."""
    ship_library(rows.sparkSession)
    texts = rows.select(text.alias("text"))
    sentence_model = train_sentence_model(texts)
    sentences = stage(
        texts.select(explode(sentence_model.lines(col("text"))).alias("line"))
    )
    top_words = (
        sentences.rows.select(explode(split("line", " ")).alias("token"))
        .groupBy("token")
        .count()
        .groupBy(lower("token").alias("word"))
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= MIN_WORD_COUNT)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    vocab = sorted(
        {*grammar.lexicon(), *(grammar.fold(row.word) for row in top_words.collect())}
    )
    prior = Tagger(
        sentence_model,
        _build_word_index(vocab),
        grammar.compute_tag_probabilities(vocab),
        grammar.transitions(),
    )
    model = prior
    for _ in range(iterations):
        transition_counts, tag_counts = _compute_expected_counts(sentences.rows, model)
        tag_probs = _blend_with_prior(prior.chances, tag_counts[:, :-1])
        transitions = _blend_with_prior(prior.transitions, transition_counts)
        model = replace(prior, chances=tag_probs, transitions=transitions)
    sentences.discard()
    return model


def _compute_expected_counts(sentences: DataFrame, model: Tagger) -> list[np.ndarray]:
    """Collect the expected transition and tag counts, whose size depends only on the model."""
    schema = ", ".join(["row long", *(f"{name} double" for name in _COUNT_COLUMNS)])
    totals = (
        sentences.mapInArrow(model.expected_counts, schema)
        .groupBy("row")
        .sum(*_COUNT_COLUMNS)
    )
    row_indices, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros((len(model.transitions) + len(model.chances), len(columns)))
    counts[row_indices] = np.column_stack(columns)
    return np.split(counts, [len(model.transitions)])


def _blend_with_prior(prior: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weights = prior * (counts / prior + GRAMMAR_PSEUDOCOUNT) ** CORPUS_WEIGHT
    return weights / weights.sum(axis=1, keepdims=True)


def _predict_is_noun(*lattice: np.ndarray) -> np.ndarray:
    return _IS_NOUN[hmm.best_states(*lattice)]


def _noun_probabilities(*lattice: np.ndarray) -> np.ndarray:
    return (hmm.Posteriors(*lattice).states @ _IS_NOUN).round(6)


def _symbol_token_mask(symbols: pa.Array | None, texts: pa.ListArray) -> np.ndarray:
    """Flag the tokens that match, ignoring ASCII case, a symbol found verbatim in the same text."""
    encoded = texts.flatten().dictionary_encode()
    if symbols is None:
        return np.ones(len(encoded), bool)
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    is_symbol = pc.is_in(words, symbols.cast(words.type)).to_numpy(zero_copy_only=False)
    uppercase_ids = pc.ascii_upper(words).dictionary_encode().indices.to_numpy()
    token_keys = (
        np.repeat(np.arange(len(texts)) * len(words), texts.value_lengths())
        + uppercase_ids[word_ids]
    )
    return pc.is_in(
        pa.array(token_keys), pa.array(token_keys[is_symbol[word_ids]])
    ).to_numpy(zero_copy_only=False)


def _select_sentences(
    sentences: pa.ListArray, positions: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the sentences containing these token positions, and the positions remapped to them."""
    offsets = _offsets(sentences.value_lengths())
    sentence_indices = np.searchsorted(offsets, positions, side="right") - 1
    unique_indices, inverse = np.unique(sentence_indices, return_inverse=True)
    selected = sentences.take(unique_indices)
    return (
        selected,
        positions
        - offsets[sentence_indices]
        + _offsets(selected.value_lengths())[inverse],
    )


def _drop_blank_tokens(
    sentences: pa.ListArray, positions: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Drop whitespace-only tokens. A dropped token's position is remapped to the next token."""
    flat_tokens = sentences.flatten()
    encoded = flat_tokens.dictionary_encode()
    is_nonblank = pc.match_substring_regex(encoded.dictionary, r"[^\t-\r\x85\pZ]").take(
        encoded.indices
    )
    new_positions = _offsets(is_nonblank)
    offsets = new_positions[_offsets(sentences.value_lengths())].astype(np.int32)
    return (
        pa.ListArray.from_arrays(offsets, flat_tokens.filter(is_nonblank)),
        new_positions[positions],
    )


def _align_tokens(texts: pa.ListArray, search_tokens: pa.ListArray) -> np.ndarray:
    """For each search token, return the index of the token of `texts` in which it ends, or -1."""
    sentences = texts.flatten()
    text_offsets = _offsets(sentences.value_lengths())[_offsets(texts.value_lengths())]
    # Character offsets exclude separators, which appear only in the tokens of `texts`.
    encoded = sentences.flatten().dictionary_encode()
    stripped = pc.replace_substring_regex(encoded.dictionary, f"[{SEPARATORS}]", "")
    token_ends = _offsets(pc.utf8_length(stripped).take(encoded.indices))
    search_ends = _offsets(pc.utf8_length(search_tokens.flatten()))
    counts = search_tokens.value_lengths().to_numpy()
    shifts = token_ends[text_offsets] - search_ends[_offsets(counts)]
    positions = np.searchsorted(
        token_ends[1:], search_ends[1:] + np.repeat(shifts[:-1], counts)
    )
    return np.where(positions < np.repeat(text_offsets[1:], counts), positions, -1)


def _offsets(lengths: pa.Array | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def _unflatten_like(template: pa.ListArray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        _offsets(template.value_lengths()).astype(np.int32), values
    )


def _build_word_index(words: list[str]) -> dict[str, int]:
    return {word: row for row, word in enumerate(words, len(grammar.SHAPES))}


def _apply_arrow_udf(
    function: Callable[..., pa.Array], schema: str, *inputs: Column | str
) -> Column:
    """Apply an Arrow UDF, marked nondeterministic so Spark does not duplicate it into filters."""
    return arrow_udf(lambda *arrays: function(*arrays), schema).asNondeterministic()(
        *inputs
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
