"""Language identification with a recurrent network that labels every byte of a text.

Texts are split into windows with context on both sides, so that thousands of windows can run
through the network in one batch. The per-byte probabilities are then averaged for each text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from buzztape.llm import byte_gru
from buzztape.llm.byte_gru import PADDING
from buzztape.llm.documents import deterministic_uniform
from buzztape.llm.runtime import (
    concat_utf8_bytes,
    list_array,
    positions_within_groups,
    materialize,
    with_arrow_columns,
)
from buzztape.operators.joins import dimension_join

UNDETERMINED = "und"

# Approximate size of an inference batch: its bytes multiplied by the network's units.
BATCH_CELLS = 9 << 19

# Every Nth excerpt of a language is held out from training to calibrate its typical score.
CALIBRATION_EVERY = 8

TRAINING_BYTES = 64
TRAINING_LANES = 96
LEARNING_RATE = 0.05

_PREDICTIONS_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "lang_shares": pa.map_(pa.string(), pa.float64()),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()})

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class names. Its size does not depend on the corpus.

    `typical_scores` holds each language's median score on its own held-out texts.
    Texts are processed in windows of `window_bytes`, plus `context_bytes` on each side.
    """

    languages: list[str]
    network: byte_gru.Network
    typical_scores: list[float]
    window_bytes: int = 256
    context_bytes: int = 16

    def predict(self, texts: pa.Array) -> list:
        """Return each text's most likely language, its probability and the full distribution."""
        data, lengths = concat_utf8_bytes(self._readable(texts))
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, is_text, probabilities in self._label(data, lengths):
            np.add.at(
                prob_sums,
                text_indices,
                (probabilities * is_text[:, None]).sum(axis=0).T,
            )
        mean_probs = np.minimum(prob_sums / np.maximum(lengths, 1)[:, None], 1).tolist()
        lang_probs = [
            list(zip(self.languages, row)) if n else []
            for row, n in zip(mean_probs, lengths)
        ]
        predictions = [
            max(row, key=lambda pair: pair[1], default=(UNDETERMINED, 0.0))
            for row in lang_probs
        ]
        return [*zip(*predictions), lang_probs]

    def spans(self, texts: pa.Array) -> list:
        """Return each text's runs of consecutive bytes with the same predicted language."""
        data, lengths = concat_utf8_bytes(self._readable(texts))
        batch_labels = [
            p.argmax(axis=1).T[is_text.T]
            for _, is_text, p in self._label(data, lengths)
        ]
        labels = np.concatenate([np.zeros(0, np.int64), *batch_labels])
        positions = positions_within_groups(lengths)
        run_starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
        stops = positions[run_starts] + np.diff(run_starts, append=len(labels))
        run_languages = pa.array(self.languages, pa.string()).take(labels[run_starts])
        runs = pa.StructArray.from_arrays(
            [positions[run_starts], stops, run_languages], type=_SPAN_TYPE
        )
        return [
            list_array(
                runs,
                np.diff(np.searchsorted(run_starts, np.cumsum(lengths)), prepend=0),
            )
        ]

    def _readable(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return pc.if_else(pc.and_(has_letter, bool(self.languages)), texts, "")

    def _label(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, non-padding mask and probabilities for each batch of windows."""
        window_counts = -(-lengths // self.window_bytes)
        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = (
            positions_within_groups(window_counts) * self.window_bytes
            - self.context_bytes
        )
        without_context = slice(
            self.context_bytes, self.context_bytes + self.window_bytes
        )
        width = self.window_bytes + 2 * self.context_bytes
        batch_size = max(1, BATCH_CELLS // (width * max(self.network[0].outputs.shape)))
        for batch_start in range(0, len(text_indices), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            symbols = _extract_byte_windows(
                data, lengths, text_indices[batch], offsets[batch], width
            )
            probabilities = byte_gru.class_probabilities(self.network, symbols)
            yield text_indices[batch], symbols[
                without_context
            ] != PADDING, probabilities[without_context]


def fit(
    docs: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 100_000,
    excerpt_chars: int = 512,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null `lang` or no letters.

    Samples about `rows_per_language` distinct texts per language, up to `max_rows` in total, and
    takes one excerpt of `excerpt_chars` from anywhere in each. Sampling is hash-based and done in
    the scan, so it is independent of row order and partitioning. See `train` for other parameters.
    """
    seeded_hash = xxhash64("text", lit(seed))
    start = pmod(seeded_hash, greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    excerpts = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string").alias("lang"),
        substr("text", start.cast("int"), lit(excerpt_chars)).alias("excerpt"),
        seeded_hash.alias("luck"),
    )
    rate = rows_per_language / approx_count_distinct("luck")
    sampling_rates = materialize(excerpts.groupBy("lang").agg(rate.alias("rate"))).rows
    sampling_key = (deterministic_uniform("luck") / col("rate")).alias("turn")
    candidates = dimension_join(excerpts, sampling_rates, ["lang"]).select(
        sampling_key, "lang", "excerpt"
    )
    sampled_excerpts = candidates.filter(col("turn") < 1).distinct()
    sample = sampled_excerpts.orderBy("turn", "lang").limit(max_rows).collect()
    return train(
        [row.excerpt for row in sample],
        [row.lang for row in sample],
        units,
        steps,
        seed,
    )


def train(
    texts: list[str],
    langs: list[str],
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Fit a network to a sample. Default `units` and `steps` grow with the number of languages."""
    languages, labels = np.unique(langs, return_inverse=True)
    scale_factor = math.sqrt(max(1, len(languages) / 4))
    rng = np.random.default_rng(seed)
    network = byte_gru.init_network(
        len(languages), units or 4 * round(2 * scale_factor), rng
    )
    model = LanguageModel(languages.tolist(), network, [])
    if not texts:
        return model

    sample = pa.array(texts)
    indices_by_language = [np.flatnonzero(labels == n) for n in np.unique(labels)]
    holdout_indices = [
        indices[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]
        for indices in indices_by_language
    ]
    train_indices = np.setdiff1d(
        np.arange(len(labels)), np.concatenate(holdout_indices)
    )
    batches = _training_batches(sample.take(train_indices), labels[train_indices], rng)
    byte_gru.train(network, batches, steps or round(150 * scale_factor), LEARNING_RATE)

    def compute_median_score(label: int) -> float:
        # Fall back to the training excerpts if a language has too few to hold any out.
        indices = (
            holdout_indices[label]
            if len(holdout_indices[label])
            else indices_by_language[label]
        )
        *_, lang_probs = model.predict(sample.take(indices))
        return float(np.median([row[label][1] for row in lang_probs if row] or [1]))

    return replace(
        model, typical_scores=list(map(compute_median_score, range(len(languages))))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and per-language probabilities `lang_shares`.

    Reads only `text`, without truncation, and requires no shuffle. Null texts and texts without
    letters get 'und' with score 0, as do all texts if the model had no training data. Ties are
    broken by language name. All rows are preserved, including duplicates, and existing columns
    with these names are overwritten. Empty input returns no rows.
    """
    return with_arrow_columns(docs, model.predict, ["text"], _PREDICTIONS_SCHEMA)


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_spans`: the (`start`, `stop`, `lang`) byte ranges of each text; empty for 'und'."""
    return with_arrow_columns(
        docs, model.spans, ["text"], pa.schema({"lang_spans": pa.list_(_SPAN_TYPE)})
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose text is mainly in one known language.

    Scores fall as languages are added, so the threshold is `min_score_ratio` times the predicted
    language's typical score. Null texts and texts without letters are always dropped. A model
    with no languages rejects nothing else.
    """
    return (
        _with_rejection_reason(docs, model, min_score_ratio)
        .filter(isnull("reason"))
        .select("document.*")
    )


def rejected(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Return rows `filter_identified` drops as `document`, with `reason`, `lang_pred`, `score`."""
    return _with_rejection_reason(docs, model, min_score_ratio).filter(
        isnotnull("reason")
    )


def _with_rejection_reason(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float
) -> DataFrame:
    predictions = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    if model.languages:
        typical_scores = map_from_arrays(
            lit(model.languages), lit(model.typical_scores)
        )
        is_low_confidence = (
            col("score") < min_score_ratio * typical_scores[col("lang_pred")]
        )
        reason = when(size("lang_shares") == 0, "no_letters").when(
            is_low_confidence, "no_main_language"
        )
    else:
        logger.warning(
            "No labelled text was found, so no document is judged by its language."
        )
        reason = when(~col("text").rlike(r"\p{L}").eqNullSafe(True), "no_letters")
    return predictions.select("document", reason.alias("reason"), "lang_pred", "score")


def _extract_byte_windows(
    data: np.ndarray,
    lengths: np.ndarray,
    text_indices: np.ndarray,
    offsets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a (time, batch) array of byte windows at `offsets`, padded outside each text."""
    positions = np.arange(width)[:, None] + offsets
    symbols = data.take(
        positions + (np.cumsum(lengths) - lengths)[text_indices], mode="clip"
    )
    return np.where(
        (positions >= 0) & (positions < lengths[text_indices]),
        symbols,
        np.int16(PADDING),
    )


def _training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield language-balanced batches of windows indefinitely.

    Some windows switch to another text partway through, to mimic real mixed-language pages.
    """
    data, lengths = concat_utf8_bytes(texts)
    sampling_probs = 1 / np.bincount(labels)[labels]
    sampling_probs /= sampling_probs.sum()

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        text_indices = rng.choice(len(labels), TRAINING_LANES, p=sampling_probs)
        offsets = rng.integers(
            np.maximum(lengths[text_indices] - TRAINING_BYTES, 0) + 1
        )
        return (
            _extract_byte_windows(data, lengths, text_indices, offsets, TRAINING_BYTES),
            labels[text_indices],
        )

    while True:
        switch_points = rng.integers(4 * TRAINING_BYTES, size=TRAINING_LANES)
        before_switch = np.arange(TRAINING_BYTES)[:, None] < switch_points
        yield tuple(
            np.where(before_switch, first, second)
            for first, second in zip(sample_batch(), sample_batch())
        )
