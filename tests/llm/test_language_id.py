"""Test the byte-level GRU's gradients and its language predictions on unseen texts."""

from __future__ import annotations

import random
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from buzztape.llm import byte_gru, language_id
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
)


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=count)
    return [
        (i, generate_text(rng, rng.randint(8, 150), x), x, "a")
        for i, x in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(
        table(spark, make_labelled_rows(0, 200) + make_edge_case_rows())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = tuple(
        byte_gru.DirectionWeights(
            *(param + rng.normal(0, 0.5, param.shape) for param in direction)
        )
        for direction in byte_gru.init_network(3, 4, rng)
    )
    symbols, labels = rng.integers(3, size=(2, 9, 5))
    symbols[6:, 0] = byte_gru.PADDING

    def compute_loss() -> float:
        probs = byte_gru.class_probabilities(network, symbols)
        label_probs = np.take_along_axis(probs, labels[:, None], axis=1)[:, 0]
        return -np.log(label_probs[symbols != byte_gru.PADDING]).mean()

    for direction, grads in zip(
        network, byte_gru.compute_gradients(network, symbols, labels)
    ):
        for param, grad in zip(direction, grads):
            loss_before = compute_loss()
            delta = 1e-7 * rng.normal(size=param.shape)
            param += delta
            assert compute_loss() - loss_before == pytest.approx(
                (grad * delta).sum(), rel=1e-3, abs=0
            )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = language_id.identify_languages(
        table(spark, make_labelled_rows(1, 300)), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 297
    assert all(
        sum(row.lang_shares.values()) == pytest.approx(1, abs=1e-4) for row in rows
    )


def test_score_and_spans_cover_entire_mixed_language_text(spark, model):
    rng = random.Random(2)
    en_prefix = generate_text(rng, 1000, "en") + " "
    ru_body = generate_text(rng, 3000, "ru")
    docs = table(spark, make_document_rows([None, en_prefix + ru_body, "42"]))
    predictions = language_id.identify_languages(docs, model)
    null_row, mixed_row, digits_row = language_id.label_spans(
        predictions, model
    ).collect()
    num_bytes = len(mixed_row.text.encode())
    assert mixed_row.lang_pred == "ru"
    assert mixed_row.score == pytest.approx(1 - len(en_prefix) / num_bytes, abs=0.03)
    assert (mixed_row.lang_spans[0].start, mixed_row.lang_spans[-1].stop) == (
        0,
        num_bytes,
    )
    assert mixed_row.lang_spans[-1].start == pytest.approx(len(en_prefix), abs=8)
    assert null_row.lang_spans == digits_row.lang_spans == []


def test_handles_edge_case_rows(spark, model):
    docs = table(spark, make_edge_case_rows())
    rows = language_id.identify_languages(docs, model).collect()
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [
        900,
        901,
        902,
        903,
        None,
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )
    expected = [
        input_row for input_row, row in zip(docs.collect(), rows) if row.score >= 0.5
    ]
    assert_rows(language_id.filter_identified(docs, model), expected)


def test_rejects_text_without_dominant_language(spark, model):
    rng = random.Random(3)
    segments = [
        generate_text(rng, 999, x).encode()[:2000].decode(errors="ignore")
        for x in SYLLABLES
    ]
    docs = table(spark, make_document_rows([" ".join(segments), segments[0]]))
    assert [
        row.doc_id for row in language_id.filter_identified(docs, model).collect()
    ] == [1]
    rejected = language_id.rejected(docs, model).select("document.doc_id", "reason")
    assert_rows(rejected, [(0, "no_main_language")])


@pytest.mark.parametrize("count", [4, 20, 50])
def test_keeps_monolingual_texts_regardless_of_language_count(spark, count):
    rng = random.Random(count)

    def make_syllable() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 3)))

    def make_text(syllables: list[str]) -> str:
        word_indices = range(rng.randint(30, 120))
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in word_indices
        )

    languages = {f"l{i}": [make_syllable() for _ in range(12)] for i in range(count)}
    train_rows, test_rows = (
        [(0, make_text(languages[x]), x, "a") for x in [*languages] * 40]
        for _ in range(2)
    )
    model = language_id.fit(table(spark, train_rows))
    predictions = language_id.identify_languages(
        language_id.filter_identified(table(spark, test_rows), model), model
    )
    assert sum(
        row.lang_pred == row.lang for row in predictions.collect()
    ) >= 0.99 * len(test_rows)


def test_windowed_inference_matches_full_sequence_reference(model):
    def softsign(values):
        return values / (1 + np.abs(values))

    def iter_logits(weights, data):
        state = np.zeros(weights.outputs.shape[1])
        for byte in data:
            input_proj = weights.inputs[:, byte]
            hidden_proj = state @ weights.recurrent
            update, reset = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
            state = state + update * (
                softsign(input_proj[2] + reset * hidden_proj[2]) - state
            )
            yield weights.outputs @ state

    rng = random.Random(5)
    text = " ".join(generate_text(rng, 70, lang) for lang in ("en", "de", "en", "ru"))
    forward, backward = model.network
    data = text.encode()
    exp_logits = np.exp(
        np.add(
            [*iter_logits(forward, data)], [*iter_logits(backward, data[::-1])][::-1]
        )
    )
    expected = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)
    for window_bytes, tolerance in ((len(data), 1e-5), (model.window_bytes, 0.005)):
        *_, (shares,) = replace(model, window_bytes=window_bytes).predict(
            pa.array([text])
        )
        assert [share for _, share in shares] == pytest.approx(expected, abs=tolerance)


def test_breaks_ties_alphabetically(model):
    uniform_network = tuple(
        weights._replace(outputs=0 * weights.outputs) for weights in model.network
    )
    (language,), *_ = replace(model, network=uniform_network).predict(
        pa.array(["anything"])
    )
    assert language == min(SYLLABLES)


def test_fit_is_independent_of_row_order(spark):
    rows = make_labelled_rows(4, 40)
    original_model, reordered_model = (
        language_id.fit(table(spark, r), 5, steps=3) for r in (rows, rows[::-1])
    )
    assert np.array_equal(
        original_model.network[0].inputs, reordered_model.network[0].inputs
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained = language_id.fit(table(spark, []))
    assert language_id.identify_languages(table(spark, []), untrained).collect() == []
    assert (
        language_id.identify_languages(
            table(spark, make_document_rows(["a"])), untrained
        )
        .first()
        .lang_pred
        == "und"
    )


def test_unlabelled_input_drops_only_rows_without_letters(spark):
    docs = table(
        spark, [(0, "words", None, "a"), (1, "42", None, "a"), (2, None, None, "a")]
    )
    assert_rows(
        language_id.filter_identified(docs, language_id.fit(docs)).select("doc_id"),
        [(0,)],
    )
