"""Test stupid backoff scores against a recursive pure-Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

from buzztape.llm.backoff import score_documents
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
    words_of,
)


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[i:] for i in range(n))))
    return counts


def expected_row(doc_id, text, count, order):
    def score(ngram):
        if not ngram:
            return 1 / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = tuple(words_of(text))
    log_scores = [
        math.log(score(words[max(0, i - order) : i])) for i in range(1, len(words) + 1)
    ]
    perplexity = math.exp(-sum(log_scores) / len(words)) if words else None
    return (
        doc_id,
        len(words),
        sum(not count((w,)) for w in words),
        float(sum(log_scores)),
        perplexity,
    )


def test_sentence_score_matches_hand_computed_value(spark):
    corpus = table(
        spark, make_document_rows(["the cat sat", "The cat ran", "a dog sat"])
    )
    scores = score_documents(
        table(spark, make_document_rows(["the cat sat dog sat zebra"])), corpus
    )
    word_scores = [2 / 9, 1, 1 / 2, 0.4**2 / 9, 0.4, 0.4**3 / 9]
    product = math.prod(word_scores)
    assert_rows(scores, [(0, 6, 1, math.log(product), product ** (-1 / 6))])


def test_leave_one_out_scores_match_reference(spark):
    rng = random.Random(0)
    rows = (
        make_document_rows(
            [generate_text(rng, rng.randint(1, 200)) for _ in range(120)]
        )
        + make_edge_case_rows()
    )
    corpus_counts = ngram_counts([row[1] for row in rows], 3)

    def score_leave_one_out(doc_id, text, *_):
        doc_counts = ngram_counts([text], 3)
        return expected_row(
            doc_id, text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], 3
        )

    scores = score_documents(table(spark, rows), block_bytes=5000)
    assert_rows(scores, [score_leave_one_out(*row) for row in rows])


def test_handles_empty_input_and_empty_corpus(spark):
    empty_df = table(spark, [])
    docs = table(spark, make_document_rows([None, "word"]))
    assert score_documents(empty_df, order=1).collect() == []
    expected = [(0, 0, 0, 0.0, None), (1, 1, 1, math.log(0.4), 2.5)]
    assert_rows(score_documents(docs, empty_df, order=2), expected)
