"""Test license scanning against a brute-force search and on deliberately edited notices."""

from __future__ import annotations

import random
import re

import pytest

from buzztape.llm import licenses
from buzztape.llm.license_templates import (
    BASE_NAMES,
    NAME,
    NOTICE,
    NOTICES,
    OTHER_NAMES,
    Template,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
    words_of,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(words_of(text)))


def places(words: list[str], labels_by_name: dict[str, str]) -> list[tuple[int, str]]:
    phrases = [(split(name), label) for name, label in labels_by_name.items()]
    return [
        (start, label)
        for start, word in enumerate(words)
        for phrase, label in phrases
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]


def reference_report_row(doc_id: int | None, text: str | None) -> tuple:
    """Build the expected report row for a document that contains no license notice."""
    words = split(text)
    base_matches = places(words, BASE_NAMES)
    other_matches = places(words, OTHER_NAMES)
    starts = [start for start, _ in base_matches]
    start_bounds = min(starts, default=None), max(starts, default=None)
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (base_matches, base_matches + other_matches)
    )
    return (
        doc_id,
        len(words),
        len(base_matches),
        *start_bounds,
        *labels,
        float(bool(base_matches + other_matches)),
    )


def edit_distance(source: list[str], target: list[str]) -> int:
    row = list(range(len(target) + 1))
    for i, word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edited(words: list[str], rng: random.Random) -> list[str]:
    """Apply a random substitution, deletion or insertion at every eleventh word."""
    result = list(words)
    for i in reversed(range(4, len(words) - 4, 11)):
        result[i : i + 1] = rng.choice([["zz"], [], ["zz", words[i]]])
    return result


def find_notices(spark, texts: list[str]) -> list:
    spans = licenses.scan(table(spark, make_document_rows(texts))).spans
    return spans.filter(spans.kind == NOTICE).orderBy("doc_id", "start").collect()


def test_license_name_detection_matches_reference(large_spark):
    rng = random.Random(0)
    vocab = "GNU general Public license LICENSE apache cc CC by BY mit nc licenses mİt é".split()
    random_texts = [
        "".join(
            word + rng.choice(" -\n_\u00a0") for word in rng.choices(vocab, k=length)
        )
        for length in (*range(40), 5000)
    ]
    fixed_texts = [
        "cc by",
        "cc",
        "cc by " * 300,
        "GNU General Public License",
        *OTHER_NAMES,
    ]
    rows = (
        make_document_rows(random_texts + fixed_texts)
        + [(None, "MIT License", None, None)] * 2
        + make_edge_case_rows()
    )
    expected = [reference_report_row(*row[:2]) for row in rows]
    assert_rows(licenses.scan(table(large_spark, rows)).report(), expected)


def test_detects_each_notice_with_correct_label_and_span(spark):
    prefix = generate_text(random.Random(0), 30_000)
    matches = find_notices(
        spark, [f"{prefix} {text.upper()} the end" for text in NOTICES.values()]
    )
    assert [
        (row.label, row.start, row.stop, row.similarity, row.wording) for row in matches
    ] == [
        (label, 30_000, 30_000 + len(split(text)), 1.0, " ".join(split(text)))
        for label, text in NOTICES.items()
    ]


def test_edited_notices_merge_across_diagonals_with_exact_edit_distance(spark):
    rng = random.Random(1)
    labels = [label for label in NOTICES if "gpl" not in label] * 4
    texts = [
        " ".join(
            [
                generate_text(rng, 20),
                *edited(split(NOTICES[label]), rng),
                generate_text(rng, 20),
            ]
        )
        for label in labels
    ]
    matches = find_notices(spark, texts)
    assert [row.label for row in matches] == labels
    for row, text in zip(matches, texts):
        span = split(text)[row.start : row.stop]
        assert span == split(text)[20:-20] == row.wording.split()
        assert 0 < row.edits == edit_distance(span, split(NOTICES[row.label]))


def test_adjacent_notices_are_not_merged(spark):
    matches = find_notices(spark, [NOTICES["mit"] * 3 + NOTICES["isc"]])
    assert [(row.label, row.edits) for row in matches] == [("mit", 0)] * 3 + [
        ("isc", 0)
    ]


def test_ignores_partial_and_reordered_notices(spark):
    words = split(NOTICES["mit"])
    halves = words[: len(words) // 2], words[len(words) // 2 :]
    texts = [
        halves[0],
        halves[1] + halves[0],
        random.Random(0).sample(words, len(words)),
    ]
    assert find_notices(spark, [*map(" ".join, texts), "of the software " * 2000]) == []


def test_custom_templates_replace_defaults(spark):
    docs = table(spark, make_document_rows(["Do not TRAIN; mit license"]))
    report = licenses.scan(docs, [Template("opt-out", NAME, "train")]).report()
    assert_rows(report, [(0, 5, 0, None, None, "", "opt-out", 1.0)])
    with pytest.raises(ValueError, match="1 to"):
        licenses.scan(docs, [Template("wordless", NAME, "!!")])


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(table(spark, [])).report().collect() == []


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_edit_distance_is_exact_across_long_gap_without_ngram_matches(request, session):
    # Change every third word in the middle of a synthetic notice so that no 3-gram matches there.
    notice = [f"w{i}" for i in range(100)]

    def corrupt_notice(num_edits: int) -> str:
        edit_positions = range(10, 10 + 3 * num_edits, 3)
        return " ".join(
            "x" if i in edit_positions else word for i, word in enumerate(notice)
        )

    texts = [
        corrupt_notice(21),
        corrupt_notice(1),
        f"{corrupt_notice(20)} {'and ' * 50}{corrupt_notice(15)}",
        *[corrupt_notice(20)] * 10,
    ]
    docs = table(request.getfixturevalue(session), make_document_rows(texts))
    spans = licenses.scan(docs, [Template("long", NOTICE, " ".join(notice))]).spans
    expected = [(1, 0, 1), (2, 150, 15), *((doc_id, 0, 20) for doc_id in range(2, 13))]
    assert_rows(
        spans.select("doc_id", "start", "edits", "wording"),
        [(*span, corrupt_notice(span[-1])) for span in expected],
    )
