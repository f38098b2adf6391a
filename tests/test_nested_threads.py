"""Compare flattened JSON threads with a reference tree traversal. All comments are synthetic."""

from __future__ import annotations

import json
import random
from collections import deque

import pytest

from buzztape.operators import threads
from buzztape.operators.joins import lookup_join
from buzztape.plans import files
from tests.compare import assert_rows
from tests.helpers import run_cases_concurrently

BODIES = [
    None,
    "",
    'a "quoted" {brace}] \\',
    '"}]}',
    "line\nbreak\r\n",
    "é 🚀 ",
    '{"more":"p1"}',
]

# Synthetic malformed input lines, mapped to their expected error messages.
MALFORMED_LINES = {
    '{"link_id": "t", "replies": [{"comment_id": "a", "replies": [': "not valid JSON",
    "Service unavailable": "not valid JSON",
    '{"link_id": "t", "replies": [{"more": "lost"}]}': "page lost 0 times",
    '{"page": "stray", "replies": []}': "0 references",
    '{"page": "loop", "replies": [{"more": "loop"}]}': "No thread leads",
}


def expand_thread_lines(spark, base_dir, lines: list[str]):
    (base_dir / "in").mkdir()
    (base_dir / "in" / "threads.json").write_text("\n".join(lines), encoding="utf-8")
    return files.expand_thread_files(spark, str(base_dir / "in"), str(base_dir / "out"))


def generate_reply_tree(
    rng: random.Random, thread_id: str | None, size: int
) -> list[dict]:
    reply_lists = [[]]
    for index in range(size):
        body, author = rng.choices(BODIES, k=2)
        comment_id = None if body and index % 20 == 0 else f"{thread_id}{index}"
        node = {
            "comment_id": comment_id,
            "comment_author": author,
            "comment_body": body,
        }
        rng.choice(
            [reply_lists[0], reply_lists[-1], *rng.choices(reply_lists, k=2)]
        ).append(node)
        reply_lists.append(node.setdefault("replies", []))
    return reply_lists[0]


def flatten_replies_breadth_first(
    thread_id: str | None, replies: list[dict]
) -> list[tuple]:
    rows = []
    queue = deque((node, None, 0) for node in replies)
    while queue:
        node, parent_id, depth = queue.popleft()
        comment_id, author, body, children = node.values()
        rows.append(
            (comment_id, thread_id, parent_id, depth, len(rows) + 1, author, body)
        )
        queue += ((child, comment_id, depth + 1) for child in children)
    return rows


def paginate_replies_randomly(
    rng: random.Random, replies: list[dict], pages: list[dict]
) -> list[dict]:
    """Move random slices of replies to ``pages``, leaving placeholders, and shuffle key order."""
    if replies and rng.random() < 0.4:
        start, stop = sorted(rng.choices(range(len(replies) + 1), k=2))
        pages.append(page := {"page": f"p{len(pages)}"})
        page["replies"] = paginate_replies_randomly(rng, replies[start:stop], pages)
        before, after = (
            paginate_replies_randomly(rng, part, pages)
            for part in (replies[:start], replies[stop:])
        )
        return [*before, {"more": page["page"]}, *after]
    nodes = (
        node | {"replies": paginate_replies_randomly(rng, node["replies"], pages)}
        for node in replies
    )
    return [dict(rng.sample(list(node.items()), len(node))) for node in nodes]


def test_reconstructs_threads_with_placeholders_at_any_position(spark, tmp_path):
    rng = random.Random(0)
    documents = []
    expected = []
    for thread_id, size in (("pinned", 300), (None, 40), ("", 10), ("quiet", 0)):
        replies = generate_reply_tree(rng, thread_id, size)
        expected += flatten_replies_breadth_first(thread_id, replies)
        documents.append(
            {
                "link_id": thread_id,
                "replies": paginate_replies_randomly(rng, replies, documents),
            }
        )
    lines = [json.dumps(document, ensure_ascii=False) for document in documents]
    assert len(lines) > 100
    assert_rows(
        expand_thread_lines(spark, tmp_path, [*reversed(lines), "", *lines[:5]]),
        expected,
    )


@pytest.mark.parametrize("depth", [0, 3000])
def test_supports_arbitrary_nesting_depth(spark, tmp_path, depth):
    unclosed_json = "".join(
        f'{{"comment_id": "{level}", "replies": [' for level in range(depth)
    )
    actual_df = expand_thread_lines(
        spark,
        tmp_path,
        ['{"link_id": "t", "replies": [' + unclosed_json + "]}" * (depth + 1)],
    )
    ids = [None, *map(str, range(depth))]
    expected = [(ids[n + 1], "t", ids[n], n, n + 1, None, None) for n in range(depth)]
    assert_rows(actual_df, expected)


def test_malformed_or_incomplete_thread_raises(spark, tmp_path_factory):
    case_dirs = {line: tmp_path_factory.mktemp("threads") for line in MALFORMED_LINES}
    futures = run_cases_concurrently(
        lambda line: expand_thread_lines(spark, case_dirs[line], [line]),
        MALFORMED_LINES,
    )
    for line, expected_error in MALFORMED_LINES.items():
        with pytest.raises(ValueError, match=expected_error):
            futures[line].result()


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_long_chain_lookups_exclude_unrelated_resolved_comments(
    request, monkeypatch, session
):
    lookup_sizes = []

    def spy_lookup_join(rows, lookup, *args, **kwargs):
        lookup_sizes.append(lookup.count())
        return lookup_join(rows, lookup, *args, **kwargs)

    monkeypatch.setattr(threads, "lookup_join", spy_lookup_join)
    edges = [(n, n - 1 if 0 < n < 12 else None) for n in range(500)]
    comments_df = request.getfixturevalue(session).createDataFrame(
        edges, ["comment_id", "parent_id"]
    )
    actual_df = threads.resolve_roots(comments_df).select(
        "comment_id", "root.comment_id", "depth"
    )
    expected = [(n, 0, n) if n < 12 else (n, n, 0) for n in range(500)]
    assert_rows(actual_df.toDF("comment_id", "root_id", "depth"), expected)
    assert max(lookup_sizes) <= 12
