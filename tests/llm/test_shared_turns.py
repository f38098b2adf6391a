"""Tests for conversation and turn deduplication against brute force. All chats are synthetic."""

from __future__ import annotations

import random

from buzztape.llm import jobs
from tests.compare import assert_rows

SCHEMA = "conv_id long, turn int, role string, text string, is_repeat string"


def make_conversations() -> dict[int, list[str | None]]:
    rng = random.Random(0)
    short_chats = [
        rng.choices(["hi", "why?", None], k=rng.randint(1, 4)) for _ in range(40)
    ]
    long_chats = [
        ["go on"] * length + suffix
        for length, suffix in ((16, []), (40, ["a"]), (40, ["b"]))
    ]
    return dict(enumerate(short_chats + long_chats + [["the same"] * 2] * 20))


def stored(spark, data_dir, chats: dict[int, list]) -> str:
    rows = [
        (conv_id, n, "user", text, "x")
        for conv_id in chats
        for n, text in enumerate(chats[conv_id])
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        f"{data_dir}/conversations.parquet"
    )
    return str(data_dir)


def reason(chats: dict[int, list], conv_id: int) -> str | None:
    turns = chats[conv_id]
    if any(
        len(other) > len(turns) and other[: len(turns)] == turns
        for other in chats.values()
    ):
        return "prefix"
    return (
        "copy"
        if any(chats[earlier_id] == turns for earlier_id in range(conv_id))
        else None
    )


def test_duplicates_and_prefixes_are_redundant(spark, tmp_path):
    chats = make_conversations()
    expected = [
        (conv_id, len(chats[conv_id]), label)
        for conv_id in chats
        if (label := reason(chats, conv_id))
    ]
    assert_rows(
        jobs.redundant_conversations(spark, stored(spark, tmp_path, chats)), expected
    )


def test_each_distinct_prefix_is_trained_on_exactly_once(large_spark, tmp_path):
    chats = make_conversations()
    seen_prefixes = set()
    expected = []
    for conv_id in (conv_id for conv_id in chats if not reason(chats, conv_id)):
        for depth, text in enumerate(chats[conv_id], 1):
            prefix = tuple(chats[conv_id][:depth])
            expected.append(
                (conv_id, depth, "user", text or "", prefix in seen_prefixes)
            )
            seen_prefixes.add(prefix)
    assert seen_prefixes == {
        tuple(turns[: n + 1]) for turns in chats.values() for n in range(len(turns))
    }
    assert_rows(
        jobs.training_turns(large_spark, stored(large_spark, tmp_path, chats)), expected
    )


def test_empty_table_returns_no_turns(spark, tmp_path):
    assert jobs.training_turns(spark, stored(spark, tmp_path, {})).isEmpty()
