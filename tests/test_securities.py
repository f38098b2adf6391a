"""Tests for exchange file parsing, the security master, name matching and author track records."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

from buzztape.operators.company_names import find_names, build_name_dictionary
from buzztape.plans import comments, files, signals
from buzztape.sources.text_files import read_listings
from tests.compare import assert_rows
from tests.helpers import NOON, delivery, to_epoch_seconds, make_listings

EXCHANGE_FILES = {
    "plain.csv": 'Symbol,Name\nNA,"North, ""A""\r\nInc"\nBRK.B,\n,Nameless\n',
    "west/100% [new]+.csv": '\ufeffName,"Sec.tor",, SYMBOL ,name\r\nAll Co,x,y,ALL,other\r\n',
    "bare.csv": "\nSector,Symbol\nOther,NA\nOther,AB^A",
    "headers only.csv": "Symbol,Name\n",
    "empty.csv": "",
}


def write_exchange_files(directory) -> str:
    (directory / "west").mkdir(parents=True)
    for name, content in EXCHANGE_FILES.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    assert_rows(
        read_listings(spark, write_exchange_files(tmp_path / "my lists")),
        [
            ("NA", 'North, "A"\r\nInc', "plain.csv"),
            ("BRK.B", None, "plain.csv"),
            (None, "Nameless", "plain.csv"),
            ("ALL", "All Co", "west/100% [new]+.csv"),
            ("NA", None, "bare.csv"),
            ("AB^A", None, "bare.csv"),
        ],
    )


def test_security_master_flags_undetectable_symbols_and_is_overwritten_on_rerun(
    spark, tables, tmp_path
):
    def make_order(symbol, name, hour):
        return {
            "symbol": symbol,
            "company_name": name,
            "process_datetime": NOON.replace(hour=hour),
        }

    listings_dir = write_exchange_files(tmp_path / "lists")
    output_dir = str(tmp_path / "out")
    files.load_security_master(
        spark, listings_dir, tables(positions=[{"securityid": "OLD"}]), output_dir
    )
    name_history = [("A old", 1), ("C", 2), ("B", 2), ("", 3)]
    data_dir = tables(
        positions=[{"securityid": symbol} for symbol in ("RH", "na", "na", "", None)],
        order_flow=[
            make_order("NA", "Broker's", 1),
            *(make_order("BRK.B", *entry) for entry in name_history),
        ],
        word_lists=[{"list_name": "non_noun", "word": word} for word in ("ALL", "THE")],
    )
    assert_rows(
        files.load_security_master(spark, listings_dir, data_dir, output_dir),
        [
            ("NA", 'North, "A"\r\nInc', ["bare.csv", "plain.csv"], False, True, None),
            ("BRK.B", "B", ["plain.csv"], False, True, None),
            ("ALL", "All Co", ["west/100% [new]+.csv"], False, False, "common_word"),
            ("AB^A", None, ["bare.csv"], False, False, "not_a_token"),
            ("RH", None, [], True, False, None),
            ("na", None, [], True, False, "unlisted"),
        ],
    )


def test_longest_matches_agree_with_brute_force_search(spark):
    rng = random.Random(0)
    vocabulary = "ab cd ef gh 7 é".split()
    companies = [
        (f"T{n % 25}", rng.choices(vocabulary, k=rng.randint(2, 5))) for n in range(30)
    ]
    texts = [
        rng.choices([*vocabulary, "zz"], k=length) for length in (*range(30), 3000)
    ]

    tickers_by_name = defaultdict(set)
    for ticker, words in companies:
        for prefix_len in range(1, len(words) + 1):
            prefix_tickers = {
                other
                for other, other_words in companies
                if other_words[:prefix_len] == words[:prefix_len]
            }
            if prefix_len == len(words) or prefix_tickers == {ticker}:
                tickers_by_name[tuple(words[:prefix_len])].add(ticker)
    expected = []
    for text_id, words in enumerate(texts):
        pos = 0
        while pos < len(words):
            matches = (
                name
                for name in tickers_by_name
                if tuple(words[pos : pos + len(name)]) == name
            )
            longest = max(matches, key=len, default=())
            tickers = tickers_by_name.get(longest, ())
            expected += [(text_id, pos + 1, ticker, len(longest)) for ticker in tickers]
            pos += len(longest) or 1

    raw_listings = [
        (f" {ticker.lower()} ", ", ".join(words).upper()) for ticker, words in companies
    ]
    listings = spark.createDataFrame(
        raw_listings * 2, "symbol string, company_name string"
    )
    texts_df = spark.createDataFrame(
        enumerate(map("-\n".join, texts)), "number int, text string"
    )
    assert_rows(
        find_names(texts_df, ["number"], build_name_dictionary(listings)), expected
    )


def test_names_are_found_in_comments_headlines_and_borrow_data(spark, tables):
    companies = [
        ("ZA", "Zorel Air Inc"),
        ("ZB", "Zorel Bank"),
        ("ZC", "Zorel Bank"),
        ("", "Up"),
    ]
    data_dir = tables(
        ticker_listings=[
            {"symbol": symbol, "company_name": name} for symbol, name in companies
        ],
        forum_comments=[
            delivery(1, None, comment_id="a"),
            delivery(
                2, "Zorel is up: ZOREL air, Restoration  Hardware", comment_id="a"
            ),
            delivery(3, "Zorel Bank", comment_id="a"),
        ],
        order_flow=[{"news_title": "Zorel Bank up", "process_datetime": NOON}] * 2,
        short_interest=[{"description": "ZOREL AIR INC."}, {"description": None}],
    )
    assert_rows(
        comments.company_name_mentions(spark, data_dir),
        [
            ("comment", "a", 4, "ZA", 2),
            ("comment", "a", 6, "RH", 2),
            ("headline", "Zorel Bank up", 1, "ZB", 2),
            ("headline", "Zorel Bank up", 1, "ZC", 2),
            ("borrow", "ZOREL AIR INC.", 1, "ZA", 3),
        ],
    )


def test_tips_are_scored_against_next_day_with_price_data(spark, tables):
    def make_price_row(day_offset, price_change):
        snapshot_time = NOON + timedelta(day_offset)
        return {
            "symbol": "AB",
            "process_datetime": snapshot_time,
            "rel_price_change": price_change,
        }

    tomorrow = to_epoch_seconds(NOON + timedelta(1))
    data_dir = tables(
        forum_comments=[
            delivery(1, "AB calls", comment_author="bull"),
            delivery(2, "more AB calls", comment_author="bull"),
            delivery(
                3,
                "so " * 500 + "AB puts",
                comment_author="bull",
                created_epoch=tomorrow,
            ),
            delivery(4, "CD puts", comment_author="early"),
            delivery(5, "dump AB", comment_author="silent", parent_id="1"),
        ],
        ticker_listings=make_listings("AB", "CD"),
        order_flow=[
            make_price_row(0, 9.0),
            make_price_row(1, 0.5),
            make_price_row(2, float("nan")),
            make_price_row(40, 0.25),
        ],
    )
    expected = [("bull", 2, 2, 1, 0.5, 0.125), ("early", 1, 0, 0, None, None)]
    assert_rows(signals.author_track_record(spark, data_dir), expected)
