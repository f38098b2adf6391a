"""Generate small random tables that cover as many edge cases as possible.

All names, addresses and texts are synthetic. Keys have low cardinality, so ties, duplicates and
cycles are common, and each key is skewed so that one value accounts for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.helpers import to_epoch_seconds

TICKERS = ["HOT"] * 6 + [
    "AB",
    "CD",
    "EF.B",
    "RH",
    "TV",
    "SPY",
    "ALL",
    "K",
    "hot",
    "AB ",
    "",
    None,
]
ANALYSTS = ["ANN", "BOB", "CAT", "NOBODY"]
POSITION_TYPES = ["LONG", "SHORT", "PIPELINE", "PASS", "long", None]
COUNT_TEXTS = [
    "0",
    "1",
    "2",
    "3",
    "8",
    "007",
    "40",
    "",
    "12.0",
    "-1",
    "5\n",
    "1234567890",
    None,
]
WORDS = [
    *"HOT HOT HOT AB CD EF.B RH TV ALL K hot Ab all rh".split(),
    *"$HOT $NEW $NEW.A $NEWER1 (X:CD) AB.Then".split(),
    *"puts CALLS pump dumped computer on the , ¢ restoration Hardware 🚀 <b>&".split(),
    *["\u212a", "\n", "\r\n", "\x0b", "\u00a0", '"', "\\", "pad " * 260],
]
FIRST_DAY = datetime(2021, 1, 16)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    factory = _RowFactory(seed)
    feed = [factory.delivery(seq) for seq in factory.sample(range(-500, 10**6), 420)]
    return {
        "forum_comments": feed,
        "hot_listings": factory.with_repeats(
            [factory.listing(feed) for _ in range(30)]
        ),
        "stored_mentions": factory.with_repeats(
            [factory.mention() for _ in range(700)]
        ),
        "mention_rollup": factory.with_repeats(
            [factory.rollup_row() for _ in range(900)]
        ),
        "order_flow": factory.with_repeats([factory.snapshot() for _ in range(500)]),
        "order_pages": [
            factory.page(page_id) for page_id in factory.sample(range(-9, 90), 30)
        ],
        "ticker_listings": factory.with_repeats(
            [
                {"symbol": symbol, "source_file": "a.csv"}
                for symbol in TICKERS
                if symbol != "RH"
            ]
        ),
        "positions": factory.with_repeats([factory.position() for _ in range(50)]),
        "short_interest": factory.with_repeats(
            [factory.borrow_row() for _ in range(12)]
        ),
        "alert_log": factory.with_repeats([factory.alert() for _ in range(25)]),
        "analyst_contacts": [
            {
                "analyst": code,
                "first_name": f"<{code}>",
                "email": f"{code}@fund.example",
            }
            for code in ANALYSTS[:-1]
        ],
        "word_lists": [
            {"list_name": name, "word": word}
            for name, word in [
                ("non_noun", "ALL"),
                ("skip_funds", "SPY"),
                ("skip_wide", "SPY"),
            ]
            * 2
        ],
    }


class _RowFactory(random.Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def skewed(self, prefix: str, cardinality: int) -> str | None:
        return self.maybe(
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        )

    def time(self, day_offset: int = 0, num_days: int = 18) -> datetime:
        """Return a timestamp, often within a microsecond of midnight or a five-minute boundary."""
        minutes = self.choice(
            [0, 0, 5, 30, 60, 90, 600, 1410, 1435, self.randrange(1440)]
        )
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return (
            FIRST_DAY
            + timedelta(day_offset + self.randrange(num_days), minutes=minutes)
            + jitter
        )

    def text(self) -> str:
        return " ".join(self.choices(WORDS, k=self.choice([0, 1, 2, 4, 9])))

    def votes(self) -> int | None:
        return self.maybe(self.randrange(-1, 4))

    def delivery(self, seq: int) -> dict:
        comment_id = self.skewed("g", 150)
        parent_ids = ["k0", "g1", self.skewed("g", 170), f"g{self.randrange(150)}"]
        return {
            "arrival_seq": seq,
            "received_at": self.time(8, 4),
            "full_name": self.maybe(f"c_{comment_id}"),
            "comment_id": comment_id,
            "parent_id": self.choice(parent_ids),
            "link_id": self.skewed("k", 2),
            "link_title": self.maybe("title"),
            "comment_body": self.maybe(self.text()),
            "comment_author": self.skewed("u", 25),
            "comment_likes": self.choice([True, False, None]),
            "comment_ups": self.votes(),
            "comment_score": self.votes(),
            "created_epoch": self.maybe(to_epoch_seconds(self.time(7, 5))),
            "comment_permalink": self.maybe("/p"),
        }

    def item(self, item_id: str | None, body: str | None) -> dict:
        return {
            "item_id": item_id,
            "body": body,
            "author": self.skewed("u", 9),
            "likes": self.choice([True, False, None]),
            "ups": self.votes(),
            "created_epoch": self.maybe(
                to_epoch_seconds(self.time(9, 4) - timedelta(hours=8))
            ),
        }

    def listing(self, feed: list[dict]) -> dict:
        comments = [
            self.item(
                self.choice([row["comment_id"]] * 4 + ["unseen"]),
                self.choice([row["comment_body"], self.text()]),
            )
            for row in self.choices(feed, k=self.choice([0, 3, 25]))
        ]
        return {
            "run_at": FIRST_DAY + timedelta(self.randrange(11, 13), minutes=30),
            "board": self.choice("ab"),
            "hot_rank": self.choice([1, 2, 10, 11]),
            **self.item(f"k{self.randrange(12)}", self.maybe(self.text())),
            "comments": self.maybe([self.maybe(comment) for comment in comments]),
        }

    def mention(self) -> dict:
        comment_id = self.skewed("m", 200)
        return {
            "comment_id": comment_id,
            "ticker": self.choice(TICKERS),
            "created_utc": self.maybe(self.time(11, 3)),
            "full_name": f"c_{comment_id}",
            "comment_body": self.text(),
            "comment_author": self.choice(
                ["", self.skewed("u", 12), self.skewed("u", 12)]
            ),
            "comment_ups": self.votes(),
            "submission_body": self.maybe(self.text()),
            "submission_permalink": self.skewed("/p?a=1&b=", 3),
            "submission_ups": self.votes(),
            "post_type": "comment",
            "stock_label": self.choice([0, 1, None]),
            "stance_label": self.choice([0, 1, None]),
        }

    def rollup_row(self) -> dict:
        recent = self.time()
        old = datetime(2020, 9, 9) + timedelta(self.choice([0, 6, 7, 14]))
        days = [f"{recent:%Y-%m-%d} 00:00:00.0000000"] * 30 + [f"{old:%Y-%m-%d}"] * 6
        return {
            "stock_match_date": self.choice(
                [*days, "2021-02-30", "2021-1-25 00", "NaT", "", None]
            ),
            "ticker": self.choice(TICKERS),
            "post_count": self.choice(COUNT_TEXTS),
            "author_count": self.choice(COUNT_TEXTS),
            "avg_sentiment_score": self.choice(
                ["-0.5", "1", ".5", "1.", "1e3", "nan", None]
            ),
            **{
                f"{action}_count": self.votes()
                for action in ("put", "call", "pump", "dump")
            },
        }

    def snapshot(self) -> dict:
        quantities = [0, 1, 2, 7, 40, 2**31 - 1, None]
        return {
            "process_datetime": self.time(),
            "order_rank": self.choice(COUNT_TEXTS),
            "symbol": self.choice([*TICKERS, f"RARE{self.randrange(20)}"]),
            "company_name": self.maybe(self.choice("aZé")),
            "buy_order_quantity": self.choice(quantities),
            "sell_order_quantity": self.choice(quantities),
            "rel_price_change": self.choice([-0.5, 0.0, 0.25, float("nan"), None]),
            "news_title": self.choice(["", self.skewed("Headline ", 30)]),
        }

    def page_row(self) -> str:
        cells = [
            f"<span>{self.choice(['1', '2', '--', '', '12345678901'])}</span>",
            self.choice(
                [f"<a><span> {self.choice(TICKERS) or ''}\n</span></a>"] * 9 + ["AB"]
            ),
            self.choice(["<b>A &amp;lt; B</b>", "é" * 100, "é" * 101, "", "Co", "Co"]),
            self.choice(["<span>+1.50</span> (-2.00%)", "<span>N/A</span> (unch)", ""]),
            f"<span>{self.choice(['1,234', '2,147,483,647', '2,147,483,648', '--', '-5'])}</span>",
            self.choice(
                ['<img title="60% Buys, 40% Sells">', "<img title='No data'/>", ""]
            ),
            f"<span>{self.randrange(3)}</span><span>est.</span>",
            self.choice(
                ['<a title=" &quot;Up&quot; " href="/n?a&amp;b">n</a>', "<a>n</a>", "-"]
            ),
        ]
        return "".join(
            f"<td>{cell}</td>" for cell in cells[: self.choice([8, 8, 8, 3, 0])]
        )

    def page(self, page_id: int) -> dict:
        rows = "".join(
            f"<tr>{self.page_row()}</tr>" for _ in range(self.choice([0, 5, 15]))
        )
        orders_table = f"<table id='topOrdersTable'><tbody>{rows}</tbody></table>"
        menu_table = "<table id='menu'><tbody><tr><td><span>Home</span></td></tr></tbody></table>"
        return {
            "page_id": page_id,
            "process_datetime": FIRST_DAY + timedelta(self.randrange(6, 18)),
            "url": "/top",
            "html": self.maybe(
                menu_table + self.choice([orders_table] * 5 + [""]) + menu_table
            ),
        }

    def position(self) -> dict:
        return {
            "securityid": self.choice(TICKERS[4:]),
            "analyst": self.maybe(self.choice(ANALYSTS)),
            "position_type": self.choice(POSITION_TYPES),
        }

    def borrow_row(self) -> dict:
        return {
            "bbg": self.choice(TICKERS[4:]),
            "sedol": self.skewed("s", 5),
            "demand_1w_pct": self.maybe(self.random()),
        }

    def alert(self) -> dict:
        return {
            "alert_datetime": self.time(10, 5),
            "analyst": self.choice(ANALYSTS),
            "position_type": self.choice(POSITION_TYPES),
            "ticker": self.choice(TICKERS[:-1]),
            "comment_num": self.randrange(5, 8),
        }
