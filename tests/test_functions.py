"""Compare column expressions with plain Python reference results."""

from __future__ import annotations

import itertools
import math
import random
import re
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql.functions import col, size

from buzztape.functions import numbers, text, times
from tests.helpers import evaluate


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    def reference_ratio(numerator, denominator):
        if not denominator:
            return None
        quotient = Fraction(numerator, denominator)
        magnitude = math.floor(abs(quotient) * 100 + Fraction(1, 2))
        return (magnitude if quotient > 0 else -magnitude) / 100

    pairs = [
        *itertools.product(range(-210, 211), (-200, 0, 3, 8, 200, 1000)),
        (2**62, 2**62 - 1),
    ]
    df = spark.createDataFrame(pairs, "a long, b long")
    actual = df.select(numbers.rounded_ratio(col("a"), col("b"))).collect()
    assert [repr(value) for (value,) in actual] == [
        repr(reference_ratio(*pair)) for pair in pairs
    ]


def test_parse_count_accepts_only_one_to_nine_ascii_digits(spark):
    cases = {"0": 0, "007": 7, "999999999": 999999999}
    cases |= dict.fromkeys(
        ["1234567890", "", " 1", "1\n", "-1", "1.0", "1,204", "\u0661", None]
    )
    actual = evaluate(spark, list(cases), lambda _: numbers.parse_count("value"))
    assert actual == list(cases.values())


def test_leading_date_requires_valid_iso_date_prefix(spark):
    cases = {
        "2020-02-29 00:00:00.0000000": date(2020, 2, 29),
        "2021-01-05x": date(2021, 1, 5),
    }
    cases |= dict.fromkeys(["2021-02-29", "2021-1-5", " 2021-01-05", "", None])
    assert evaluate(spark, list(cases), times.leading_date) == list(cases.values())


def test_local_time_ignores_dst_and_returns_null_for_invalid_epochs(spark):
    epochs = [1625097600.25, -1.0, float("nan"), float("inf"), 1e300, None]
    expected = [
        datetime(2021, 6, 30, 16, 0, 0, 250000),
        datetime(1969, 12, 31, 15, 59, 59),
    ]
    assert evaluate(spark, epochs, times.local_time, "double") == expected + [None] * 4


def test_tokens_match_reference_regex(spark):
    pattern = re.compile(
        r"[A-Za-z0-9]+(?:[-.][A-Za-z0-9]+)*|[^\sA-Za-z0-9():]", re.ASCII
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices("aZ9_.-$(): \n\x0b\xa0é🚀", k=30)) for _ in range(500)]
    assert evaluate(spark, texts, text.tokens) == [
        pattern.findall(value) for value in texts
    ]


def test_word_with_many_dots_is_single_token(spark):
    assert evaluate(
        spark, ["a." * 50_000 + "a"], lambda value: size(text.tokens(value))
    ) == [1]


def test_cashtags_respect_symbol_boundaries(spark):
    body = "$AB, $AB x$CD. $EF.B $GH-1 $IJ^A $KLMNOP $QR1 $st $UV- $WX.."
    assert evaluate(spark, [body], text.cashtags) == [["AB", "CD", "UV", "WX"]]
