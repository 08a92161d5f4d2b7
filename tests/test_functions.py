"""Test column expressions against hand-computed values and pure Python reference implementations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from fundflow.functions import markup, names, numbers, periods, probability


def evaluate(spark, expression, ddl, *input_rows):
    """Apply ``expression`` to the columns defined by ``ddl`` and return one value per input row."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in input_rows], ddl
    )
    return [
        value for (value,) in df.select(expression(*map(col, df.columns))).collect()
    ]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, "text string", *cases))) == cases


def test_between_keeps_empty_and_multiline_segments_and_drops_unclosed(spark):
    cases = {
        "[a][][b\nc][d": ["a", "", "b\nc"],
        "[[a]]": ["[a"],
        "none": [],
        None: None,
    }
    assert_maps(spark, lambda text: markup.between(text, "[", "]"), cases)


def test_between_treats_delimiters_as_literals(spark):
    def reference_between(text, opening, closing):
        segment, delimiter, rest = text.partition(opening)[2].partition(closing)
        return (
            [segment, *reference_between(rest, opening, closing)] if delimiter else []
        )

    rng = random.Random(0)
    tokens = ["\\", "E", "\\E", "\\Q", ".", "*", "(", "$", "\n", "𠮷"]
    cases = [
        tuple("".join(rng.choices(tokens, k=k)) for k in (40, rng.randint(1, 2), 1))
        for _ in range(400)
    ]
    actual = evaluate(
        spark, markup.between, "text string, opening string, closing string", *cases
    )
    assert actual == [reference_between(*case) for case in cases]
    assert sum(map(len, actual)) > 300


def test_split_after_marker_drops_prefix_and_keeps_trailing_empty_segment(spark):
    assert_maps(
        spark,
        lambda text: markup.split_after_marker(text, "|"),
        {"x|a|b|": ["a", "b", ""], "x": [], "": []},
    )


def test_every_second(spark):
    assert evaluate(
        spark, markup.every_second, "items array<int>", [0, 1, 2, 3, 4], []
    ) == [[1, 3], []]


def test_link_code(spark):
    assert_maps(
        spark,
        markup.link_code,
        {"/h?x=1&m=BI": "BI", "/cedar": "/cedar", "/h?m=": "", None: None},
    )


def test_share_count_accepts_only_64_bit_integers(spark):
    valid = {
        "1,250,000": 1_250_000,
        " -7 ": -7,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "n/a",
        "12.5",
        "1e3",
        "1 000",
        "\t7",
        "7\n",
        "７",
        "--7",
        "+",
        str(2**63),
        None,
    ]
    assert_maps(spark, numbers.share_count, valid | dict.fromkeys(invalid))


def test_plain_count(spark):
    assert_maps(
        spark,
        numbers.plain_count,
        {"1,200": 1200, "0": 0, "-3": None, "": None, "9" * 20: None},
    )


def test_whole_dollars_is_exact_and_rounds_down(spark):
    valid = {
        "$1.15 B": 1_150_000_000,
        "$8.2M": 8_200_000,
        "$1.23456 K": 1234,
        "$1,000.99": 1000,
        "$2 T": 2 * 10**12,
    }
    invalid = [
        "1 M",
        "$",
        "$.5 M",
        "$5. M",
        "$5 m",
        "$ 5",
        "$-5",
        "$5 MM",
        "$99999999 T",
        "",
        None,
    ]
    assert_maps(spark, numbers.whole_dollars, valid | dict.fromkeys(invalid))


def test_periods_are_consecutive_and_round_trip(spark):
    year_quarters = [(-1, 4), (0, 1), (2023, 4), (2024, 1), (2**31 - 1, 4)]
    df = spark.createDataFrame(year_quarters, "year int, quarter int").select(
        periods.period().alias("period")
    )
    actual = df.select("period", *periods.year_and_quarter()).collect()
    assert [tuple(row[1:]) for row in actual] == year_quarters
    assert (
        actual[1].period - actual[0].period == actual[3].period - actual[2].period == 1
    )


def test_binomial_mean_deviation_matches_direct_summation(spark):
    cases = [
        (n, p)
        for n in (1, 5, 20, 21, 22, 300)
        for p in (0.0, 0.01, 0.2, 0.5, 0.613, 0.999, 1.0)
    ]
    expected = [
        sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) * abs(k / n - p)
            for k in range(n + 1)
        )
        for n, p in cases
    ]
    actual = evaluate(
        spark, probability.binomial_mean_deviation, "n bigint, p double", *cases
    )
    assert actual == pytest.approx(expected, rel=1e-11)


def test_plain_label_normalizes_name_variants(spark):
    variants = [
        "Éva Oak - Elm & Co",
        "EVA OAK, Elm Ltd",
        "E\u0301va Oak - Elm, L.P. (closed)",
    ]
    placeholders = ["n/a", "", "(closed)", "Ltd", None]
    assert_maps(
        spark,
        names.plain_label,
        dict.fromkeys(variants, "eva oak elm") | dict.fromkeys(placeholders),
    )


def test_label_names_and_code_stems(spark):
    labels = {
        "Eva Oak - Elm Asset Management, L.P.": ["eva oak", "elm"],
        "Eva Oak-Ash Trust II": ["eva oak ash"],
    }
    assert_maps(spark, names.label_names, labels)
    codes = dict.fromkeys(["AB1", "ab1", "AB1b", "AB1-offshore", "/archive/AB1"], "ab1")
    assert_maps(spark, names.code_stem, codes | {"AB2": "ab2", "A/B1": "a/b1"})
