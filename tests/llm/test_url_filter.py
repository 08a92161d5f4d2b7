"""Test site rules against hand-written cases and mined rules against brute-force counts. All URLs are synthetic."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fundflow.llm import url_filter
from fundflow.llm.jobs import SITE_RULES
from fundflow.llm.url_filter import (
    Mining,
    SiteRule,
    classify_urls,
    mine_rules,
    parse_urls,
)
from tests.llm.corpora import create_df, words
from tests.support import sort_rows, collect_sorted

URL_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("http://example.com/de", "example.com", "/de", None, None),
    (
        "ftp://É.example.com/de/a\nb://c",
        "É.example.com",
        "/de/a\nb://c",
        "example.com/de/",
        "block",
    ),
    ("://x.org/fr/#a?b", "x.org", "/fr/", "org/fr/", "allow"),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def create_labelled_urls(spark, rows):
    return create_df(spark, rows, url=pa.string(), verdict=pa.string())


def test_longest_matching_site_rule_takes_precedence(spark):
    parsed_df = parse_urls(
        create_labelled_urls(spark, [(row[0], "clash") for row in URL_CASES]),
        SITE_RULES,
    )
    assert collect_sorted(
        parsed_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(URL_CASES)


@pytest.mark.parametrize("long_basket", [3, url_filter.LONG_BASKET])
def test_rules_and_verdicts_match_brute_force(spark, monkeypatch, long_basket):
    monkeypatch.setattr(url_filter, "LONG_BASKET", long_basket)
    rng = random.Random(10)
    vocabulary = ["bets", "free", "news", "shop", "win"]
    baskets = [
        tuple(sorted(rng.sample(vocabulary, rng.randint(0, 4)))) for _ in range(400)
    ]
    # Neither token predicts "block" on its own.
    labels = [
        (
            "block"
            if ({"free", "bets"} <= set(basket)) != (rng.random() < 0.04)
            else "allow"
        )
        for basket in baskets
    ]
    subsets = [
        subset for n in range(6) for subset in itertools.combinations(vocabulary, n)
    ]

    def build_url(basket: tuple) -> str:
        return "http://10.0.0.1/" + "/".join(basket)

    def to_path_tokens(basket: tuple) -> list[str]:
        return [f"path:{word}" for word in basket]

    support = Counter(
        (s, label)
        for basket, label in zip(baskets, labels)
        for s in subsets[1:]
        if set(s) <= set(basket)
    )
    confidence = {
        (s, label): n / (support[s, "allow"] + support[s, "block"])
        for (s, label), n in support.items()
    }
    strong_rules = {
        rule: conf
        for rule, conf in confidence.items()
        if conf >= 0.75 and support[rule] >= 20
    }
    nonredundant_rules = {
        (s, label): conf
        for (s, label), conf in strong_rules.items()
        if all(
            strong_rules.get((subset, label), 0) < conf
            for subset in itertools.combinations(s, len(s) - 1)
        )
    }
    rows = [*zip(map(build_url, baskets), labels), (build_url(("free", "bets")), None)]
    rules_df = mine_rules(
        create_labelled_urls(spark, rows),
        Mining(min_confidence=0.75, min_support=0.05, max_tokens=5),
    )
    assert (("bets", "free"), "block") in nonredundant_rules
    expected_rules = sort_rows(
        (to_path_tokens(s), label, support[s, label], conf)
        for (s, label), conf in nonredundant_rules.items()
    )
    assert collect_sorted(rules_df.drop("token", "twins")) == expected_rules

    def get_expected_verdict(basket: tuple) -> str:
        matches = [
            (-conf, -support[s, label], len(s), s, label)
            for (s, label), conf in nonredundant_rules.items()
            if set(s) <= set(basket)
        ]
        return (
            "listed"
            if basket[:1] == ("shop",)
            else min(matches)[-1] if matches else "unknown"
        )

    expected = [
        (build_url(basket), get_expected_verdict(basket)) for basket in subsets * 2
    ] + [(None, "unknown"), ("", "unknown")]
    pages_df = create_labelled_urls(
        spark, [(url, "clash") for url, _ in expected]
    ).withColumn("confidence", lit("clash"))
    classified_df = classify_urls(
        pages_df, rules_df, [SiteRule("listed", "10.0.0.1", "/shop")], default="unknown"
    )
    assert collect_sorted(classified_df.select("url", "verdict")) == sort_rows(expected)


@pytest.mark.parametrize("long_basket", [3, url_filter.LONG_BASKET])
def test_mines_rule_with_five_token_antecedent(spark, monkeypatch, long_basket):
    monkeypatch.setattr(url_filter, "LONG_BASKET", long_basket)
    # Synthetic URLs that are blocked only when all five tokens are present.
    blocked_tokens = ("bets", "cash", "free", "now", "win")
    baskets = [
        (blocked_tokens, "block"),
        *((subset, "allow") for subset in itertools.combinations(blocked_tokens, 4)),
    ] * 5
    rows = [("http://10.0.0.1/" + "/".join(basket), label) for basket, label in baskets]
    rules_df = mine_rules(create_labelled_urls(spark, rows))
    assert collect_sorted(rules_df.drop("token", "twins")) == sort_rows(
        [([f"path:{word}" for word in blocked_tokens], "block", 5, 1.0)]
    )
    assert collect_sorted(
        classify_urls(create_labelled_urls(spark, rows), rules_df).select(
            "url", "verdict"
        )
    ) == sort_rows(rows)


def test_tokens_that_always_cooccur_match_individually(spark):
    rows = [
        ("http://10.0.0.1/bonus/casino/", "block"),
        ("http://10.0.0.1/news/", "allow"),
    ] * 5
    expected = [
        (f"http://10.0.0.1/{word}/1", "block")
        for word in ("bonus", "casino", "casino/bonus")
    ]
    expected.append(("http://10.0.0.1/other/1", "allow"))
    pages_df = create_labelled_urls(spark, expected).withColumns(
        {"tokens": lit("mine"), "_best": lit("mine")}
    )
    classified_df = classify_urls(
        pages_df, mine_rules(create_labelled_urls(spark, rows))
    ).select("url", "verdict", "tokens", "_best")
    assert collect_sorted(classified_df) == sort_rows(
        (*row, "mine", "mine") for row in expected
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://long.test/" + "/".join(words(1, 5_000))
    rows = (
        [(long_url, "block")] * 20
        + [("http://short.test/", "allow")] * 10
        + [(None, "allow")]
    )
    rows += [(f"http://part.test/{word}", "block") for word in words(1, 40)]
    classified_df = classify_urls(
        create_labelled_urls(spark, rows), mine_rules(create_labelled_urls(spark, rows))
    )
    assert collect_sorted(classified_df.select("url", "verdict")) == sort_rows(rows)


def test_empty_input_returns_no_rules_or_verdicts(spark):
    rules_df = mine_rules(create_labelled_urls(spark, []))
    assert (
        rules_df.count() == 0
        and classify_urls(create_labelled_urls(spark, []), rules_df).count() == 0
    )
