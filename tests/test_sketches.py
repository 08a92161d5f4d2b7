"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import bisect
import random
from collections import Counter, defaultdict

import pytest

from fundflow.analytics import sketches
from fundflow.plans import reports
from fundflow.schemas import ACTIVITY
from tests.support import create_table_df, collect_sorted, trade, write_inputs

INVALID_TRADES = [
    trade(None, "A"),
    trade("F", None),
    trade("F", "A", 0),
    trade("F", "A", quarter=5),
]
COMPANIES = [
    ("A", "A", "Energy", None),
    ("A", "A", "Utilities", None),
    ("B", "B", None, None),
]


def get_industry(symbol):
    return "Energy" if symbol == "A" else "Unknown"


@pytest.fixture(scope="module")
def valid():
    """Return valid trades with enough distinct funds and sizes to saturate the sketches, plus a single-trade group."""
    rng = random.Random(0)
    return [trade("F", "A", 7, year=1999)] + [
        trade(
            f"F{rng.randrange(50_000)}",
            rng.choice("AABC"),
            1 + int(rng.lognormvariate(8, 4)),
            rng.choice(["buy", "sell"]),
            rng.choice([2022, 2023]),
            rng.randint(1, 4),
        )
        for _ in range(120_000)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, valid):
    return write_inputs(
        tmp_path_factory.mktemp("sketches"),
        activity=valid + INVALID_TRADES,
        companies=COMPANIES,
    )


def test_fund_counts_are_within_five_percent_and_sketch_size_is_bounded(
    spark, warehouse, data_dir, valid
):
    funds_by_group = defaultdict(list)
    for symbol, _, _, quarter, year, fund in valid:
        for period in (f"{year}Q{quarter}", str(year), "all"):
            funds_by_group[get_industry(symbol), period].append(fund)
    expected = [
        (*key, len(funds), pytest.approx(len(set(funds)), rel=0.05))
        for key, funds in sorted(funds_by_group.items())
    ]
    assert (
        collect_sorted(reports.approx_active_funds(spark, data_dir, warehouse.root))
        == expected
    )
    assert (
        max(
            len(sketch)
            for (sketch,) in collect_sorted(
                warehouse.read("fund_sketches").select("funds")
            )
        )
        < 17_000
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir, valid):
    sizes_by_group = defaultdict(list)
    for symbol, shares, side, _, year, _ in valid:
        sizes_by_group[get_industry(symbol), year, side].append(shares)
    actual = collect_sorted(reports.approx_trade_size_quantiles(spark, data_dir))
    assert [row[:5] for row in actual] == [
        (*key, len(sizes), max(sizes)) for key, sizes in sorted(sizes_by_group.items())
    ]
    for row in actual:
        sizes = sorted(sizes_by_group[row[:3]])
        for quantile, value in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            assert value in sizes
            assert bisect.bisect_left(sizes, value) <= (quantile + 0.002) * len(sizes)
            assert bisect.bisect_right(sizes, value) >= (quantile - 0.002) * len(sizes)


@pytest.mark.parametrize("frequent_first", [True, False])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, frequent_first
):
    counts = Counter({"HOT": 20_000, "ON_THE_LINE": 500, "BELOW": 399})
    symbols = [
        *counts.elements(),
        *(f"rare{n}" for n in range(100_000 - counts.total())),
    ]
    rows = [
        trade("F", symbol)
        for symbol in (symbols if frequent_first else reversed(symbols))
    ]
    actual = collect_sorted(
        sketches.approx_most_traded(
            create_table_df(spark, ACTIVITY, rows + INVALID_TRADES).coalesce(2)
        )
    )
    assert actual == [
        (2023, s, pytest.approx(counts[s], abs=100), 100_000)
        for s in ("HOT", "ON_THE_LINE")
    ]


def test_rejects_min_fraction_below_error_bound(spark):
    with pytest.raises(ValueError, match="noise"):
        sketches.approx_most_traded(
            create_table_df(spark, ACTIVITY, []), min_fraction=0.0001
        )
