"""A small synthetic crawl and warehouse covering the edge cases the table schemas allow.

Values have low cardinality, so ties, duplicates and offsetting trades are common. The data is skewed, with a third
of the trades belonging to one fund, and the pages are deliberately malformed.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import (
    activity_fetch,
    directory_page,
    quarter_heading,
    html_table,
    index_fetch,
    manager_fetch,
    trade,
    trade_row,
    write_inputs,
)

CODES = [
    "HOT",
    "hot",
    "",
    " AL",
    "A+(B*",
    "X\\E.",
    "\uffee",
    "𠮷",
    "rather-long-code",
    *(f"F{n}" for n in range(24)),
]
SYMBOLS = [
    "ZQ",
    "zq",
    "Z.Q",
    "Z-Q ",
    "",
    "--",
    "NA",
    "NULL",
    "HOT",
    "A&amp;B",
    "ELEVENCHARS",
    *"BCDEFGHJKLM",
]
INDUSTRIES = [
    "Energy",
    "energy",
    "Healthcare",
    "Health Care",
    "Materials",
    "Unknown",
    "Ünicode",
]
QUARTERS = [
    (2017, 4),
    (2018, 4),
    (2019, 1),
    (2022, 3),
    (2022, 4),
    (2023, 1),
    (2023, 2),
    (2023, 3),
    (2023, 4),
]


def write_awkward_inputs(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        "activity": _generate_activity(rng),
        "funds": [
            (rng.choice([None, *CODES]), rng.choice([None, "", "é" * 256, *"abcdefgh"]))
            for _ in range(60)
        ],
        "companies": [
            (
                rng.choice(SYMBOLS[2:]),
                *(rng.choice([None, *pool]) for pool in ("ab", INDUSTRIES, "xyz")),
            )
            for _ in range(30)
        ],
        "activity_pages": _generate_activity_pages(rng),
        "manager_pages": _generate_manager_pages(rng),
        "index_pages": _generate_index_pages(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return write_inputs(
        folder,
        **tables,
        table_sources=[("large", 0, 7), ("north", 1, -2), ("void", 9, 0)],
    )


def _generate_activity(rng: random.Random) -> list[tuple]:
    rows = []
    for fund in CODES:
        stocks = (
            SYMBOLS
            if fund == "HOT"
            else rng.sample(SYMBOLS, rng.choice([1, 2, 3, 4, 6, 9, 14]))
        )
        for _ in range(700 if fund == "HOT" else 8 * len(stocks)):
            shares = rng.choice([1, 1, 2, 2, 3, 5, 5, 90, 0, -4, 3_000_000_000])
            side = rng.choices(["buy", "sell", "Buy"], [12, 8, 1])[0]
            rows.append(
                trade(fund, rng.choice(stocks), shares, side, *rng.choice(QUARTERS))
            )
    for symbol, shares, side, quarter, year, fund in list(rows):
        if (
            fund in ("F1", "F2", "F3")
            and year > 2020
            and (year, quarter) != QUARTERS[-1]
        ):
            rows.append(
                trade(
                    f"after {fund}",
                    symbol,
                    shares,
                    side,
                    year + quarter // 4,
                    quarter % 4 + 1,
                )
            )
    rows += [trade(f"twin{n}", symbol, 5) for n in range(9) for symbol in ("ZQ", "B")]
    rows += [trade(f"chain{n}", f"S{n + step}") for n in range(12) for step in range(3)]
    rows += [
        trade(f"core{n}", symbol)
        for n in range(8)
        for symbol in rng.sample(SYMBOLS[4:14], 4 + n // 2)
    ]
    for row in rng.sample(rows, 120):
        column, value = rng.choice(
            [(0, None), (1, None), (3, None), (3, 0), (3, 5), (4, None), (5, None)]
        )
        rows.append((*row[:column], value, *row[column + 1 :]))
    return rows


def _generate_response(rng: random.Random, html: str) -> dict:
    return {
        "html": rng.choices([html, None, "<p>Back soon</p>"], [14, 1, 1])[0],
        "status": rng.choices([200, 429, 500, None], [12, 1, 1, 1])[0],
        "minute": 30 * rng.randrange(8) + rng.choice([0, 0, 0, 1 / 60_000_000]),
    }


def _generate_activity_pages(rng: random.Random) -> list[tuple]:
    def generate_html(fund: str | None, side: str) -> str:
        parts = []
        for year, quarter in rng.choices(QUARTERS[-3:], k=rng.randrange(4)):
            parts.append(
                quarter_heading(
                    *rng.choices(
                        [(quarter, year), (5, year), (1, "２０２３")], [30, 1, 1]
                    )[0]
                )
            )
            for _ in range(rng.randrange(4)):
                shares = rng.choice(
                    [
                        "n/a",
                        "1.5",
                        "9" * 20,
                        "\t7",
                        *["1", " +2 ", "-3", "3,000,000,000"] * 14,
                    ]
                )
                row_fund = rng.choices([fund, "ZZ"], [50, 1])[0]
                label = rng.choice(["Buy", "5% Add", "Sell!", "-"])
                parts.append(
                    trade_row(rng.choice(SYMBOLS[:5]), shares, row_fund, side, label)
                )
        return "".join(parts)

    fetches = []
    for fund in [None, *["HOT"] * 5, *CODES[:12]]:
        for side in ("buy", "sell", "Buy"):
            shared_html = generate_html(fund, side)
            for page in rng.choices(range(-1, 7), k=12):
                html = shared_html if rng.random() < 0.3 else generate_html(fund, side)
                fetches.append(
                    activity_fetch(
                        fund=fund, side=side, page=page, **_generate_response(rng, html)
                    )
                )
    complete_crawl = [
        activity_fetch("", "F20", side, page)
        for side in ("buy", "sell")
        for page in range(5)
    ]
    multi_day_fetches = [
        activity_fetch(
            quarter_heading(4, 2023) + trade_row("ZQ", page, fund),
            fund,
            page=page,
            minute=page * minutes,
        )
        for fund, minutes in [("F21", 1440), ("F22", 1441), ("F23", 9000)]
        for page in (0, 1)
    ]
    # Simulate pagination drift: between two crawls, a trade is added to or removed from a fund's history.
    drifted_fetches = [
        activity_fetch(
            quarter_heading(4, 2023) + "".join(trade_row(s, 4, fund) for s in symbols),
            fund,
            page=page,
            minute=minute,
        )
        for fund, updated_symbols in [
            ("F16", "XB"),
            ("F17", "XB"),
            ("F18", "AB"),
            ("F19", "CD"),
        ]
        for page, minute, symbols in [
            (0, 0, "BC"),
            (1, 0, "DE"),
            (0, 99, updated_symbols),
        ]
    ]
    return fetches + complete_crawl + multi_day_fetches + drifted_fetches


def _generate_manager_pages(rng: random.Random) -> list[tuple]:
    labels = ["Alder &amp; Co", "&nbsp;Birch <b> Capital</b>", "C&#233;dar", ""]
    values = ["$1.15 B", "$1,150M", "$0.9", "$7", "$9999999 T", "n/a", "", "$ 5"]
    fetches = []
    for _ in range(40):
        funds = [
            (
                rng.choice(CODES[:3] + CODES[4:12]),
                *map(rng.choice, (labels, values, ["0", "7", "1,200", "-"])),
            )
            for _ in range(rng.randrange(5))
        ]
        extra_html = rng.choices(
            ["", html_table(("No link", "$2", "3")), html_table(("too", "short"))],
            [6, 2, 1],
        )[0]
        html = directory_page(*funds) + extra_html
        fetches.append(
            manager_fetch(
                url=f"/managers/{rng.randrange(12)}", **_generate_response(rng, html)
            )
        )
    return fetches


def _generate_index_pages(rng: random.Random) -> list[tuple]:
    values_by_column = {
        "Symbol": SYMBOLS,
        "Ticker": SYMBOLS,
        "symbol": SYMBOLS,
        "Company": ["a", "b", "", "n" * 256],
        "GICS Sector": ["", *INDUSTRIES],
        "Sector [10]": INDUSTRIES,
        "Industry [10]": ["x", " y&nbsp; z "],
    }
    fetches = []
    for _ in range(70):
        header = rng.sample(list(values_by_column), 5)
        rows = [
            [rng.choice(values_by_column[column]) for column in header][
                : rng.randint(3, 9)
            ]
            for _ in range(rng.randrange(5))
        ]
        list_name = rng.choices(["large", "north", "void", "unlisted"], [5, 5, 1, 1])[0]
        html = (
            html_table(["Symbol"], ["DECOY"]) if list_name == "north" else ""
        ) + html_table(header, *rows)
        fetches.append(
            index_fetch(
                list_name=list_name,
                page=rng.randrange(9),
                **_generate_response(rng, html),
            )
        )
    return fetches
