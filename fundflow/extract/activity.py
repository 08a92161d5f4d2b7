"""Extract trades from each fund's saved buy and sell pages, and report rejected pages and sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fundflow.extract.fetches import select_best_fetch, is_success
from fundflow.extract.manifest import (
    PAGES_PER_SIDE,
    is_history_page,
    is_loadable_page,
    filter_requested_pages,
)
from fundflow.extract.sections import parse_pages, read_sections
from fundflow.schemas import REQUEST_KEY


def latest_pages(
    activity_pages: DataFrame,
    funds: DataFrame,
    with_cells: bool = False,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Return the parsed best fetch of each crawled page in the request manifest for ``funds``."""
    parsed = parse_pages(
        activity_pages.filter(is_loadable_page(pages_per_side)), with_cells
    )
    return filter_requested_pages(
        select_best_fetch(parsed, REQUEST_KEY), funds, pages_per_side
    )


def parse_history_pages(activity_pages: DataFrame) -> DataFrame:
    """Parse every successful history fetch, regardless of page number or whether the fund is stored."""
    return parse_pages(activity_pages.filter(is_success() & is_history_page()))


def trades(pages: DataFrame, *extra: Column | str) -> DataFrame:
    """Explode parsed ``pages`` into ``activity`` rows, appending any ``extra`` columns. Duplicates are kept."""
    # A plain explode makes the optimizer add a "not empty" filter, which would parse every page twice.
    sections = pages.withColumn("section", explode_outer("sections"))
    return sections.select(
        "*", posexplode("section.symbols").alias("trade_pos", "symbol")
    ).select(
        "symbol",
        col("section.shares")[col("trade_pos")].alias("share_change"),
        col("side").alias("transaction_type"),
        "section.quarter",
        "section.year",
        "fund_code",
        *extra,
    )


def trade_label() -> Column:
    """Return the action label as an extra column for :func:`trades`. Requires pages parsed ``with_cells``."""
    return get("section.cells", 2 * col("trade_pos")).alias("label")


def page_totals() -> list[Column]:
    """Return the ``n_trades`` and ``total_shares`` expressions for a parsed page."""
    shares = flatten("sections.shares")
    return [
        size(shares).cast("bigint").alias("n_trades"),
        aggregate(shares, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "total_shares"
        ),
    ]


def page_content() -> Column:
    """Return a parsed page's trades as an array of ``(year, quarter, symbol, share_change)`` in page order."""

    def zip_section_trades(section: Column) -> Column:
        period_cols = section["year"].alias("year"), section["quarter"].alias("quarter")
        return zip_with(
            section["symbols"],
            section["shares"],
            lambda symbol, shares: struct(
                *period_cols, symbol.alias("symbol"), shares.alias("share_change")
            ),
        )

    return flatten(transform("sections", zip_section_trades))


def rejects(pages: DataFrame) -> DataFrame:
    """Return one row per rejected page (``section_pos`` 0) or section (1-based) in the parsed ``pages``."""
    first_skipped = least(size("sections") + 1, col("n_sections"))
    invalid_pages = pages.dropna(subset="fault").withColumn(
        "first_skipped", first_skipped
    )
    skipped = invalid_pages.withColumn(
        "section_pos", explode(sequence("first_skipped", "n_sections"))
    )
    is_first_skipped = col("section_pos") == col("first_skipped")
    reason = when(is_first_skipped, col("fault")).otherwise("after_bad_section")
    return skipped.select(
        *REQUEST_KEY, "section_pos", "fetch_id", reason.alias("reason")
    )


def extract_sections(
    activity_pages: DataFrame, funds: DataFrame, with_cells: bool = False
) -> DataFrame:
    """Return one row per ``section`` of the requested pages, valid or not, with its ``fault`` and ``is_loaded``."""
    parsed = read_sections(activity_pages.filter(is_loadable_page()), with_cells)
    pages = filter_requested_pages(select_best_fetch(parsed, REQUEST_KEY), funds)
    index = col("index")
    return pages.select("*", posexplode("sections").alias("index", "section")).select(
        *REQUEST_KEY,
        (index + 1).alias("section_pos"),
        "section",
        get("faults", index).alias("fault"),
        (index < col("n_good")).alias("is_loaded"),
    )


def extract_raw_trades(sections: DataFrame) -> DataFrame:
    """Zip the links and cells from :func:`extract_sections` (``with_cells``) by position, padding with nulls."""
    pairs = posexplode(arrays_zip("section.symbols", "section.shares")).alias(
        "trade_pos", "pair"
    )
    return sections.select("*", pairs).select(
        *REQUEST_KEY,
        "section_pos",
        "trade_pos",
        get("section.symbols", "trade_pos").alias("symbol"),
        trade_label(),
        get("section.cells", 2 * col("trade_pos") + 1).alias("count_text"),
        get("section.shares", "trade_pos").alias("share_change"),
        "is_loaded",
    )
