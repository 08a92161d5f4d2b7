"""The request manifest for a load: a fixed number of buy pages and sell pages for each stored fund."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    lit,
    sequence,
    substring,
)

from fundflow.functions.measures import SIDES
from fundflow.schemas import REQUEST_KEY

# Default number of history pages per side, and the trade site's URL template (fund code, side initial, page).
PAGES_PER_SIDE = 5
REQUEST_PATH_TEMPLATE = "/m/m_activity.php?m=%s&typ=%s&L=%s&o=a"


def build_requests(funds: DataFrame, pages_per_side: int = PAGES_PER_SIDE) -> DataFrame:
    """Build requests for the first ``pages_per_side`` pages of each side for every distinct fund id."""
    if pages_per_side < 1:
        raise ValueError(
            f"a load needs at least one page per side, not {pages_per_side}"
        )
    fund_codes = funds.select(col("id").alias("fund_code")).dropna().distinct()
    fund_sides = fund_codes.withColumn("side", explode(lit(list(SIDES))))
    return fund_sides.withColumn(
        "page", explode(sequence(lit(0), lit(pages_per_side - 1)))
    )


def request_url(host: str) -> Column:
    """Build the request URL. The site expects fund codes without URL encoding."""
    path = format_string(
        REQUEST_PATH_TEMPLATE, "fund_code", substring("side", 1, 1), "page"
    )
    return concat(lit(host), path)


def is_history_page() -> Column:
    """Return a predicate for fetches of any fund's buy or sell history, regardless of page number."""
    return col("fund_code").isNotNull() & col("side").isin(*SIDES)


def is_loadable_page(pages_per_side: int = PAGES_PER_SIDE) -> Column:
    """Return a predicate for pages that a load would request if their fund is in the directory."""
    return is_history_page() & col("page").between(0, pages_per_side - 1)


def filter_requested_pages(
    pages: DataFrame, funds: DataFrame, pages_per_side: int = PAGES_PER_SIDE
) -> DataFrame:
    """Filter ``pages`` to the request manifest for ``funds``. Expects one row per request."""
    # Fetch deduplication already partitions and sorts by request key, so a sort-merge join avoids reshuffling pages.
    return pages.join(
        build_requests(funds, pages_per_side).hint("merge"), list(REQUEST_KEY)
    )
