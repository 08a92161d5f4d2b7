"""Data quality checks for missing and duplicate data in a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, unix_micros, when

from fundflow.extract import activity, manifest
from fundflow.extract.fetches import select_best_fetch, is_success, with_fetch_status
from fundflow.extract.manifest import PAGES_PER_SIDE
from fundflow.functions.measures import sum_or_zero
from fundflow.operators.joins import even_join
from fundflow.operators.merges import union_by_name
from fundflow.operators.ranking import number_rows
from fundflow.schemas import FETCH_ORDER, REQUEST_KEY

_HISTORY_KEY = ["fund_code", "side"]


def refetch_list(
    activity_pages_df: DataFrame,
    funds_df: DataFrame,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Return the requests that have no usable page, with the reason and the latest attempt.

    The reason is ``never_fetched``, ``http_status`` or ``no_body``.
    """
    status_df = with_fetch_status(
        activity_pages_df.filter(manifest.is_loadable_page(pages_per_side))
    )
    fetches_df = status_df.drop("url", "html").distinct()
    fetch_order = struct(*FETCH_ORDER)
    attempts_df = fetches_df.groupBy(*REQUEST_KEY).agg(
        max_by("fault", struct("succeeded", fetch_order)).alias("reason"),
        count("*").alias("n_fetches"),
        max_by("status", fetch_order).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    requests_df = (
        manifest.build_requests(funds_df, pages_per_side)
        .join(attempts_df, list(REQUEST_KEY), "left")
        .fillna({"n_fetches": 0})
    )
    reason = when(col("n_fetches") == 0, "never_fetched").otherwise(col("reason"))
    return requests_df.withColumn("reason", reason).dropna(subset="reason")


def _pages_with_trades(activity_pages_df: DataFrame) -> DataFrame:
    """Return each page's best fetch if it has trades, reduced to a trade count and share total before the shuffle."""
    parsed_df = activity.parse_history_pages(activity_pages_df)
    totals_df = parsed_df.select(
        *REQUEST_KEY, "succeeded", *FETCH_ORDER, *activity.page_totals()
    )
    return select_best_fetch(totals_df, REQUEST_KEY).filter(col("n_trades") > 0)


def page_cap_losses(
    activity_pages_df: DataFrame, pages_per_side: int = PAGES_PER_SIDE
) -> DataFrame:
    """Return histories whose trades reach or exceed the load's page limit, with totals for the truncated trades."""
    pages_df = _pages_with_trades(activity_pages_df.filter(col("page") >= 0))
    exceeds_limit = col("page") >= pages_per_side
    histories_df = pages_df.groupBy(*_HISTORY_KEY).agg(
        sum_or_zero(when(~exceeds_limit, col("n_trades"))).alias("n_within"),
        sum_or_zero(when(exceeds_limit, col("n_trades"))).alias("n_beyond"),
        sum_or_zero(when(exceeds_limit, col("total_shares"))).alias("shares_beyond"),
        F.max("page").alias("last_page"),
    )
    return histories_df.filter(col("last_page") >= pages_per_side - 1)


def repeated_pages(activity_pages_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Return loaded pages whose trades duplicate an earlier page of the same history and are double-counted."""
    pages_df = activity.latest_pages(activity_pages_df, funds_df).select(
        *REQUEST_KEY, activity.page_content().alias("content"), *activity.page_totals()
    )
    first_page = (
        F.min("page")
        .over(Window.partitionBy(*_HISTORY_KEY, "content"))
        .alias("first_page")
    )
    compared_df = pages_df.filter(col("n_trades") > 0).select(
        *REQUEST_KEY, first_page, "n_trades", "total_shares"
    )
    return compared_df.filter(col("page") > col("first_page"))


def find_inconsistent_histories(
    activity_pages_df: DataFrame, funds_df: DataFrame, max_hours: int = 24
) -> DataFrame:
    """Return loaded histories whose pages with trades were fetched more than ``max_hours`` apart.

    A trade reported between fetches shifts others onto the next page, so the load may skip or duplicate them.
    """
    loaded_df = manifest.filter_requested_pages(
        _pages_with_trades(activity_pages_df.filter(manifest.is_loadable_page())),
        funds_df,
    )
    histories_df = loaded_df.groupBy(*_HISTORY_KEY).agg(
        count("*").alias("n_pages"),
        F.sum("n_trades").alias("n_trades"),
        F.min("fetched_at").alias("oldest_fetch"),
        F.max("fetched_at").alias("newest_fetch"),
    )
    fetch_span_micros = unix_micros("newest_fetch") - unix_micros("oldest_fetch")
    return histories_df.filter(fetch_span_micros > max_hours * 3_600_000_000)


def unlisted_funds(activity_pages_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Return funds whose crawled trades are never loaded because their code is missing from the directory."""
    pages_df = _pages_with_trades(activity_pages_df.filter(manifest.is_loadable_page()))
    crawled_funds_df = pages_df.groupBy("fund_code").agg(
        count("*").alias("n_pages"),
        F.sum("n_trades").alias("n_trades"),
        F.sum("total_shares").alias("total_shares"),
        F.max("fetched_at").alias("newest_fetch"),
    )
    return crawled_funds_df.join(
        funds_df.select(col("id").alias("fund_code")).distinct(),
        "fund_code",
        "left_anti",
    )


def archive_savings(fetches_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    """Summarize a page archive by ``feed`` and ``url``: fetch and body counts, their sizes, and the change count.

    A change is a successful fetch whose body differs from the previous successfully fetched body.
    """
    page_key = ["feed", "url"]
    successful_df = fetches_df.filter(is_success() & col("body").isNotNull()).select(
        *page_key, *FETCH_ORDER, "body"
    )
    # Number fetches globally so that the history of a frequently polled page is spread across many tasks.
    numbered_df = number_rows(successful_df, [*page_key, *FETCH_ORDER])
    previous_df = numbered_df.select(
        *page_key,
        (col("position") + 1).alias("position"),
        col("body").alias("body_before"),
    )
    changes_df = even_join(numbered_df, previous_df, [*page_key, "position"]).filter(
        col("body") != col("body_before")
    )
    counts_df = union_by_name(
        fetches_df.select(
            *page_key, lit(1).alias("n_fetches"), col("n_bytes").alias("raw_bytes")
        ),
        bodies_df.select(
            *page_key, lit(1).alias("n_bodies"), col("n_bytes").alias("kept_bytes")
        ),
        changes_df.select(*page_key, lit(1).alias("n_changes")),
    )
    measure_cols = "n_fetches", "n_bodies", "raw_bytes", "kept_bytes", "n_changes"
    return counts_df.groupBy(*page_key).agg(
        *(sum_or_zero(name).alias(name) for name in measure_cols)
    )
