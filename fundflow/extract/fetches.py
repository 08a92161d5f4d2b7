"""Deduplicate crawled responses by selecting the best fetch of each page."""

from __future__ import annotations

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, length, when

from fundflow.operators.ranking import first_per_key
from fundflow.schemas import FETCH_ORDER


def is_success() -> Column:
    """Return a predicate for fetches with HTTP status 200. Never evaluates to null."""
    return col("status").eqNullSafe(HTTPStatus.OK.value)


def with_fetch_status(pages: DataFrame) -> DataFrame:
    """Add ``succeeded`` and, for fetches with no usable body, a ``fault`` of ``http_status`` or ``no_body``.

    An error response can have a body that looks valid, so its ``html`` is set to null.
    """
    return pages.withColumns(
        {
            "succeeded": is_success(),
            "fault": when(~is_success(), "http_status").when(
                col("html").isNull(), "no_body"
            ),
            "html": when(is_success(), col("html")),
        }
    )


def select_best_fetch(fetches: DataFrame, page_key: Sequence[str]) -> DataFrame:
    """Keep the latest successful fetch of each page, falling back to the latest failure.

    Requires the ``succeeded`` column from :func:`with_fetch_status`.
    """
    return first_per_key(
        fetches, page_key, [desc(name) for name in ("succeeded", *FETCH_ORDER)]
    )


def build_page_inventory(pages: DataFrame, page_key: Sequence[str]) -> DataFrame:
    """List each page's best fetch (see :func:`select_best_fetch`), replacing the body with its length."""
    metadata = (
        with_fetch_status(pages)
        .withColumn("n_chars", length("html").cast("bigint"))
        .drop("html")
    )
    return select_best_fetch(metadata, page_key).select(
        "url", "fetch_id", "fetched_at", "status", "n_chars", "fault"
    )
