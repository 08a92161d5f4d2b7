"""Streaming ingestion of trades from activity pages, tolerating out-of-order and duplicate delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
)

from fundflow.extract import activity
from fundflow.extract.manifest import PAGES_PER_SIDE
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.merges import diff_rows
from fundflow.schemas import (
    ACTIVITY,
    ACTIVITY_PAGES,
    FETCH_ORDER,
    LIVE_PAGES,
    LIVE_REJECTS,
    REQUEST_KEY,
    TRADE_KEY,
    TRADE_SIGHTINGS,
)
from fundflow.scratch import materialize, released_afterwards
from fundflow.sources.warehouse import (
    Warehouse,
    get_latest_per_key,
    get_target_partitions,
)
from fundflow.streaming.copies import deduplicate_fetches
from fundflow.streaming.runner import StreamRunner

# For a batch with up to this many funds, a fund filter is pushed down to the page scan to skip the other funds.
MAX_FUNDS_IN_FILTER = 500

_HISTORY_KEY = ["fund_code", "side"]


def sync_activity(
    runner: StreamRunner,
    fetch_stream: DataFrame,
    funds: DataFrame,
    pages_per_side: int = PAGES_PER_SIDE,
) -> None:
    """Update ``activity`` and ``live_rejects`` after each micro-batch to match a full load of all pages so far.

    ``live_pages`` stores each page's best fetch regardless of arrival order, so the query is stateless. A batch
    reads only the pages of the affected (fund, side) histories, and rewrites only the files with changed rows.
    The first batch overwrites any existing data in ``activity``.
    """
    warehouse = runner.warehouse
    warehouse.create(LIVE_PAGES, LIVE_REJECTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with released_afterwards():
            new_pages = materialize(
                activity.latest_pages(batch_df, funds, pages_per_side=pages_per_side),
                warehouse.spark,
            )
            _publish(warehouse, new_pages)
            # Write this last so that a batch replayed after a restart computes the same changes.
            warehouse.upsert(LIVE_PAGES, new_pages)

    runner.start(LIVE_PAGES.name, fetch_stream, "append", process_batch)


def _publish(warehouse: Warehouse, new_pages: DataFrame) -> None:
    """Update the trades and rejects of the histories affected by ``new_pages``."""
    if not warehouse.is_loaded(LIVE_PAGES.name):
        warehouse.replace(ACTIVITY.name, activity.trades(new_pages))
        warehouse.replace(LIVE_REJECTS.name, activity.rejects(new_pages))
        return
    history_keys = new_pages.select(*_HISTORY_KEY).distinct()
    existing_pages = materialize(
        even_join(
            _read_candidate_pages(warehouse, new_pages),
            history_keys,
            _HISTORY_KEY,
            "left_semi",
        )
    )
    merged_pages = materialize(
        get_latest_per_key(
            LIVE_PAGES, existing_pages.unionByName(LIVE_PAGES.conform(new_pages))
        )
    )
    for table, extract, key_cols in (ACTIVITY, activity.trades, TRADE_KEY), (
        LIVE_REJECTS,
        activity.rejects,
        REQUEST_KEY,
    ):
        changed_keys = materialize(
            diff_rows(extract(existing_pages), extract(merged_pages))
            .select(*key_cols)
            .distinct()
        )
        if partitions := get_target_partitions(table, changed_keys):
            warehouse.exchange(
                table,
                changed_keys,
                lookup(extract(merged_pages), changed_keys, key_cols, "left_semi"),
                partitions,
            )


def _read_candidate_pages(warehouse: Warehouse, new_pages: DataFrame) -> DataFrame:
    """Read all ``live_pages`` rows for the funds in ``new_pages``. The result may also include other funds."""
    pages = warehouse.read(
        LIVE_PAGES.name, get_target_partitions(LIVE_PAGES, new_pages)
    )
    fund_codes = [
        code
        for (code,) in new_pages.select("fund_code")
        .distinct()
        .take(MAX_FUNDS_IN_FILTER + 1)
    ]
    return (
        pages.filter(col("fund_code").isin(fund_codes))
        if len(fund_codes) <= MAX_FUNDS_IN_FILTER
        else pages
    )


def read_live_trades(warehouse: Warehouse) -> DataFrame:
    """Read the trades ingested by :func:`sync_activity` so far, each with its ``page`` and ``fetch_id``."""
    return activity.trades(warehouse.read(LIVE_PAGES.name), "page", "fetch_id")


def track_sightings(runner: StreamRunner, fetch_stream: DataFrame) -> None:
    """Maintain ``trade_sightings`` with when each trade was first and last seen, and whether its amount changed."""
    fetches = deduplicate_fetches(
        {
            ACTIVITY_PAGES.name: _with_aggregated_trades(
                activity.parse_history_pages(fetch_stream)
            )
        }
    )
    sightings = fetches.select(
        "fund_code",
        col("side").alias("transaction_type"),
        *FETCH_ORDER,
        inline("trades"),
    )
    fetch_order = struct(*FETCH_ORDER)
    sighting_stats = sightings.groupBy(*TRADE_KEY).agg(
        F.min("fetched_at").alias("first_seen"),
        min_by("share_change", fetch_order).alias("first_shares"),
        F.max("fetched_at").alias("last_seen"),
        max_by("share_change", fetch_order).alias("last_shares"),
        count("*").alias("n_sightings"),
        (F.min("share_change") != F.max("share_change")).alias("amended"),
    )
    runner.keep_upserted(TRADE_SIGHTINGS, sighting_stats)


def _with_aggregated_trades(pages: DataFrame) -> DataFrame:
    """Return each fetch with a ``trades`` array of its share changes summed per symbol and quarter.

    The stream allows only one aggregation, so this sums within each row, over runs of equal keys in the sorted array.
    """
    content = col("content")

    def get_trade_key(index: Column) -> Column:
        return get(content, index).dropFields("share_change")

    def aggregate_run(start: Column, end: Column) -> Column:
        run = F.slice(content, start + 1, coalesce(end, size(content)) - start)
        total = aggregate(
            run, lit(0).cast("bigint"), lambda acc, trade: acc + trade["share_change"]
        )
        return content[start].withField("share_change", total)

    indices = transform(content, lambda _, i: i)
    return (
        pages.withColumn("content", sort_array(activity.page_content()))
        .withColumn(
            "starts",
            F.filter(
                indices, lambda i: ~get_trade_key(i).eqNullSafe(get_trade_key(i - 1))
            ),
        )
        .withColumn(
            "trades",
            transform(
                "starts", lambda start, i: aggregate_run(start, get("starts", i + 1))
            ),
        )
        .select("fund_code", "side", *FETCH_ORDER, "trades")
    )
