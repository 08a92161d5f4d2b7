"""Streaming jobs that monitor the crawler's failures, per-fund visits and retries."""

from __future__ import annotations

from collections.abc import Mapping
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from fundflow.extract.fetches import is_success
from fundflow.extract.manifest import PAGES_PER_SIDE, is_loadable_page
from fundflow.extract.visits import half_hour_bucket, with_visit
from fundflow.functions.measures import SIDES, sum_or_zero
from fundflow.operators.joins import even_join, lookup
from fundflow.schemas import (
    ACTIVITY_PAGES,
    CRAWL_VISITS,
    FETCH_LOG,
    FETCH_ORDER,
    FETCH_RECOVERIES,
)
from fundflow.scratch import materialize
from fundflow.sources.warehouse import get_target_partitions
from fundflow.streaming.copies import deduplicate_fetches
from fundflow.streaming.runner import StreamRunner

CRAWL_HEALTH = "crawl_health"
RETRY_WINDOW_MICROSECONDS = 3_600 * 1_000_000

_REQUIRED_PAGES = [(side, page) for side in SIDES for page in range(PAGES_PER_SIDE)]


def track_health(runner: StreamRunner, streams: Mapping[str, DataFrame]) -> None:
    """Maintain ``crawl_health`` with fetch outcome metrics per source and UTC hour."""
    columns = [*FETCH_ORDER, "status", octet_length("html").alias("n_bytes")]
    fetches = deduplicate_fetches(
        {name: stream.select(*columns) for name, stream in streams.items()}
    )
    status = col("status")
    throttled_status = HTTPStatus.TOO_MANY_REQUESTS.value
    measures = {
        "n_fetches": count("*"),
        "n_ok": count_if(is_success()),
        "n_throttled": count_if(status == throttled_status),
        "n_timeouts": count_if(status.isNull()),
        "n_other": count_if(~is_success() & (status != throttled_status)),
        "ok_bytes": sum_or_zero(when(is_success(), col("n_bytes"))),
        "failure_rate": count_if(~is_success()) / count("*"),
    }
    hourly_metrics = (
        fetches.groupBy("source", window("fetched_at", "1 hour"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("source", col("window.start").alias("hour_start"), *measures)
    )
    runner.keep_replaced(CRAWL_HEALTH, hourly_metrics)


def track_visits(runner: StreamRunner, fetch_stream: DataFrame) -> None:
    """Sessionize each fund's fetches into ``crawl_visits``, starting a new visit after a gap of over 30 minutes.

    A visit is ``complete`` if it fetched every page required for a load. Each micro-batch reads the existing visits
    that ended on or after the day before its earliest fetch, and upserts only those that changed.
    """
    warehouse = runner.warehouse
    warehouse.create(CRAWL_VISITS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = f"batch{batch_id}"
        new_intervals = batch_df.groupBy("fund_code", half_hour_bucket()).agg(
            F.min("fetched_at").alias("visit_start"),
            F.max("fetched_at").alias("visit_end"),
            count("*").alias("n_fetches"),
            bit_or("page_bit").alias("page_bits"),
        )
        days = get_target_partitions(CRAWL_VISITS, new_intervals)
        if days and not warehouse.holds(CRAWL_VISITS.name, token):
            recent_days = [
                day
                for day in warehouse.partitions(CRAWL_VISITS.name)
                if day >= days[0] - 1
            ]
            funds = batch_df.select("fund_code").distinct()
            existing_visits = even_join(
                warehouse.read(CRAWL_VISITS.name, recent_days),
                funds,
                ["fund_code"],
                "left_semi",
            )
            changed_visits = _merge_visits(existing_visits, new_intervals).withColumn(
                "revision", lit(batch_id)
            )
            warehouse.upsert(CRAWL_VISITS, changed_visits, token)

    indexed_pages = enumerate(_REQUIRED_PAGES)
    bit_flags = [
        when((col("side") == side) & (col("page") == page), 1 << i)
        for i, (side, page) in indexed_pages
    ]
    page_bit = (
        when(is_success() & is_loadable_page(), coalesce(*bit_flags))
        .otherwise(0)
        .alias("page_bit")
    )
    fetches = fetch_stream.dropna(subset="fund_code").select(
        "fund_code", *FETCH_ORDER, page_bit
    )
    runner.start_stored(
        CRAWL_VISITS.name,
        deduplicate_fetches({ACTIVITY_PAGES.name: fetches}),
        "append",
        process_batch,
    )


def track_recoveries(runner: StreamRunner, fetch_stream: DataFrame) -> None:
    """Maintain ``fetch_recoveries`` with each failed fetch and its URL's first success within the next hour.

    Either fetch may arrive first, and weeks late, which rules out a stream-stream join. Fetches are written to a
    log partitioned by day instead. Each micro-batch reads its own and the adjacent days, and recomputes only the
    URL and hour buckets that it may have affected.
    """
    warehouse = runner.warehouse
    warehouse.create(FETCH_RECOVERIES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart is logged twice, which does not affect the results.
        warehouse.upsert(FETCH_LOG, batch_df.distinct())
        days = {
            day + offset
            for day in get_target_partitions(FETCH_LOG, batch_df)
            for offset in (-1, 0, 1)
        }
        batch_keys = _assign_hourly_buckets(batch_df).select("url", "slot").distinct()
        affected_fetches = lookup(
            _assign_hourly_buckets(warehouse.read(FETCH_LOG.name, days)),
            batch_keys,
            batch_keys.columns,
            "left_semi",
        )
        recoveries = _find_recoveries(materialize(affected_fetches.distinct()))
        warehouse.upsert(
            FETCH_RECOVERIES, recoveries.withColumn("revision", lit(batch_id))
        )

    runner.start_stored(
        FETCH_RECOVERIES.name, FETCH_LOG.conform(fetch_stream), "append", process_batch
    )


def _merge_visits(existing_visits: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Return the visits containing a new interval, plus a tombstone (null ``n_fetches``) per superseded visit."""
    intervals = existing_visits.unionByName(new_intervals, allowMissingColumns=True)
    is_existing = col("revision").isNotNull()
    grouped_by_visit = with_visit(intervals, "visit_start", "visit_end").groupBy(
        "fund_code", "visit"
    )
    merged_visits = grouped_by_visit.agg(
        F.max("visit_end").alias("last_end"),
        F.sum("n_fetches").alias("n_fetches"),
        bit_or("page_bits").alias("page_bits"),
        collect_set(when(is_existing, col("visit_end"))).alias("stored_ends"),
        bool_or(~is_existing).alias("is_changed"),
    ).filter("is_changed")
    exploded_df = merged_visits.withColumn(
        "visit_end", explode(array_union("stored_ends", array("last_end")))
    )
    return exploded_df.withColumns(
        {
            "visit_start": col("visit"),
            "n_fetches": when(col("visit_end") == col("last_end"), col("n_fetches")),
            "n_pages_ok": bit_count("page_bits"),
            "complete": bit_count("page_bits") == len(_REQUIRED_PAGES),
        }
    )


def _to_microseconds(timestamp_col: str = "fetched_at") -> Column:
    return unix_micros(timestamp_col)


def _assign_hourly_buckets(fetches: DataFrame) -> DataFrame:
    """Bucket fetches by hour, replicating successes into the previous bucket, whose failures they may recover."""
    bucket = floor(_to_microseconds() / RETRY_WINDOW_MICROSECONDS)
    return fetches.withColumn(
        "slot", explode(sequence(bucket - is_success().cast("int"), bucket))
    )


def _find_recoveries(bucketed_fetches: DataFrame) -> DataFrame:
    """Find each failure's next success using a running minimum in reverse time order, avoiding a quadratic join.

    The window runs at two levels, over the timestamps in each second and over the seconds in each hour, so the
    fetches of a constantly polled URL are spread across many tasks.
    """

    def next_success(partition_cols: list[str], order_col: str) -> Column:
        descending_window = Window.partitionBy("url", "slot", *partition_cols).orderBy(
            desc(order_col)
        )
        return F.min("success").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    fetches = bucketed_fetches.withColumn("second", unix_seconds("fetched_at"))
    first_success = F.min(when(is_success(), struct(*FETCH_ORDER))).alias("success")
    second_key = ["url", "slot", "second"]
    timestamp_key = ["url", "slot", "second", "fetched_at"]
    per_second = (
        fetches.groupBy(*second_key)
        .agg(first_success)
        .select(*second_key, next_success([], "second").alias("in_later_second"))
    )
    per_timestamp = even_join(
        fetches.groupBy(*timestamp_key).agg(first_success), per_second, second_key
    )
    next_success_col = coalesce(
        next_success(["second"], "fetched_at"), "in_later_second"
    )
    failures = lookup(
        fetches.filter(~is_success()),
        per_timestamp.select(*timestamp_key, next_success_col.alias("next")),
        timestamp_key,
    )
    within_retry_window = (
        _to_microseconds("next.fetched_at") - _to_microseconds()
        <= RETRY_WINDOW_MICROSECONDS
    )
    return failures.select(
        "fetch_id",
        "url",
        "status",
        col("fetched_at").alias("failed_at"),
        when(within_retry_window, col("next.fetch_id")).alias("recovery_fetch_id"),
        when(within_retry_window, col("next.fetched_at")).alias("recovered_at"),
    )
