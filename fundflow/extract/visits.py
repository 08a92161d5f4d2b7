"""Sessionize each fund's fetches into visits. A gap of more than 30 minutes starts a new visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_micros, when

VISIT_GAP_MICROSECONDS = 30 * 60 * 1_000_000


def half_hour_bucket() -> Column:
    """Return a fetch's 30-minute bucket. A fund's fetches in one bucket share a visit and can be pre-aggregated."""
    return floor(unix_micros("fetched_at") / VISIT_GAP_MICROSECONDS).alias("half_hour")


def with_visit(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Sessionize ``intervals`` by ``fund_code``, adding the session start time as ``visit``.

    No input interval may contain a gap longer than the visit timeout.
    """
    window = Window.partitionBy("fund_code").orderBy(start, end)
    max_prev_end = F.max(unix_micros(end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = max_prev_end.isNull() | (
        unix_micros(start) - max_prev_end > VISIT_GAP_MICROSECONDS
    )
    with_visit_starts = intervals.withColumn("visit", when(is_new_visit, col(start)))
    return with_visit_starts.withColumn("visit", F.max("visit").over(window))
