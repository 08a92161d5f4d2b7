"""An activity load that commits in batches so it can resume after an interruption.

Each batch parses the pages in one range of the input files and upserts them, including their trades, into
``loaded_pages``. That single write is both the output and the checkpoint, so the two are always
consistent. The activity table is overwritten only after all pages are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    floor,
    lit,
    struct,
    xxhash64,
)

from fundflow.extract import activity
from fundflow.extract.fetches import select_best_fetch, is_success
from fundflow.extract.manifest import (
    PAGES_PER_SIDE,
    is_loadable_page,
    filter_requested_pages,
)
from fundflow.extract.sections import parse_pages
from fundflow.operators.joins import even_join
from fundflow.operators.ranking import number_rows
from fundflow.plans.intake import validate_and_replace, get_funds_to_load, write_rejects
from fundflow.schemas import ACTIVITY, ACTIVITY_PAGES, LOADED_PAGES, REQUEST_KEY
from fundflow.scratch import materialize
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

_FETCH_KEY = [*REQUEST_KEY, "fetch_id"]


def load_activity_in_steps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    steps: int = 16,
    stop_after: int | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Load pending pages in up to ``steps`` equally sized batches, stopping after ``stop_after`` batches if set.

    Returns one row per loaded page: its fetch key, trade count and sum, and the 1-based ``attempt``
    that loaded it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(LOADED_PAGES)
    fetches = inputs.read_with_places(ACTIVITY_PAGES).filter(
        is_loadable_page(pages_per_side)
    )
    best_fetches = select_best_fetch(
        fetches.drop("url", "html").withColumn("succeeded", is_success()), REQUEST_KEY
    )
    best_fetches = materialize(
        filter_requested_pages(
            best_fetches, get_funds_to_load(inputs, warehouse), pages_per_side
        )
    )
    successful_fetches = best_fetches.filter("succeeded").select(
        *_FETCH_KEY, "file", "row"
    )

    checkpoint = warehouse.read(LOADED_PAGES.name)
    attempt = 1 + (checkpoint.agg(F.max("attempt")).first()[0] or 0)
    pending = materialize(
        even_join(successful_fetches, checkpoint, _FETCH_KEY, "left_anti")
    )
    batch_filters = _build_batch_filters(pending, steps)
    for in_batch in batch_filters[:stop_after]:
        pages = select_best_fetch(
            parse_pages(fetches.filter(is_success() & in_batch).drop("file", "row")),
            REQUEST_KEY,
        )
        batch_pages = even_join(pages, pending.filter(in_batch), _FETCH_KEY).withColumn(
            "attempt", lit(attempt)
        )
        warehouse.upsert(LOADED_PAGES, batch_pages)

    loaded_pages = even_join(
        warehouse.read(LOADED_PAGES.name), successful_fetches, _FETCH_KEY
    )
    if len(batch_filters[:stop_after]) == len(batch_filters):
        _publish(warehouse, loaded_pages, best_fetches)
    return loaded_pages.select(*_FETCH_KEY, *activity.page_totals(), "attempt")


def resume_activity_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load activity in two runs: stop after half of the pages, then resume from the checkpoint.

    This exercises recovery on real input. The second run relies only on state persisted in the warehouse.
    """
    warehouse_dir = Warehouse(spark, warehouse_dir).root
    load_activity_in_steps(spark, data_dir, warehouse_dir, steps=2, stop_after=1)
    return load_activity_in_steps(spark, data_dir, warehouse_dir, steps=1)


def _build_batch_filters(pending: DataFrame, steps: int) -> list[Column]:
    """Build predicates that split the input into up to ``steps`` row ranges with equal numbers of pending pages.

    Spark scans only the files in each range, so the input is read roughly once across all batches.
    """
    location = struct("file", "row")
    batch_id = floor(col("position") * steps / max(pending.count(), 1))
    bounds = (
        number_rows(pending, ["file", "row"], start=0)
        .groupBy(batch_id)
        .agg(F.min(location), F.max(location))
    )
    return [
        col("file").between(first.file, last.file)
        & ((col("file") > first.file) | (col("row") >= first.row))
        & ((col("file") < last.file) | (col("row") <= last.row))
        for _, first, last in sorted(bounds.collect())
    ]


def _publish(
    warehouse: Warehouse, loaded_pages: DataFrame, best_fetches: DataFrame
) -> None:
    """Overwrite the activity table and its rejects, unless they were built from the same ``best_fetches``."""
    token = best_fetches.agg(
        concat_ws("_", count("*"), F.hex(bit_xor(xxhash64("fetch_id"))))
    ).first()[0]
    if not warehouse.holds(ACTIVITY.name, token):
        pages = materialize(loaded_pages)
        failed = parse_pages(
            best_fetches.filter(~col("succeeded")).withColumn(
                "html", lit(None).cast("string")
            )
        )
        write_rejects(
            warehouse, ACTIVITY, activity.rejects(pages).union(activity.rejects(failed))
        )
        validate_and_replace(warehouse, ACTIVITY, activity.trades(pages), token)
