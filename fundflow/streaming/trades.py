"""Streaming trade aggregations that accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from fundflow.analytics.dimensions import get_fund_names, with_industry
from fundflow.analytics.funds import fund_summary, quarterly_leaders
from fundflow.analytics.trades import get_invalid_trades, valid_trades
from fundflow.functions.measures import BUY, SELL, net_shares
from fundflow.operators.joins import lookup
from fundflow.operators.merges import union_by_name
from fundflow.schemas import FUND_TOTALS
from fundflow.scratch import materialize
from fundflow.sources.warehouse import get_latest_per_key, get_target_partitions
from fundflow.streaming.copies import deduplicate_stream
from fundflow.streaming.runner import StreamRunner

QUARTERLY_LEADERS = "quarterly_leaders"
SECTOR_FLOW = "sector_flow"
QUARANTINE = "quarantined_trades"


def publish_leaders(
    runner: StreamRunner, trade_stream: DataFrame, funds: DataFrame, n: int = 20
) -> None:
    """Maintain ``quarterly_leaders`` with each quarter's ``n`` most active funds.

    Each micro-batch emits only the updated totals, which are upserted into ``fund_totals`` and ranked against the
    current leaders. Any other fund can enter the top ``n`` only if a negative amount reduces a leader's total, so
    the stored totals are read only for the years in which that happened.
    """
    warehouse = runner.warehouse
    fund_names = materialize(get_fund_names(funds))

    def process_batch(updated_totals: DataFrame, _: int) -> None:
        warehouse.upsert(FUND_TOTALS, updated_totals)
        candidates = updated_totals
        if warehouse.exists(QUARTERLY_LEADERS):
            leaders = FUND_TOTALS.conform(warehouse.read(QUARTERLY_LEADERS))
            joined_df = lookup(
                updated_totals,
                leaders.withColumnRenamed("total_shares", "before"),
                FUND_TOTALS.key,
                "inner",
            )
            years = get_target_partitions(
                FUND_TOTALS, joined_df.filter(col("total_shares") < col("before"))
            )
            candidates = get_latest_per_key(
                FUND_TOTALS,
                union_by_name(
                    updated_totals, leaders, warehouse.read(FUND_TOTALS.name, years)
                ),
            )
        warehouse.replace(
            QUARTERLY_LEADERS, quarterly_leaders(candidates, fund_names, n)
        )

    runner.start_stored(
        FUND_TOTALS.name,
        FUND_TOTALS.conform(fund_summary(trade_stream)),
        "update",
        process_batch,
    )


def track_sector_flow(
    runner: StreamRunner, trade_stream: DataFrame, companies: DataFrame
) -> None:
    """Maintain each industry's quarterly flow in ``sector_flow`` and route invalid rows to ``quarantined_trades``.

    Streaming aggregations do not support distinct counts. Instead, a fund's first buy or sell in an industry and
    quarter emits a marker row with a null ``share_change``, and the markers are counted.
    """
    group_cols = ["industry", "year", "quarter"]
    side = col("transaction_type")
    trades = with_industry(valid_trades(trade_stream), companies)
    markers = deduplicate_stream(trades.select(*group_cols, side, "fund_code"))
    combined_df = trades.select(*group_cols, side, "share_change").unionByName(
        markers, allowMissingColumns=True
    )
    is_marker = col("share_change").isNull()
    flows = combined_df.groupBy(*group_cols).agg(
        net_shares(),
        count_if(~is_marker).alias("n_trades"),
        count_if(is_marker & (side == BUY)).alias("n_buyers"),
        count_if(is_marker & (side == SELL)).alias("n_sellers"),
    )

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.warehouse.append(QUARANTINE, batch_df, token=f"batch{batch_id}")

    runner.keep_replaced(SECTOR_FLOW, flows)
    runner.start(
        QUARANTINE, get_invalid_trades(trade_stream), "append", quarantine_batch
    )
