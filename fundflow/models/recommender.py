"""Recommend stocks that a fund has not traded yet but its peers have.

Funds are clustered into peer groups by the stocks they trade, and a stock's score for a fund is the smoothed
fraction of its group that has traded the stock. All funds in a group share one ranking: for a fund that has
traded n stocks, the top k unseen stocks are within the first n + k positions. The top k is therefore exact, and
the cost scales with the number of holdings rather than with the cross join of funds and stocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    when,
)

from fundflow.analytics.trades import get_latest_period, valid_trades
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.ranking import number_within, top_k
from fundflow.scratch import materialize
from fundflow.session import shuffle_partitions

PEER_GROUPS = 12
# Number of reassignment iterations after the groups have been seeded.
CLUSTERING_ITERATIONS = 2
# Weight of the market prior, in funds. Shrinks the scores of small groups towards the market average.
SMOOTHING = 20
HOLDOUT_QUARTERS = 4
# Chunk size for candidate positions. A fund that needs more is spread across several tasks.
PLACES_PER_TASK = 50_000

# ID of an extra group containing all funds. Its ranking is the popularity baseline.
_MARKET_GROUP = PEER_GROUPS


def recommend_stocks(activity: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Return each fund's top ``k`` recommendations and a single row of evaluation metrics.

    The last year is held out from training. A recommendation is a ``hit`` if the fund traded the stock in that
    year. The metrics compare the hits with a baseline that recommends the most widely traded stocks to every fund.
    """
    trades = valid_trades(activity)
    is_history = F.min("period") <= get_latest_period(trades) - HOLDOUT_QUARTERS
    pairs = materialize(
        trades.groupBy("fund_code", "symbol").agg(is_history.alias("is_history"))
    )
    history = pairs.filter("is_history").drop("is_history")

    funds = _assign_peer_groups(history)
    candidates = lookup(
        _get_candidate_positions(funds, k),
        _rank_symbols_per_group(history, funds),
        ["group", "position"],
        "inner",
    )
    unseen = even_join(candidates, pairs, ["fund_code", "symbol"], "left").filter(
        ~col("is_history").eqNullSafe(True)
    )
    top_candidates = top_k(unseen, ["fund_code", "group"], ["position"], k, "pick_rank")
    recommendations = materialize(
        top_candidates.withColumn("hit", col("is_history").isNotNull())
    )

    is_baseline = col("group") == _MARKET_GROUP
    metrics = recommendations.agg(
        count_if(~is_baseline).alias("n_recommendations"),
        count_if(col("hit") & ~is_baseline).alias("hits"),
        count_if(col("hit") & is_baseline).alias("baseline_hits"),
    )
    return (
        recommendations.filter(~is_baseline).select(
            "fund_code", "symbol", "pick_rank", "score", "hit"
        ),
        metrics,
    )


def _assign_peer_groups(history: DataFrame) -> DataFrame:
    """Return each fund's stock count (``n_own``) and its peer group (the only element of ``groups``).

    Each group is seeded with the funds that traded one of the most popular stocks, so the initial groups overlap.
    Each fund is then reassigned to the group in which its stocks are most over-represented.
    """
    top_symbols = (
        history.groupBy("symbol")
        .count()
        .orderBy(desc("count"), "symbol")
        .take(PEER_GROUPS)
    )
    seed_group = (
        array_position(
            lit([row["symbol"] for row in top_symbols]).cast("array<string>"),
            col("symbol"),
        )
        - 1
    )
    symbol_count = count("*").alias("n_own")
    funds = history.groupBy("fund_code").agg(
        symbol_count, collect_set(nullif(seed_group, lit(-1))).alias("groups")
    )
    for _ in range(CLUSTERING_ITERATIONS):
        holding_counts = funds.agg(_sum_per_group(col("n_own"))).first()[0]
        affinities = array(
            *(
                F.sum(col("traders")[g] / col("popularity")) / max(holding_counts[g], 1)
                for g in range(PEER_GROUPS)
            )
        )
        scored = lookup(
            history, _count_traders(history, funds), ["symbol"], "inner"
        ).groupBy("fund_code")
        # Cast to float so that rounding errors from the summation order do not break ties nondeterministically.
        scored = scored.agg(
            symbol_count, affinities.cast("array<float>").alias("affinity")
        )
        best_group = array_position("affinity", array_max("affinity")) - 1
        funds = materialize(
            scored.select(
                "fund_code", "n_own", array(best_group.cast("int")).alias("groups")
            )
        )
    return funds


def _sum_per_group(amount: Column) -> Column:
    """Build an aggregate expression that sums ``amount`` into an array with one element per peer group."""
    group_amounts = [
        when(array_contains("groups", group), amount) for group in range(PEER_GROUPS)
    ]
    return array(*(coalesce(F.sum(value), lit(0)) for value in group_amounts))


def _count_traders(history: DataFrame, funds: DataFrame) -> DataFrame:
    """Count the funds that traded each symbol, per group (``traders``) and overall (``popularity``)."""
    by_symbol = lookup(history, funds.drop("n_own"), ["fund_code"], "inner").groupBy(
        "symbol"
    )
    return by_symbol.agg(
        _sum_per_group(lit(1)).alias("traders"), count("*").alias("popularity")
    )


def _rank_symbols_per_group(history: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each symbol's ``score`` and ``position`` within each ``group``, including the market group."""
    group_sizes = funds.agg(_sum_per_group(lit(1))).first()[0]
    market_rate = col("popularity") / max(sum(group_sizes), 1)
    group_rates = [
        (col("traders")[g] + SMOOTHING * market_rate) / (n + SMOOTHING)
        for g, n in enumerate(group_sizes)
    ]
    scores = posexplode(array(*group_rates, market_rate)).alias("group", "score")
    scored = _count_traders(history, funds).select("symbol", scores)
    return number_within(scored, ["group"], [desc("score"), "symbol"]).drop(
        "group_size"
    )


def _get_candidate_positions(funds: DataFrame, k: int) -> DataFrame:
    """Generate positions 1 to ``n_own + k`` for each fund, in both its peer group and the market group."""
    max_position = col("n_own") + k
    fund_groups = funds.withColumn(
        "group", explode(array_append("groups", _MARKET_GROUP))
    )
    chunks = fund_groups.withColumn(
        "first", explode(sequence(lit(1), max_position, lit(PLACES_PER_TASK)))
    )
    positions = sequence(
        "first", least(col("first") + PLACES_PER_TASK - 1, max_position)
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(funds.sparkSession), "fund_code", "first"
    )
    return repartitioned.select(
        "fund_code", "group", explode(positions).alias("position")
    )
