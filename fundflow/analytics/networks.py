"""Graph analytics on funds and stocks: similarity, lead-lag relationships and influence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, greatest, least

from fundflow.analytics.trades import valid_trades
from fundflow.functions.measures import BUY, net_shares
from fundflow.operators.baskets import find_frequent_pairs
from fundflow.operators.graphs import degrees, find_dense_core, compute_hits_scores
from fundflow.operators.joins import lookup, pair_join
from fundflow.operators.overlap import (
    find_nearest_sets,
    collapse_equivalent_sets,
    find_covered_sets,
    cluster_similar_sets,
    find_similar_sets,
    find_similar_within_groups,
)
from fundflow.operators.ranking import top_k
from fundflow.scratch import materialize


def _similarity() -> Column:
    return (col("n_shared") / col("n_union")).alias("similarity")


def _get_fund_symbols(activity: DataFrame) -> DataFrame:
    """Return the distinct symbols traded by each fund, with ``fund_code`` aliased to ``owner``."""
    return materialize(
        valid_trades(activity)
        .select(col("fund_code").alias("owner"), "symbol")
        .distinct()
    )


def find_similar_funds(activity: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return all fund pairs whose sets of traded stocks have a Jaccard similarity of at least ``min_similarity``."""
    funds, portfolios = collapse_equivalent_sets(_get_fund_symbols(activity))
    pairs = materialize(
        find_similar_sets(portfolios, min_similarity).union(
            find_similar_within_groups(funds, min_similarity)
        )
    )
    for side in ("owner", "other"):
        pairs = pair_join(
            funds.select("owner", "representative").toDF(f"{side}_fund", side),
            pairs,
            [side],
        )
    is_canonical_pair = (col("owner") != col("other")) | (
        col("owner_fund") < col("other_fund")
    )
    return pairs.filter(is_canonical_pair).select(
        least("owner_fund", "other_fund").alias("fund_a"),
        greatest("owner_fund", "other_fund").alias("fund_b"),
        "n_shared",
        "n_union",
        _similarity(),
    )


def find_nearest_funds(
    activity: DataFrame, k: int = 5, min_similarity: float = 0.3, exact: bool = False
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per fund with a similarity of at least ``min_similarity``.

    Similarity scores are exact, but the default search may miss a few neighbours that share only widely traded
    stocks. Set ``exact`` for an exact search, which can take quadratic time.
    """
    funds, portfolios = collapse_equivalent_sets(_get_fund_symbols(activity))
    cross_group_pairs = find_nearest_sets(portfolios, min_similarity, k, exact)
    group_pairs = materialize(
        cross_group_pairs.union(find_similar_within_groups(funds, min_similarity))
    )
    similarity_order = [desc("similarity"), "neighbour"]

    # Funds with equivalent sets share one candidate list. Keep k + 1 entries, since it may include the fund itself.
    top_members = top_k(funds, ["representative"], ["owner"], k + 1).select(
        "representative", "owner"
    )
    candidates = lookup(
        group_pairs, top_members.toDF("other", "neighbour"), ["other"], "inner"
    )
    top_candidates = top_k(
        candidates.select("owner", "neighbour", _similarity()),
        ["owner"],
        similarity_order,
        k + 1,
    )

    query_funds = funds.select("owner", "representative").toDF("fund_code", "owner")
    neighbours = lookup(query_funds, top_candidates, ["owner"], "inner").filter(
        col("fund_code") != col("neighbour")
    )
    nearest = top_k(neighbours, ["fund_code"], similarity_order, k, "neighbour_rank")
    return nearest.select("fund_code", "neighbour", "neighbour_rank", "similarity")


def cluster_similar_funds(
    activity: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster funds into connected components of :func:`find_similar_funds` pairs, keyed by smallest fund code."""
    clusters = cluster_similar_sets(_get_fund_symbols(activity), min_similarity)
    return clusters.select(
        col("owner").alias("fund_code"), "family", "family_size", "n_links"
    )


def find_follower_funds(
    activity: DataFrame, min_matches: int = 10, min_ratio: float = 0.5
) -> DataFrame:
    """Find funds whose distinct (stock, side, quarter) trades often match one fund's trades a quarter earlier."""
    trades = valid_trades(activity).withColumnRenamed("fund_code", "owner")
    distinct_trades = materialize(
        trades.select("owner", "symbol", "transaction_type", "period").distinct()
    )
    matches = find_covered_sets(
        distinct_trades.withColumn("period", col("period") - 1),
        distinct_trades,
        min_ratio,
        min_matches,
    )
    return matches.select(
        col("owner").alias("follower"),
        col("other").alias("leader"),
        col("size").alias("n_moves"),
        col("n_shared").alias("n_echoed"),
        (col("n_shared") / col("size")).alias("echo_ratio"),
    )


def find_co_bought_stocks(activity: DataFrame, min_funds: int = 5) -> DataFrame:
    """Return stock pairs that at least ``min_funds`` funds each bought within a single quarter.

    A basket is the set of stocks one fund bought in one quarter. ``lift`` is the ratio of baskets containing
    the pair to the number expected if the two stocks were bought independently.
    """
    buys = valid_trades(activity).filter(col("transaction_type") == BUY)
    basket_items = materialize(
        buys.select("fund_code", "period", "symbol")
        .toDF("owner", "basket", "item")
        .distinct()
    )
    total_baskets = basket_items.select("owner", "basket").distinct().count()
    pairs = materialize(find_frequent_pairs(basket_items, min_funds))
    support = basket_items.groupBy("item").agg(count("*").cast("double"))
    for item_col in ("item_a", "item_b"):
        pairs = lookup(
            pairs, support.toDF(item_col, f"with_{item_col}"), [item_col], "inner"
        )
    expected_baskets = col("with_item_a") * col("with_item_b") / total_baskets
    return pairs.select(
        col("item_a").alias("symbol_a"),
        col("item_b").alias("symbol_b"),
        "n_baskets",
        col("n_owners").alias("n_funds"),
        (col("n_baskets") / expected_baskets).alias("lift"),
    )


def _get_net_buy_edges(activity: DataFrame) -> DataFrame:
    """Return ``(fund, symbol)`` edges where the fund bought more shares than it sold across all dates."""
    net_trades = (
        valid_trades(activity)
        .groupBy(col("fund_code").alias("fund"), "symbol")
        .agg(net_shares())
    )
    return materialize(
        net_trades.filter(col("net_shares") > 0).select("fund", "symbol")
    )


def compute_fund_stock_influence(
    activity: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute HITS scores on the net-buy graph, with funds as hubs and stocks as authorities."""
    return compute_hits_scores(_get_net_buy_edges(activity), n_iterations)


def find_bipartite_core(
    activity: DataFrame, min_symbols: int = 5, min_funds: int = 3
) -> DataFrame:
    """Return the funds and stocks in the dense core of the bipartite net-buy graph.

    Within the core, each fund is connected to at least ``min_symbols`` stocks, and each stock to at least
    ``min_funds`` funds.
    """
    edges = _get_net_buy_edges(activity)
    core = find_dense_core(edges, {"fund": min_symbols, "symbol": min_funds})
    return degrees(edges).join(
        core.withColumnRenamed("n_links", "core_links"), ["kind", "code"]
    )
