"""Exact frequent pair mining: count the item pairs that co-occur in the baskets of several owners.

Enumerating a basket's pairs is quadratic in its size, and a fund that tracks the whole market has baskets
containing most stocks. Two pruning rules avoid enumerating those baskets:

* an item with fewer than k owners cannot be in a pair with k owners;
* a pair with k owners is still found when each item's k - 1 widest owners (those with the largest baskets) are
  deferred, because the narrowest of the pair's owners is not deferred for either item.

Candidate pairs are generated from the remaining rows, and deferred owners are checked only against those candidates.

If k or more owners hold the whole market, some oversized baskets remain, and their owners are deferred as well.
Any frequent pair that only they would generate must also occur in the baskets of k - 1 wider owners, so their
baskets are intersected with those, one owner at a time, and only the small resulting groups are enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    least,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fundflow.operators.joins import even_join, lookup, pair_join
from fundflow.operators.merges import union_by_name
from fundflow.operators.ranking import top_k
from fundflow.scratch import materialize

# These settings affect performance only. Up to this basket size, enumerating pairs is cheaper than deferring.
WIDE_BASKET = 128
# Intersect baskets if that processes this many times fewer rows than enumerating their pairs.
INTERSECTION_GAIN = 4
# Maximum number of oversized-basket owners to defer, costliest first. Each is checked against every candidate
# pair of its items, so the rest fall back to enumeration.
MOST_GIANTS = 64

_BASKET_KEY = ["owner", "basket"]
_PAIR_KEY = ["item_a", "item_b"]


def find_frequent_pairs(basket_items: DataFrame, min_owners: int) -> DataFrame:
    """Find the pairs, ``item_a < item_b``, that co-occur in a basket for at least ``min_owners`` distinct owners.

    ``basket_items`` holds distinct rows of ``owner``, ``basket`` and ``item``, and is read several times.
    Each pair is returned with its support counts, ``n_baskets`` and ``n_owners``.
    """
    wide_rows = materialize(_select_wide_basket_owners(basket_items))
    items = materialize(_find_frequent_items(basket_items, wide_rows, min_owners))
    wide_rows = lookup(wide_rows, items, ["item"], "inner").withColumn(
        "place", array_position("aside", col("owner"))
    )
    groups = materialize(_find_oversized_baskets(wide_rows.filter(col("place") == 0)))
    if groups.isEmpty():
        candidates = materialize(
            _generate_candidate_pairs(basket_items, items, min_owners)
        )
    else:
        oversized_owners = groups.groupBy("item").agg(
            collect_set("owner").alias("giants")
        )
        deferred_owners = concat("aside", coalesce("giants", array())).alias("aside")
        items = materialize(
            even_join(items, oversized_owners, ["item"], "left").select(
                "item", deferred_owners
            )
        )
        candidates = materialize(
            union_by_name(
                _generate_candidate_pairs(basket_items, items, min_owners),
                _find_pairs_by_intersection(groups, wide_rows, min_owners),
            )
        )
    counts = candidates.unionByName(
        _count_deferred_support(candidates, basket_items, items.select("item", "aside"))
    )
    totals = [F.sum(name).alias(name) for name in ("n_baskets", "n_owners")]
    return counts.groupBy(*_PAIR_KEY).agg(*totals).filter(col("n_owners") >= min_owners)


def _select_wide_basket_owners(basket_items: DataFrame) -> DataFrame:
    """Select all rows of owners with a wide basket, adding a ``narrowness`` key that sorts the widest owner first."""
    wide_baskets = (
        basket_items.groupBy(*_BASKET_KEY).count().filter(col("count") > WIDE_BASKET)
    )
    sort_keys = wide_baskets.groupBy("owner").agg(
        struct((-F.max("count")).alias("width"), "owner").alias("narrowness")
    )
    return lookup(basket_items, sort_keys, ["owner"], "inner")


def _find_frequent_items(
    basket_items: DataFrame, wide_rows: DataFrame, min_owners: int
) -> DataFrame:
    """Find the items with at least ``min_owners`` owners.

    ``aside`` lists up to ``min_owners - 1`` of the item's widest owners to defer, and ``n_wide`` is its row count
    in ``wide_rows``.
    """
    frequent = (
        basket_items.select("item", "owner")
        .distinct()
        .groupBy("item")
        .count()
        .filter(col("count") >= min_owners)
    )
    widest_owners = top_k(
        wide_rows.select("item", "narrowness").distinct(),
        ["item"],
        ["narrowness"],
        min_owners - 1,
    )
    deferred_owners = widest_owners.groupBy("item").agg(
        sort_array(collect_list("narrowness"))["owner"].alias("aside")
    )
    wide_counts = wide_rows.groupBy("item").agg(count("*").alias("n_wide"))
    joined = frequent.join(deferred_owners, "item", "left").join(
        wide_counts, "item", "left"
    )
    return joined.select("item", coalesce("aside", array()).alias("aside"), "n_wide")


def _should_intersect() -> Column:
    """Build an aggregate predicate that checks whether a group is wide and much cheaper to intersect than enumerate."""
    return (count("*") > WIDE_BASKET) & (
        count("*") ** 2 / 2 > INTERSECTION_GAIN * F.sum("n_wide")
    )


def _find_oversized_baskets(remaining: DataFrame) -> DataFrame:
    """Select the rows of owners whose baskets are still too costly to enumerate, with a ``group`` ID per basket."""
    baskets = remaining.groupBy(*_BASKET_KEY).agg(
        count("*").alias("size"), _should_intersect().alias("is_costly")
    )
    costs = (
        baskets.filter("is_costly")
        .groupBy("owner")
        .agg(F.sum(col("size") ** 2).alias("cost"))
    )
    oversized = lookup(
        remaining,
        costs.orderBy(desc("cost"), "owner").limit(MOST_GIANTS),
        ["owner"],
        "left_semi",
    )
    group_id = xxhash64(*_BASKET_KEY).alias("group")
    return oversized.select(
        "item", "owner", "n_wide", col("narrowness").alias("last"), group_id
    )


def _find_pairs_by_intersection(
    groups: DataFrame, wide_rows: DataFrame, min_owners: int
) -> DataFrame:
    """Find the pairs within ``groups`` that may have ``min_owners - 1`` more owners, each wider than ``last``.

    A group is replaced by its intersections with wider baskets if they contain fewer than half as many pairs.
    """
    final_groups = []
    for remaining_steps in reversed(range(min_owners - 1)):
        sizes = groups.groupBy("group").agg(
            count("*").alias("size"), _should_intersect().alias("is_costly")
        )
        costly_groups = materialize(
            lookup(groups, sizes.filter("is_costly"), ["group"], "inner")
        )
        if costly_groups.isEmpty():
            break
        eligible = wide_rows.filter(~col("place").between(1, remaining_steps)).select(
            "item", "basket", "narrowness"
        )
        intersections = pair_join(costly_groups, eligible, ["item"]).filter(
            col("narrowness") < col("last")
        )
        intersections = materialize(
            intersections.withColumn("part", xxhash64("group", "narrowness", "basket"))
        )
        split_costs = (
            intersections.groupBy("group", "part")
            .count()
            .groupBy("group")
            .agg(F.sum(col("count") ** 2).alias("squares"))
        )
        costs = even_join(
            sizes.filter("is_costly"), split_costs, ["group"], "left"
        ).fillna({"squares": 0})
        groups_to_split = materialize(
            costs.filter(2 * col("squares") < col("size") ** 2).select("group")
        )
        final_groups.append(lookup(groups, groups_to_split, ["group"], "left_anti"))
        groups = lookup(intersections, groups_to_split, ["group"], "left_semi")
        groups = materialize(
            groups.selectExpr("item", "n_wide", "narrowness AS last", "part AS group")
        )
    group_items = materialize(
        union_by_name(*final_groups, groups).select("group", "item")
    )
    pairs = pair_join(
        group_items.toDF("group", "item_a"),
        group_items.toDF("group", "item_b"),
        ["group"],
    )
    return pairs.filter(col("item_a") < col("item_b")).select(*_PAIR_KEY).distinct()


def _generate_candidate_pairs(
    basket_items: DataFrame, items: DataFrame, min_owners: int
) -> DataFrame:
    """Count pairs without the deferred owners, keeping those that could reach ``min_owners`` with them."""
    non_deferred = lookup(basket_items, items, ["item"], "inner").filter(
        ~array_contains("aside", col("owner"))
    )
    left, right = (
        non_deferred.select(
            *_BASKET_KEY,
            col("item").alias(item_col),
            size("aside").alias(f"aside_{item_col}"),
        )
        for item_col in _PAIR_KEY
    )
    pairs = pair_join(left, right, _BASKET_KEY).filter(col("item_a") < col("item_b"))
    max_deferred = least("aside_item_a", "aside_item_b").alias("most_unseen")
    support = _count_support(pairs.groupBy(*_PAIR_KEY, max_deferred))
    return support.filter(col("n_owners") + col("most_unseen") >= min_owners).drop(
        "most_unseen"
    )


def _count_deferred_support(
    candidates: DataFrame, basket_items: DataFrame, items: DataFrame
) -> DataFrame:
    """Count each candidate pair's support among the owners deferred for either of its items."""
    pairs = candidates.select(*_PAIR_KEY).distinct()
    for item_col in _PAIR_KEY:
        pairs = lookup(
            pairs, items.toDF(item_col, f"aside_{item_col}"), [item_col], "inner"
        )
    pair_owners = pairs.select(
        *_PAIR_KEY, explode(array_union("aside_item_a", "aside_item_b")).alias("owner")
    )
    deferred = lookup(
        basket_items,
        items.select(explode("aside").alias("owner")).distinct(),
        ["owner"],
        "left_semi",
    )
    deferred_a, deferred_b = (
        deferred.withColumnRenamed("item", item_col) for item_col in _PAIR_KEY
    )
    matched_a = lookup(
        pair_owners, deferred_a, ["owner", "item_a"], "inner", costly=True
    )
    return _count_support(
        even_join(matched_a, deferred_b, [*_BASKET_KEY, "item_b"]).groupBy(*_PAIR_KEY)
    )


def _count_support(pairs: GroupedData) -> DataFrame:
    return pairs.agg(
        count("*").alias("n_baskets"), count_distinct("owner").alias("n_owners")
    )
