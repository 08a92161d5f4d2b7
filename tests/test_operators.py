"""Test the generic operators against brute-force Python results, using skewed data and lowered size thresholds."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from fundflow.operators import (
    baskets,
    forest,
    graphs,
    joins,
    overlap,
    quantiles,
    ranking,
    sizing,
)
from fundflow.scratch import materialize
from tests.support import sort_rows, physical_plan, collect_sorted


def create_df(spark, ddl, rows):
    return materialize(spark.createDataFrame(list(rows), ddl))


def max_partition_fraction(df):
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(strained, how):
    keys = ["hot"] * 90 + [None] * 60 + ["unlisted"] * 30 + [f"k{n}" for n in range(20)]
    fact_df = create_df(
        strained, "key string, n int", ((key, n % 3) for n, key in enumerate(keys))
    )
    dim_df = create_df(
        strained,
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("x", 5)],
    )
    actual = joins.lookup(fact_df, dim_df, ["key"], how, costly=True)
    assert "_slice" in physical_plan(actual)
    assert collect_sorted(actual) == collect_sorted(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distributes_hot_key_across_partitions(strained, hot_key):
    strained.conf.set("spark.sql.shuffle.partitions", "16")
    key = when(col("id") < 10_000, lit(hot_key)).otherwise(col("id")).alias("key")
    fact_df = strained.range(20_000).select("id", key)
    dim_df = strained.range(20_000).toDF("key")
    assert max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 0.5
    assert max_partition_fraction(joins.lookup(fact_df, dim_df, ["key"])) < 0.15


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        joins.lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_lookup_broadcasts_dimension_smaller_than_estimated(spark):
    dim_df = spark.range(5_000_000).groupBy(least("id", lit(3)).alias("id")).count()
    assert not sizing.is_tiny(dim_df)
    plan = physical_plan(joins.lookup(spark.range(5_000_000), dim_df, ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("join", [joins.lookup, joins.even_join])
def test_highly_compressed_large_table_is_not_broadcast(spark, join):
    large_df = materialize(spark.range(2_000_000))
    fact_df = spark.range(5_000_000)
    assert "BroadcastHashJoin [id" in physical_plan(fact_df.join(large_df, "id"))
    assert "BroadcastHashJoin [id" not in physical_plan(join(fact_df, large_df, ["id"]))


def test_pair_join_distributes_single_key_across_partitions(strained):
    strained.conf.set("spark.sql.shuffle.partitions", "8")
    left, right = (
        create_df(strained, f"key int, {name} int", ((1, n) for n in range(200)))
        for name in "ab"
    )
    pairs = joins.pair_join(left, right, ["key"])
    assert collect_sorted(pairs) == [(1, a, b) for a in range(200) for b in range(200)]
    assert max_partition_fraction(pairs) < 0.25


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    tiny_df, small_df, large_df = (spark.range(n) for n in (10, 100_000, 10**12))
    assert sizing.repartition_if_small(tiny_df, 1000) is tiny_df
    assert sizing.repartition_if_small(large_df, 1000) is large_df
    cores = spark.sparkContext.defaultParallelism
    assert (
        sizing.repartition_if_small(small_df.coalesce(1), 1000).rdd.getNumPartitions()
        == cores
    )


def test_number_rows_is_consecutive_with_duplicates(strained):
    rng = random.Random(0)
    values = [(rng.choice([None, 5, 5, 5, rng.randrange(100)]),) for _ in range(600)]
    numbered = ranking.number_rows(
        create_df(strained, "value int", values), ["value"], "n", start=10
    )
    assert collect_sorted(numbered.select("n", "value")) == [
        (n, v) for n, (v,) in enumerate(sort_rows(values), 10)
    ]


def test_rank_within_gives_ties_same_range_and_leaves_nulls_unranked(strained):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([None, 7, 7, rng.randrange(30)]))
        for _ in range(200)
    ]

    def build_expected_row(group, value):
        values = [v for g, v in rows if g == group]
        non_null = [v for v in values if v is not None]
        if value is None:
            return group, value, len(values), None, None
        return (
            group,
            value,
            len(values),
            1 + sum(v > value for v in non_null),
            sum(v >= value for v in non_null),
        )

    ranked = ranking.rank_within(
        create_df(strained, "g string, v int", rows), ["g"], "v", descending=True
    )
    actual = collect_sorted(
        ranked.select("g", "v", "group_size", "first_rank", "last_rank")
    )
    assert actual == sort_rows(build_expected_row(*row) for row in rows)


def test_exact_quantiles(strained):
    rng = random.Random(2)
    groups = {
        f"n{n}": [rng.randrange(1, 10 ** rng.randint(1, 18)) for _ in range(n)]
        for n in (1, 2, 3, 4, 5, 301)
    }
    groups |= {"equal": [8] * 50, "close": [2**62 + n for n in range(100)]}
    df = create_df(
        strained,
        "g string, v bigint",
        ((g, v) for g, values in groups.items() for v in values),
    )
    actual = quantiles.exact_quantiles(
        df, ["g"], "v", {"low": 0.07, "mid": 0.5, "top": 1.0}
    )
    assert collect_sorted(actual) == sorted(
        (
            g,
            *(
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in (7, 50, 100)
            ),
        )
        for g, values in groups.items()
    )


@pytest.fixture
def sets():
    """Return sets of frequent and rare tokens, including duplicates, near-duplicates and a set of all tokens."""
    rng, tokens = random.Random(3), range(400)
    weights = [1 / (token + 1) for token in tokens]
    sampled = [
        set(rng.choices(tokens, weights, k=rng.choice([1, 2, 3, 6, 12, 40])))
        for _ in range(70)
    ]
    near_duplicates = [
        set(rng.sample(sorted(s), math.ceil(len(s) * rng.random()))) | {len(s)}
        for s in sampled
    ]
    return dict(
        enumerate(
            [*sampled, *near_duplicates, *sampled[:5], set(tokens), set(tokens[::2])]
        )
    )


def create_membership_df(spark, sets):
    return create_df(
        spark,
        "owner int, token int",
        ((owner, t) for owner, tokens in sets.items() for t in tokens),
    )


@pytest.mark.parametrize("percent", [30, 50, 100])
def test_find_similar_sets_matches_brute_force(strained, sets, percent):
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    )
    actual = collect_sorted(
        overlap.find_similar_sets(create_membership_df(strained, sets), percent / 100)
    )
    expected = [row for row in sizes if 100 * row[2] >= percent * row[3]]
    assert (
        sorted((min(a, b), max(a, b), *counts) for a, b, *counts in actual) == expected
    )


@pytest.mark.parametrize(("percent", "min_shared"), [(50, 4), (80, 1)])
def test_find_covered_sets_matches_brute_force(strained, sets, percent, min_shared):
    sizes = (
        (a, b, len(sets[a]), len(sets[a] & sets[b]))
        for a, b in itertools.permutations(sets, 2)
    )
    members = create_membership_df(strained, sets)
    expected = [
        row
        for row in sizes
        if row[3] >= min_shared and 100 * row[3] >= percent * row[2]
    ]
    assert (
        collect_sorted(
            overlap.find_covered_sets(members, members, percent / 100, min_shared)
        )
        == expected
    )


def test_identical_sets_are_deduplicated_without_pairwise_comparison(spark):
    members = spark.range(50_000).select(
        col("id").alias("owner"), explode(lit([1, 2])).alias("token")
    )
    owners, distinct_sets = overlap.collapse_equivalent_sets(members)
    assert collect_sorted(owners.select("representative", "n_alike").distinct()) == [
        (0, 50_000)
    ]
    assert collect_sorted(distinct_sets) == [(0, 1), (0, 2)]


def test_sets_differing_only_in_unique_tokens_cluster_without_pairwise_comparison(
    spark,
):
    members = spark.range(50_000).selectExpr(
        "id AS owner", "explode(array(-1L, -2L, id)) AS token"
    )
    clusters = overlap.cluster_similar_sets(members, 0.5).select(
        "family", "family_size", "n_links"
    )
    assert collect_sorted(clusters.distinct()) == [(0, 50_000, 49_999)]


def test_cluster_similar_sets_matches_brute_force(spark, sets):
    # Add two groups whose sets are pairwise below the similarity threshold. Set 510 connects all of the first group.
    sets |= {500 + n: {-1, -2, 1000 + n, 2000 + n} for n in range(3)} | {510: {-1, -2}}
    sets |= {600 + n: {-3, 3000 + n} for n in range(3)}
    neighbours = {
        a: {b for b in sets if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
        for a in sets
    }

    def get_cluster_id_and_size(owner):
        cluster = {owner}
        while cluster != (cluster := set().union(*map(neighbours.get, cluster))):
            pass
        return min(cluster), len(cluster)

    actual = overlap.cluster_similar_sets(
        create_membership_df(spark, sets), 0.5
    ).select("owner", "family", "family_size", "n_links")
    assert collect_sorted(actual) == [
        (owner, *get_cluster_id_and_size(owner), len(neighbours[owner]) - 1)
        for owner in sets
    ]


def test_find_nearest_sets_includes_top_k_per_owner(strained, sets):
    def get_top_three(pairs):
        ranked = sorted(pairs, key=lambda pair: (pair[0], -pair[2] / pair[3], pair[1]))
        return [
            list(group)[:3]
            for _, group in itertools.groupby(ranked, lambda pair: pair[0])
        ]

    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.permutations(sets, 2)
    )
    similar_pairs = {row for row in sizes if 10 * row[2] >= 3 * row[3]}
    actual = collect_sorted(
        overlap.find_nearest_sets(create_membership_df(strained, sets), 0.3, k=3)
    )
    assert set(actual) < similar_pairs
    assert get_top_three(actual) == get_top_three(similar_pairs)


def test_approx_nearest_sets_has_high_recall_with_only_frequent_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "POPULAR_TOKEN", 0)
    monkeypatch.setattr(forest, "LEAF_SETS", 16)
    rng = random.Random(6)
    weights = [1 / (token + 1) for token in range(60)]
    sets = {
        owner: set(rng.choices(range(60), weights, k=rng.randint(8, 24)))
        for owner in range(500)
    }

    def get_top_five(similarities):
        return sorted((value for value in similarities if value >= 0.3), reverse=True)[
            :5
        ]

    exact_scores = {
        a: get_top_five(
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in sets if b != a
        )
        for a in sets
    }
    approx_scores = defaultdict(list)
    approx_df = overlap.find_nearest_sets(
        create_membership_df(spark, sets), 0.3, k=5, exact=False
    )
    for owner, other, n_shared, n_union in collect_sorted(approx_df):
        assert (n_shared, n_union) == (
            len(sets[owner] & sets[other]),
            len(sets[owner] | sets[other]),
        )
        approx_scores[owner].append(n_shared / n_union)
    hits = sum(
        value >= exact_scores[owner][-1]
        for owner in approx_scores
        for value in get_top_five(approx_scores[owner])
    )
    assert hits >= 0.9 * sum(map(len, exact_scores.values()))


@pytest.mark.parametrize(
    ("popular_token", "leaf_sets"), [(0, forest.LEAF_SETS), (60, 2)]
)
def test_find_nearest_sets_is_exact_regardless_of_forest_recall(
    strained, monkeypatch, popular_token, leaf_sets
):
    monkeypatch.setattr(overlap, "POPULAR_TOKEN", popular_token)
    monkeypatch.setattr(forest, "LEAF_SETS", leaf_sets)
    monkeypatch.setattr(forest, "SETTLED_SHARE", 1)
    rng = random.Random(6)
    weights = [1 / (token + 1) for token in range(60)]
    sets = {
        owner: set(rng.choices(range(60), weights, k=rng.randint(2, 24)))
        for owner in range(500)
    }

    def get_top_five(pairs):
        ranked = sorted(pairs, key=lambda pair: (pair[0], -pair[2] / pair[3], pair[1]))
        return [
            list(group)[:5]
            for _, group in itertools.groupby(ranked, lambda pair: pair[0])
        ]

    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.permutations(sets, 2)
    )
    actual = collect_sorted(
        overlap.find_nearest_sets(create_membership_df(strained, sets), 0.3, k=5)
    )
    assert get_top_five(actual) == get_top_five(
        row for row in sizes if 10 * row[2] >= 3 * row[3]
    )


def test_forest_comparisons_scale_linearly_with_small_vocabulary(spark, monkeypatch):
    rng = random.Random(6)
    weights = [1 / (token + 1) for token in range(60)]
    original_leaves = forest.leaves
    comparison_counts = []

    def leaves_spy(*args):
        leaves_df = original_leaves(*args)
        comparison_counts[-1] += (
            leaves_df.groupBy("leaf")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )
        return leaves_df

    monkeypatch.setattr(forest, "leaves", leaves_spy)
    for n_sets in (4_000, 8_000):
        sets = [
            list(set(rng.choices(range(60), weights, k=rng.randint(8, 24))))
            for _ in range(n_sets)
        ]
        sets_df = spark.createDataFrame(
            pa.table(
                {"owner": range(n_sets), "tokens": sets, "size": list(map(len, sets))}
            )
        )
        members = sets_df.selectExpr(
            "owner", "size", "size AS n_listed", "explode(tokens) AS token"
        )
        comparison_counts.append(0)
        forest.find_approx_neighbours(
            members.withColumn("hash", xxhash64("token")), 0.3, k=5
        )
    assert comparison_counts[1] <= 2.1 * comparison_counts[0]


def test_pair_count_scales_linearly_with_frequent_tokens(spark):
    def count_pairs(n_sets):
        tokens_expr = "explode(array(-1L, -2L, -3L, -4L, 3 * id, 3 * id + 1, 3 * (id div 2) + 2)) AS token"
        return overlap.find_nearest_sets(
            spark.range(n_sets).selectExpr("id AS owner", tokens_expr), 0.3, k=5
        ).count()

    assert 5 * 1000 <= count_pairs(1000) <= 2.1 * count_pairs(500) <= 20 * 1000


def test_small_sets_sharing_one_frequent_token_avoid_pair_explosion(spark):
    members = spark.range(20_000).selectExpr(
        "id AS owner", "explode(array(-1L, id)) AS token"
    )
    assert overlap.find_nearest_sets(members, 0.3, k=5).count() == 6 * 20_000 - 6


@pytest.mark.parametrize(
    ("wide_basket", "gain", "min_owners"), [(0, 4, 3), (6, 4, 5), (6, 4, 1), (2, 0, 4)]
)
def test_find_frequent_pairs_is_independent_of_skew_thresholds(
    strained, monkeypatch, wide_basket, gain, min_owners
):
    monkeypatch.setattr(baskets, "INTERSECTION_GAIN", gain)
    monkeypatch.setattr(baskets, "MOST_GIANTS", 5)
    monkeypatch.setattr(baskets, "WIDE_BASKET", wide_basket)
    rng = random.Random(4)
    items_by_basket = {
        (o, b): sorted(rng.sample(range(20), rng.randint(1, 1 + o)))
        for o in range(14)
        for b in range(3)
    }
    owners_by_pair = defaultdict(list)
    for (owner, _), items in items_by_basket.items():
        for pair in itertools.combinations(items, 2):
            owners_by_pair[pair].append(owner)
    rows = (
        (*basket, item) for basket, items in items_by_basket.items() for item in items
    )
    actual = baskets.find_frequent_pairs(
        create_df(strained, "owner int, basket int, item int", rows), min_owners
    )
    counts = (
        (*pair, len(owners), len(set(owners)))
        for pair, owners in owners_by_pair.items()
    )
    assert collect_sorted(actual) == sorted(
        row for row in counts if row[3] >= min_owners
    )


def test_find_frequent_pairs_avoids_pair_explosion_for_basket_with_all_items(spark):
    n = 100_000
    all_items_basket = spark.range(n).selectExpr(
        "-1L AS owner", "0 AS basket", "id AS item"
    )
    two_item_baskets = spark.range(n).selectExpr(
        "id div 2 AS owner", "0 AS basket", "id AS item"
    )
    assert (
        baskets.find_frequent_pairs(all_items_basket.union(two_item_baskets), 2).count()
        == n // 2
    )


def test_find_frequent_pairs_avoids_pair_explosion_for_five_owners_with_all_items(
    spark, monkeypatch
):
    join_row_counts = []
    original_pair_join = baskets.pair_join

    def pair_join_spy(*args):
        join_row_counts.append(original_pair_join(*args).count())
        return original_pair_join(*args)

    monkeypatch.setattr(baskets, "pair_join", pair_join_spy)
    rng = random.Random(5)
    quarters = [tuple(rng.choices(range(8), k=5)) for _ in range(4_000)]
    rows = [
        (owner, basket, item)
        for item, item_quarters in enumerate(quarters)
        for owner, basket in enumerate(item_quarters)
    ]
    actual = baskets.find_frequent_pairs(
        create_df(spark, "owner int, basket int, item int", rows), 5
    )
    pairs = itertools.combinations(range(len(quarters)), 2)
    assert collect_sorted(actual) == [
        (a, b, 5, 5) for a, b in pairs if quarters[a] == quarters[b]
    ]
    assert sum(join_row_counts) < 25 * len(rows)


@pytest.mark.parametrize("edges_for_one_task", [0, 50])
def test_connected_components_handles_chain_star_and_self_loop(
    spark, monkeypatch, edges_for_one_task
):
    monkeypatch.setattr(graphs, "EDGES_FOR_ONE_TASK", edges_for_one_task)
    chain = [(n + 1, n) for n in range(100, 300)]
    star = [(1000, n) for n in range(400, 500)]
    actual = graphs.connected_components(
        create_df(spark, "a int, b int", [*chain, *star, (7, 7), (1, 2), (2, 1)])
    )
    expected = (
        {1: 1, 2: 1}
        | dict.fromkeys(range(100, 301), 100)
        | dict.fromkeys([*range(400, 500), 1000], 400)
    )
    assert collect_sorted(actual) == sorted(expected.items())


def test_find_dense_core_prunes_to_convergence_with_few_edge_rewrites(
    spark, monkeypatch
):
    written_columns = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: written_columns.append(set(df.columns)) or materialize(df),
    )
    core = [(f"a{i}", f"b{j}") for i in range(2) for j in range(2)]
    tail = [(f"a{n + 1}", f"b{n + step}") for n in range(1, 5) for step in (0, 1)]
    edges = create_df(spark, "a string, b string", core + tail)
    expected = sorted({(node[0], node, 2) for edge in core for node in edge})
    assert collect_sorted(graphs.find_dense_core(edges, {"a": 2, "b": 2})) == expected
    assert written_columns.count({"a", "b"}) == 1 and len(written_columns) == 10
    assert graphs.find_dense_core(edges, {"a": 3, "b": 2}).isEmpty()


@pytest.mark.parametrize("passes", [1, 7])
def test_hits_scores_match_power_iteration(strained, passes):
    matrix = np.random.default_rng(5).random((15, 12)) < 0.3
    matrix[0, :] = matrix[:, 0] = True
    hubs = np.ones(15)
    for _ in range(passes):
        authorities = hubs @ matrix / (hubs @ matrix).sum()
        hubs = matrix @ authorities / (matrix @ authorities).sum()
    actual = collect_sorted(
        graphs.compute_hits_scores(
            create_df(strained, "a int, b int", np.argwhere(matrix).tolist()), passes
        )
    )
    assert Counter(kind for kind, *_ in actual) == {"a": 15, "b": 12}
    assert [row[2] for row in actual] == [*matrix.sum(axis=1), *matrix.sum(axis=0)]
    assert [row[3] for row in actual] == pytest.approx([*hubs, *authorities])
