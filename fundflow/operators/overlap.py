"""Set similarity and containment joins that avoid an all-pairs comparison.

A set of any size is represented as distinct rows, each with an ``owner`` and one token made up of the remaining
columns. Inputs are scanned several times, so they should be materialized.

The algorithm is prefix filtering (Bayardo, Ma and Srikant 2007; Xiao, Wang, Lin and Yu 2008). With each set's
tokens sorted by ascending frequency, two sets that share n tokens must match on a token that is followed by at
least n - 1 others. Only these prefix tokens are joined, so a frequent token generates candidate pairs only for
sets with few rarer tokens. The exact overlap is then computed for the few remaining candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundflow.operators.forest import find_approx_neighbours
from fundflow.operators.graphs import symmetrize_edges, connected_components
from fundflow.operators.joins import even_join, lookup, pair_join
from fundflow.operators.ranking import number_within, top_k
from fundflow.scratch import materialize

# Number of 64-bit words in each set's bitmap signature, which prunes most false positives during the join.
SIGNATURE_WORDS = 4
# Maximum set size for which all subsets are enumerated.
SMALL_SET_SIZE = 6
# Nearest-neighbour search uses a MinHash forest for tokens that occur in more than this many sets.
POPULAR_TOKEN = 256
# Sets containing a frequent token are split into tiers that double in size, ordered by fewest rarer tokens first.
INITIAL_TIER_SIZE = 32

_PAIR_COLUMNS = ["owner", "other", "size", "other_size"]
_SIGNATURE_COLUMNS = [f"word{index}" for index in range(SIGNATURE_WORDS)]


def collapse_equivalent_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse each group of equivalent sets to one representative to avoid a quadratic number of pairs.

    A token unique to one set affects only that set's size. Sets are therefore equivalent if they have the same
    ``size`` and the same ``n_common`` non-unique tokens, which are exactly the intersection of any two of them.

    Returns two DataFrames: every ``owner`` with those two columns, its ``representative`` (the smallest owner) and
    its group size ``n_alike``; and the member rows of the representatives only. Tokens are compared by a 128-bit hash.
    """
    token = _token_columns(members)
    hash_cols = ["hash0", "hash1"]
    token_stats = members.groupBy(*token).agg(
        F.min("owner").alias("owner"), count("*").alias("frequency")
    )
    # Append each unique token a second time so that it cancels out of the XOR hashes.
    augmented = members.unionByName(
        token_stats.filter(col("frequency") == 1), allowMissingColumns=True
    )
    size = count_if(col("frequency").isNull())
    n_unique = count("frequency")
    hashes = [bit_xor(xxhash64(lit(name), *token)).alias(name) for name in hash_cols]
    sets = materialize(
        augmented.groupBy("owner").agg(
            size.alias("size"), (size - n_unique).alias("n_common"), *hashes
        )
    )

    group_cols = sets.drop("owner").columns
    groups = sets.groupBy(*group_cols).agg(
        F.min("owner").alias("representative"), count("*").alias("n_alike")
    )
    owners = materialize(lookup(sets, groups, group_cols, "inner").drop(*hash_cols))
    non_representatives = owners.filter(col("owner") != col("representative")).select(
        "owner"
    )
    return owners, lookup(members, non_representatives, ["owner"], "left_anti")


def find_similar_within_groups(owners: DataFrame, min_similarity: float) -> DataFrame:
    """Return a self-pair for each representative whose group's sets are similar, as in :func:`find_similar_sets`."""
    groups = owners.filter(
        (col("owner") == col("representative")) & (col("n_alike") > 1)
    )
    pairs = groups.select("owner", "owner", "size", "size", "n_common")
    return _filter_similar(
        pairs.toDF("owner", "other", "size", "other_size", "n_shared"), min_similarity
    )


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return each unordered pair of owners with a Jaccard similarity of at least ``min_similarity``.

    Columns: ``owner``, ``other``, ``n_shared`` and ``n_union``.
    """
    token = _token_columns(members)
    ordered = _order_tokens_by_frequency(members, members, *_signature(token))
    candidates = materialize(
        _prefix_candidates(ordered, token, min_similarity).distinct()
    )
    return _filter_similar(_count_shared(candidates, members, members), min_similarity)


def cluster_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each ``owner`` a ``family``: the smallest owner in its connected component of :func:`find_similar_sets`.

    Also returns ``family_size`` and ``n_links``, the number of other owners it is directly similar to.
    """
    owners, distinct_sets = collapse_equivalent_sets(members)
    edges = materialize(
        find_similar_sets(distinct_sets, min_similarity).select("owner", "other")
    )
    adjacency = symmetrize_edges(edges, "owner", "other").union(
        find_similar_within_groups(owners, min_similarity)[edges.columns]
    )
    n_neighbours = col("n_alike") - (col("owner") == col("other")).cast("int")
    weighted_edges = lookup(
        adjacency,
        owners.select(col("owner").alias("other"), "n_alike"),
        ["other"],
        "inner",
    )
    degrees = weighted_edges.groupBy(col("owner").alias("representative")).agg(
        F.sum(n_neighbours).alias("n_links")
    )
    components = connected_components(edges).withColumnRenamed("node", "representative")
    groups = materialize(even_join(degrees, components, ["representative"], "left"))

    # If a group has no edges, even between its own sets, each of its owners forms a singleton cluster.
    family = when(col("n_links").isNull(), col("owner")).otherwise(
        coalesce("component", "representative")
    )
    assignments = lookup(owners, groups, ["representative"]).select(
        "owner", family.alias("family"), "n_links"
    )
    family_sizes = assignments.groupBy("family").agg(count("*").alias("family_size"))
    return lookup(assignments, family_sizes, ["family"], "inner").fillna({"n_links": 0})


def find_nearest_sets(
    members: DataFrame, min_similarity: float, k: int, exact: bool = True
) -> DataFrame:
    """Return directed pairs, as in :func:`find_similar_sets`, that include each ``owner``'s ``k`` nearest neighbours.

    For a given overlap, smaller sets are more similar. Small sets are therefore grouped by each of their subsets
    and paired with only the ``k + 1`` smallest sets in each group. Pairs involving a larger set are found by prefix
    filtering. On frequent tokens that would generate most pairs, so a MinHash forest is used instead, finding nearly
    all nearest neighbours in linear time.

    With ``exact``, any candidates that could improve on the approximate results are also joined. This misses no
    neighbours and breaks ties by the smaller ``other``, but is quadratic if most sets use the same few tokens.
    """
    token = _token_columns(members)
    size = col("size")
    ordered = materialize(
        _order_tokens_by_frequency(members, members, *_signature(token))
    )
    subsets = (
        ordered.filter(size <= SMALL_SET_SIZE)
        .groupBy("owner", "size")
        .agg(sort_array(collect_list(struct(*token))).alias("tokens"))
        .withColumn("mask", explode(sequence(lit(1), (2**size - 1).cast("int"))))
        .select(
            F.filter("tokens", lambda _, bit: getbit("mask", bit) == 1).alias("group"),
            "owner",
            "size",
        )
    )
    small_pairs = (
        _pair_with_smallest_sets(subsets, k)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max(F.size("group")).alias("n_shared"))
    )

    is_frequent = col("frequency") > POPULAR_TOKEN
    candidates = _prefix_candidates(
        ordered.filter(~is_frequent), token, min_similarity, larger_than=SMALL_SET_SIZE
    )
    has_frequent_tokens = not ordered.filter(
        is_frequent & (size > SMALL_SET_SIZE)
    ).isEmpty()
    if has_frequent_tokens:
        candidates = candidates.union(
            _forest_candidates(ordered.filter(is_frequent), token, min_similarity, k)
        )
    overlaps = _count_shared(materialize(candidates.distinct()), members, members)
    large_pairs = symmetrize_edges(
        _filter_similar(overlaps, min_similarity), "owner", "other"
    )
    neighbours = large_pairs.unionByName(_filter_similar(small_pairs, min_similarity))
    if not (has_frequent_tokens and exact):
        return neighbours

    neighbours = materialize(neighbours)
    extra_candidates = _top_k_candidates(
        ordered.filter(is_frequent), neighbours, token, min_similarity, k
    ).distinct()
    unverified = materialize(
        even_join(
            extra_candidates,
            neighbours.select("owner", "other"),
            ["owner", "other"],
            "left_anti",
        )
    )
    return neighbours.unionByName(
        _filter_similar(_count_shared(unverified, members, members), min_similarity)
    )


def find_covered_sets(
    probes: DataFrame, members: DataFrame, min_fraction: float, min_shared: int
) -> DataFrame:
    """Pair each set in ``probes`` with every other owner in ``members`` that meets the containment thresholds.

    The overlap must be at least ``min_shared`` tokens and at least ``min_fraction`` of the probe set.
    Columns: ``owner``, ``other``, ``size`` and ``n_shared``.
    """
    token, (numer, denom) = _token_columns(probes), _as_ratio(min_fraction)
    min_overlap = greatest(lit(min_shared), ceil(col("size") * numer / denom))
    # Each token added to the minimal prefix lets us require one more match, which prunes
    # false positives.
    prefix_extension = least(ceil(min_overlap / 8), min_overlap - 1)
    in_prefix = col("remaining") >= min_overlap - prefix_extension

    ordered = _order_tokens_by_frequency(probes, members).filter(
        col("size") >= min_shared
    )
    matches = pair_join(
        members.withColumnRenamed("owner", "other"), ordered.filter(in_prefix), token
    )
    pair_cols = ["owner", "other", "size"]
    prefix_counts = (
        matches.filter(col("owner") != col("other"))
        .groupBy(*pair_cols)
        .agg(count("*").alias("n_shared"))
    )
    candidates = materialize(prefix_counts.filter(col("n_shared") > prefix_extension))

    suffix_counts = _count_shared(
        candidates.select(*pair_cols),
        ordered.filter(~in_prefix).select("owner", *token),
        members,
    )
    totals = (
        candidates.unionByName(suffix_counts)
        .groupBy(*pair_cols)
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    return totals.filter(col("n_shared") >= min_overlap)


def _prefix_candidates(
    ordered: DataFrame, token: list[str], min_similarity: float, larger_than: int = 0
) -> DataFrame:
    """Return prefix-filtered candidate pairs, smaller set first, where the larger size exceeds ``larger_than``."""
    numer, denom = _as_ratio(min_similarity)
    size = col("size")
    other_size = col("other_size")
    remaining = col("remaining")
    shared = ordered.filter(col("frequency") > 1).drop("frequency")

    # For the smaller set of a pair, the required overlap is lowest when both sets are the same size. For the
    # larger set, it is lowest when the other is a subset of it.
    smaller_prefixes = shared.filter(remaining * (numer + denom) >= 2 * size * numer)
    larger_prefixes = _as_other(
        shared.filter((remaining * denom >= size * numer) & (size > larger_than))
    )
    matches = pair_join(larger_prefixes, smaller_prefixes, token).filter(
        _may_be_similar(min_similarity)
        & ((size < other_size) | ((size == other_size) & (col("owner") < col("other"))))
    )
    return matches.select(*_PAIR_COLUMNS)


def _forest_candidates(
    frequent_tokens: DataFrame, token: list[str], min_similarity: float, k: int
) -> DataFrame:
    """Return approximate ``k``-nearest-neighbour pairs, smaller set first, among sets sharing frequent tokens."""
    numer, denom = _as_ratio(min_similarity)
    counts = frequent_tokens.groupBy("owner", "size").agg(count("*").alias("n_listed"))
    eligible = counts.filter(col("n_listed") * denom >= col("size") * numer)
    members = lookup(
        frequent_tokens.select("owner", xxhash64(*token).alias("hash")),
        eligible,
        ["owner"],
        "inner",
    )
    neighbours = find_approx_neighbours(members, min_similarity, k)
    endpoints = struct("size", "owner"), struct(
        col("other_size").alias("size"), col("other").alias("owner")
    )
    smaller = least(*endpoints)
    larger = greatest(*endpoints)
    pairs = neighbours.select(
        smaller["owner"], larger["owner"], smaller["size"], larger["size"]
    ).toDF(*_PAIR_COLUMNS)
    return pairs.filter(col("other_size") > SMALL_SET_SIZE)


def _top_k_candidates(
    frequent_tokens: DataFrame,
    neighbours: DataFrame,
    token: list[str],
    min_similarity: float,
    k: int,
) -> DataFrame:
    """Find every pair that shares only frequent tokens and could outrank its ``owner``'s current ``k``-th neighbour.

    Owners with fewer than ``k`` neighbours use ``min_similarity`` as their threshold. A whole tier of a token's sets
    is pruned if its upper bound fails the threshold, which avoids quadratic cost when many sets are equally similar.
    """
    numer, denom = _as_ratio(min_similarity)
    size, tier_key = col("size"), [*token, "shelf"]
    ranked = top_k(
        neighbours, ["owner"], [(col("n_shared") / col("n_union")).desc(), "other"], k
    )
    kth_neighbours = ranked.filter(col("rank") == k).select(
        "owner", "other", "n_shared", "n_union"
    )
    thresholds = kth_neighbours.toDF("owner", "rival", "above", "below")

    def passes_threshold(n_shared: Column, other_size: Column) -> Column:
        # Joins re-evaluate an expression at every occurrence, so reference ``n_shared`` only once.
        margin = n_shared * (col("above") + col("below")) - (size + other_size) * col(
            "above"
        )
        return margin >= when(col("other") >= col("rival"), 1).otherwise(0)

    prefixes = frequent_tokens.filter(col("remaining") * denom >= size * numer).drop(
        "frequency"
    )
    order_by = ["n_rarer", "size", "owner"]
    numbered = number_within(
        prefixes.withColumn("n_rarer", size - col("remaining")), token, order_by
    )
    tiered = numbered.withColumn(
        "shelf", floor(log2(col("position") + INITIAL_TIER_SIZE - 1))
    )
    postings = materialize(_as_other(tiered.drop("position", "group_size")))
    tier_bounds = postings.groupBy(*tier_key).agg(
        F.min("other").alias("other"),
        F.min("other_size").alias("other_size"),
        F.min("n_rarer").alias("n_rarer"),
        F.max("other_remaining").alias("other_remaining"),
        F.max("other_size").alias("largest"),
    )
    probes = lookup(prefixes, thresholds, ["owner"]).fillna(
        {"above": numer, "below": denom}
    )
    max_overlap = least("remaining", "other_remaining")
    candidate_tiers = lookup(probes, tier_bounds, token, "inner").filter(
        passes_threshold(
            max_overlap, greatest("other_size", col("n_rarer") + max_overlap)
        )
        & (greatest(size, "largest") > SMALL_SET_SIZE)
    )
    matches = pair_join(
        materialize(candidate_tiers.select(*probes.columns, "shelf")),
        postings,
        tier_key,
    ).filter(
        passes_threshold(least(max_overlap, _overlap_upper_bound()), col("other_size"))
        & (greatest(size, "other_size") > SMALL_SET_SIZE)
        & (col("owner") != col("other"))
    )
    return matches.select(*_PAIR_COLUMNS)


def _pair_with_smallest_sets(grouped: DataFrame, k: int) -> DataFrame:
    """Pair each ``owner`` with the ``k + 1`` smallest sets in its ``group``, returned as ``other``."""
    grouped = materialize(grouped)
    smallest = _as_other(
        top_k(grouped, ["group"], ["size", "owner"], k + 1).drop("rank")
    )
    return lookup(grouped, smallest, ["group"], "inner").filter(
        col("owner") != col("other")
    )


def _as_other(sets: DataFrame) -> DataFrame:
    renames = {
        name: f"other_{name}" for name in ("size", "remaining", *_SIGNATURE_COLUMNS)
    }
    return sets.withColumnsRenamed({"owner": "other", **renames})


def _may_be_similar(min_similarity: float) -> Column:
    """Return whether a candidate pair passes the positional and bitmap signature filters."""
    return _is_similar(
        least("remaining", "other_remaining", _overlap_upper_bound()), min_similarity
    )


def _token_columns(members: DataFrame) -> list[str]:
    return members.drop("owner").columns


def _as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to a numerator and denominator so rounding cannot drop pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


def _is_similar(n_shared: Column, min_similarity: float) -> Column:
    """Return whether sets of ``size`` and ``other_size`` sharing ``n_shared`` tokens meet the Jaccard threshold."""
    numer, denom = _as_ratio(min_similarity)
    return n_shared * (numer + denom) >= (col("size") + col("other_size")) * numer


def _filter_similar(overlaps: DataFrame, min_similarity: float) -> DataFrame:
    n_union = (col("size") + col("other_size") - col("n_shared")).alias("n_union")
    return overlaps.filter(_is_similar(col("n_shared"), min_similarity)).select(
        "owner", "other", "n_shared", n_union
    )


def _order_tokens_by_frequency(
    sets: DataFrame, members: DataFrame, *aggregates: Column
) -> DataFrame:
    """Rank each set's tokens by ascending frequency in ``members``, dropping tokens that do not occur there.

    Adds the token's ``frequency``, the set's ``size`` and ``remaining``, the number of tokens from this one onward.
    """
    token = _token_columns(sets)
    with_frequency = lookup(
        sets, members.groupBy(*token).agg(count("*").alias("frequency")), token
    )
    numbered = number_within(
        with_frequency, ["owner"], [asc_nulls_first("frequency"), *token], *aggregates
    )
    return (
        numbered.dropna(subset="frequency")
        .withColumn("remaining", col("group_size") - col("position") + 1)
        .withColumnRenamed("group_size", "size")
        .drop("position")
    )


def _signature(token: list[str]) -> list[Column]:
    """Build the aggregates for a set's bitmap signature, setting one bit per token."""
    bit = pmod(xxhash64(*token), 64 * SIGNATURE_WORDS).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    return [
        bit_or(when(shiftright(bit, 6) == index, mask).otherwise(0)).alias(word)
        for index, word in enumerate(_SIGNATURE_COLUMNS)
    ]


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap. A bit set in only one signature implies a token the other set lacks."""
    word_pairs = [(col(word), col(f"other_{word}")) for word in _SIGNATURE_COLUMNS]
    n_owner_only = sum(
        bit_count(owner.bitwiseAND(bitwise_not(other))) for owner, other in word_pairs
    )
    n_other_only = sum(
        bit_count(other.bitwiseAND(bitwise_not(owner))) for owner, other in word_pairs
    )
    return least(col("size") - n_owner_only, col("other_size") - n_other_only)


def _count_shared(
    candidates: DataFrame, sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``n_shared``, the intersection size of ``owner`` and ``other``, dropping candidates with no overlap."""
    other_members = members.withColumnRenamed("owner", "other")
    shared = even_join(
        lookup(sets, candidates, ["owner"], "inner"),
        other_members,
        other_members.columns,
    )
    return shared.groupBy(*candidates.columns).agg(count("*").alias("n_shared"))
