"""Classify URLs with a curated list of site rules, falling back to mined association rules.

FP-growth finds the sets of URL tokens that frequently co-occur with a label. Those with enough support and confidence
become rules (Liu, Hsu and Ma 1998), and a URL gets the verdict of the best rule whose tokens it contains.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    map_from_entries,
    min_by,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from fundflow.llm.documents import apply_adding_columns
from fundflow.llm.expressions import ascii_lower, matches, text_or_empty
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.merges import union_by_name
from fundflow.scratch import materialize
from fundflow.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"
# Maximum basket size passed to FP-growth, which enumerates all 2 ** n subsets of n frequently co-occurring items.
LONG_BASKET = 12

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_RULE_COLUMNS = ("tokens", "verdict", "support", "confidence", "token")


@dataclass(frozen=True)
class SiteRule:
    """A ``verdict`` for a lower-case ``host`` and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host concatenated with the path."""
        return self.host + self.path


@dataclass(frozen=True)
class Mining:
    """Thresholds for rule mining. A rule needs ``min_confidence`` and has at most ``max_tokens`` tokens, if set.

    It must correctly classify at least a ``min_support`` fraction of the labelled URLs, and at least ``min_count``.
    """

    min_confidence: float = 0.9
    min_support: float = 0.002
    min_count: int = 5
    max_tokens: int | None = None


def parse_urls(pages: DataFrame, site_rules: Sequence[SiteRule] = ()) -> DataFrame:
    """Add the ``host``, ``path`` and ``tokens`` of ``url``, and the longest matching ``rule`` with its ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case. The path follows up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Tokens are the distinct runs of letters in
    host, path and query, each prefixed with its URL part. Ties between equally long rules go to the first listed.
    """
    host, path, query = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    tokens = concat(
        _tokenize_url_part("host", host),
        _tokenize_url_part("path", path),
        _tokenize_url_part("query", query),
    )
    parsed = pages.withColumns(
        {"host": ascii_lower(host), "path": path, "tokens": sort_array(tokens)}
    )

    def get_longest_match(field: str) -> Column:
        ordered = sorted(site_rules, key=lambda rule: -len(rule.name))
        return coalesce(
            *(when(_matches_site_rule(rule), getattr(rule, field)) for rule in ordered),
            lit(None).cast("string"),
        )

    return parsed.withColumns(
        {"rule": get_longest_match("name"), "verdict": get_longest_match("verdict")}
    )


def mine_rules(labelled_urls: DataFrame, config: Mining = Mining()) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict`` rows. Null verdicts are ignored; duplicate rows each count.

    A rule has ``tokens``, ``verdict``, ``support`` (the number of rows with both), ``confidence``, and its rarest
    ``token`` as its index key. Tokens that occur in exactly the same URLs would give equivalent rules, so they are
    mined as one: ``twins`` maps a rule's token to its interchangeable equivalents. A rule that is no more confident
    than the same rule minus one token is pruned. The result is empty if there are no labelled rows.
    """
    baskets = parse_urls(
        labelled_urls.select("url", col("verdict").alias("label")).dropna(
            subset="label"
        )
    )
    baskets = materialize(baskets.select("tokens", "label"))
    n_rows = baskets.count()
    min_count = max(config.min_count, math.ceil(config.min_support * n_rows), 1)
    basket_counts = materialize(
        baskets.groupBy("tokens", "label").agg(count("*").alias("n_rows"))
    )
    frequent_tokens = materialize(_find_frequent_tokens(basket_counts, min_count))

    vocabulary = frequent_tokens.select("token", col("token").alias("known"))
    pruned = lookup(
        baskets.select(_token_set_id(), "label"),
        _lookup_known_tokens(basket_counts, vocabulary),
        ["set"],
    )
    pruned = materialize(
        pruned.select(sort_array(coalesce("known", array())).alias("tokens"), "label")
    )
    # The label counts as an item. A rule that matches no long basket gets all its support from the short ones.
    is_long = size("tokens") + 1 > LONG_BASKET
    candidates = union_by_name(
        _mine_frequent_rules(
            pruned.filter(~is_long), min(1.0, (min_count - 0.5) / max(n_rows, 1))
        ),
        *itertools.islice(
            _generate_candidate_rules(
                pruned.filter(is_long), basket_counts, frequent_tokens, min_count
            ),
            config.max_tokens,
        ),
    )
    if config.max_tokens is not None:
        candidates = candidates.filter(size("tokens") <= config.max_tokens)

    scored = _with_rule_metrics(
        materialize(_index_by_rarest_token(candidates, frequent_tokens)), basket_counts
    )
    is_strong = (col("support") >= min_count) & (
        col("confidence") >= config.min_confidence
    )
    return materialize(
        _with_equivalent_tokens(
            _prune_redundant_rules(materialize(scored.filter(is_strong))),
            frequent_tokens,
        )
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` as :func:`parse_urls` does, and fill in the null verdicts.

    If no site rule matches, the most confident match in ``mined_rules`` applies and is recorded in ``mined_rule`` and
    ``confidence``. Ties are broken by higher support, fewer tokens, then sort order. Unmatched URLs, such as null or
    malformed ones, get the ``default``. Every row is classified, and duplicate rows get the same verdict.
    """
    return apply_adding_columns(
        pages,
        lambda df: _apply_rules(df, mined_rules, site_rules, default),
        read=["url"],
    )


def _apply_rules(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule],
    default: str,
) -> DataFrame:
    parsed = materialize(parse_urls(pages, site_rules))
    unmatched = materialize(
        parsed.filter(col("rule").isNull()).select("tokens").distinct()
    )
    precedence = struct(
        -col("confidence"), -col("support"), size("rule"), "rule", "verdict"
    )
    best_rule = min_by(struct("rule", "verdict", "confidence"), precedence).alias(
        "_best"
    )
    best_matches = (
        _match_rules(unmatched, mined_rules)
        .groupBy(col("set").alias("tokens"))
        .agg(best_rule)
    )
    joined = lookup(
        parsed.withColumn("tokens", _token_set_id()), best_matches, ["tokens"]
    )
    mined_match = when(col("rule").isNull(), col("_best"))
    verdict_columns = {
        "verdict": coalesce("verdict", mined_match["verdict"], lit(default)),
        "mined_rule": array_join(mined_match["rule"], " "),
        "confidence": mined_match["confidence"],
    }
    return joined.withColumns(verdict_columns).drop("tokens", "_best")


def _matches_site_rule(rule: SiteRule) -> Column:
    host_matches = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)


def _tokenize_url_part(part: str, text: Column) -> Column:
    words = array_distinct(matches(lower(text), r"\p{L}+"))
    return transform(words, lambda word: concat(lit(f"{part}:"), word))


def _find_frequent_tokens(basket_counts: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same URLs, with the first as ``token``, the rest as ``twins``."""
    hashed_baskets = basket_counts.select(
        "n_rows", xxhash64("tokens", "label").alias("kind"), "tokens"
    )
    by_token = hashed_baskets.withColumn("token", explode("tokens")).groupBy("token")
    token_counts = by_token.agg(
        F.sum("n_rows").alias("frequency"), bit_xor("kind").alias("kinds")
    )
    frequent_tokens = token_counts.filter(col("frequency") >= min_count)
    # Equivalent tokens all occur together in one URL, which bounds the size of the collected list.
    groups = frequent_tokens.groupBy("kinds", "frequency").agg(
        sort_array(collect_list("token")).alias("alike")
    )
    return groups.selectExpr(
        "frequency", "alike[0] AS token", "slice(alike, 2, size(alike)) AS twins"
    )


def _lookup_known_tokens(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each token ``set`` to its canonical ``known`` tokens in ``vocabulary``, dropping sets that have none."""
    tokens = baskets.select(_token_set_id(), "tokens").select(
        "set", explode("tokens").alias("token")
    )
    return (
        lookup(tokens, vocabulary, ["token"], "inner")
        .groupBy("set")
        .agg(collect_set("known").alias("known"))
    )


def _mine_frequent_rules(baskets: DataFrame, min_support: float) -> DataFrame:
    """Run FP-growth to find the ``tokens`` and ``verdict`` that co-occur in at least ``min_support`` of the baskets."""
    items = baskets.select(
        array_append("tokens", concat(lit("label:"), "label")).alias("items")
    )
    model = FPGrowth(
        minSupport=min_support, numPartitions=shuffle_partitions(baskets.sparkSession)
    ).fit(items)
    labels = F.filter("items", lambda item: item.startswith("label:"))
    return model.freqItemsets.filter(size(labels) == 1).select(
        sort_array(array_except("items", labels)).alias("tokens"),
        substr(labels[0], lit(len("label:") + 1)).alias("verdict"),
    )


def _generate_candidate_rules(
    baskets: DataFrame,
    basket_counts: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
) -> Iterator[DataFrame]:
    """Yield the ``tokens`` and ``verdict`` of all candidate rules for ``baskets``, one rule length at a time.

    A token that does not reduce a rule's errors makes it redundant, along with all its supersets (Li 2006). Such rules
    are not extended, which loses no useful rule and avoids enumerating all subsets of co-occurring tokens.
    """
    if baskets.isEmpty():
        return
    rule_key = ["tokens", "verdict"]
    n_wrong = col("n_wrong")
    baskets = materialize(baskets.distinct())
    singletons = baskets.select(
        explode(transform("tokens", lambda token: array(token))), "label"
    ).toDF(*rule_key)
    candidates = materialize(singletons.distinct().withColumn("to_beat", lit(math.inf)))
    while not candidates.isEmpty():
        scored = even_join(
            _with_rule_metrics(
                materialize(_index_by_rarest_token(candidates, frequent_tokens)),
                basket_counts,
            ),
            candidates,
            rule_key,
        )
        improved = materialize(
            scored.filter((col("support") >= min_count) & (n_wrong < col("to_beat")))
        )
        yield improved.select(*rule_key)
        matched = _match_rules(baskets, improved.filter(n_wrong > 0))
        extended = matched.withColumn("added", explode(array_except("known", "rule")))
        by_rule = extended.groupBy(
            sort_array(array_append("rule", col("added"))).alias("tokens"), "verdict"
        )
        next_level = by_rule.agg(
            count_distinct("added").alias("n_shorter"), F.min(n_wrong).alias("to_beat")
        )
        candidates = materialize(
            next_level.filter(col("n_shorter") == size("tokens")).drop("n_shorter")
        )


def _index_by_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate the rules, drop those without tokens, and add each rule's rarest token as ``token``."""
    exploded = rules.withColumn("token", explode("tokens"))
    joined = lookup(
        exploded, frequent_tokens.drop("twins"), ["token"], "inner", costly=True
    )
    return joined.groupBy("tokens", "verdict").agg(
        min_by("token", struct("frequency", "token")).alias("token")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each basket's ``set`` with every ``rule`` whose tokens it contains, joining on the rule's rarest token.

    Each posting carries the ``known`` tokens to verify against. Tokens that no rule uses are dropped first; otherwise
    a very long URL would be copied once for every token in it.
    """
    vocabulary = rules.select(explode("tokens").alias("known")).withColumn(
        "token", col("known")
    )
    if "twins" in rules.columns:
        vocabulary = vocabulary.union(
            rules.select(explode("twins")).select("key", explode("value"))
        )
    postings = _lookup_known_tokens(baskets, vocabulary.distinct()).withColumn(
        "token", explode("known")
    )
    joined = lookup(
        postings,
        rules.drop("twins").withColumnRenamed("tokens", "rule"),
        ["token"],
        "inner",
        costly=True,
    )
    return joined.filter(size(array_except("rule", "known")) == 0)


def _with_rule_metrics(candidates: DataFrame, basket_counts: DataFrame) -> DataFrame:
    """Add each rule's ``support``, ``confidence`` and ``n_wrong`` over all labelled rows."""
    matched = even_join(
        _match_rules(basket_counts, candidates).drop("known"),
        basket_counts.select(_token_set_id(), "label", "n_rows"),
        ["set"],
    )
    support = F.sum(when(col("label") == col("verdict"), col("n_rows")))
    by_rule = matched.groupBy(col("rule").alias("tokens"), "verdict", "token")
    n_matched = F.sum("n_rows")
    return by_rule.agg(
        support.alias("support"),
        (support / n_matched).alias("confidence"),
        (n_matched - support).alias("n_wrong"),
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules that are more confident than all their parents (the same rule minus one token)."""
    rule_key = ["tokens", "verdict"]
    parent_tokens = explode(
        transform("tokens", lambda token: array_except("tokens", array(token)))
    )
    parent_rules = rules.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("rival")
    )
    with_parents = lookup(
        rules.withColumn("shorter", parent_tokens),
        parent_rules,
        ["shorter", "verdict"],
        "inner",
    )
    redundant = with_parents.filter(col("rival") >= col("confidence")).select(*rule_key)
    return even_join(rules, redundant, rule_key, "left_anti").select(*_RULE_COLUMNS)


def _with_equivalent_tokens(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add the ``twins`` map, with an entry for each of a rule's tokens that has equivalent tokens."""
    groups = frequent_tokens.filter(size("twins") > 0).selectExpr(
        "token AS member", "struct(token, twins) AS entry"
    )
    joined = lookup(
        rules.withColumn("member", explode("tokens")), groups, ["member"], costly=True
    )
    return joined.groupBy(*_RULE_COLUMNS).agg(
        map_from_entries(sort_array(collect_list("entry"))).alias("twins")
    )


def _token_set_id() -> Column:
    """Hash a row's sorted ``tokens`` into a compact join key."""
    return unhex(sha2(array_join("tokens", " "), 256)).alias("set")
