"""Entity resolution: find the directory entries that refer to the same manager.

Entries with the same code are one manager. In addition, entries are linked by:

``label``         the same label, ignoring case, accents, punctuation, notes and legal form;
``similar_code``  a shared manager or firm name, under codes with the same stem;
``manager_name``  the same manager name, as long as no two unrelated codes use it;
``trades``        the same manager name under unrelated codes that trade largely the same stocks.

A name alone thus never merges two unrelated codes, as different managers may have the same name. Entries that share a
match key are each linked to the first of them rather than pairwise, and links are followed transitively.

A placeholder such as "closed fund" or "TBD" would merge every entry that ever had it. It is detected by its wording, or
by independent evidence that the entries sharing it are different managers. Match key frequency is not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    when,
)

from fundflow.analytics.funds import fund_summary, count_trades_by_fund
from fundflow.analytics.trades import valid_trades
from fundflow.functions.names import (
    code_stem,
    is_placeholder_code,
    label_names,
    plain_label,
)
from fundflow.operators.graphs import symmetrize_edges, connected_components
from fundflow.operators.joins import lookup
from fundflow.operators.merges import union_by_name
from fundflow.operators.overlap import cluster_similar_sets
from fundflow.operators.ranking import first_per_key
from fundflow.scratch import materialize

MIN_TRADE_SIMILARITY = 0.5


def resolve_identities(entries: DataFrame, activity: DataFrame) -> DataFrame:
    """Resolve each distinct ``(id, fund)`` to a manager. ``entries`` must also have ``fetched_at``, null if unknown.

    ``manager_id``      ``code:`` and the canonical code or, for a manager without one, ``label:`` and a label
    ``canonical_id``    the manager's most traded code
    ``canonical_fund``  that code's latest label
    ``evidence``        the rules that link the entry's code (or, without one, its label) to another
    ``n_codes``         the number of codes the manager has
    ``n_trades``        the trade count for the entry's own code
    ``manager_trades``  the trade count across all the manager's codes
    ``is_filler_id``    whether ``id`` is a placeholder and was therefore ignored in matching
    """
    keyed_entries = materialize(_with_match_keys(entries))
    nodes = materialize(_cluster_nodes(keyed_entries, activity))
    resolved = lookup(keyed_entries, nodes.drop("code"), ["node"], "inner")
    identity_columns = ["id", "fund", "manager_id", "canonical_id", "canonical_fund"]
    with_manager = lookup(
        resolved, _summarize_managers(resolved, nodes), ["component"], "inner"
    )
    return with_manager.select(
        *identity_columns,
        "evidence",
        "n_codes",
        "n_trades",
        "manager_trades",
        "is_filler_id",
    )


def manager_quarterly_activity(identities: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate buys and sells per manager and valid quarter, across all the manager's codes in ``identities``.

    A code that belongs to no listed manager is treated as a separate manager with a null name.
    """
    valid_identities = identities.filter(~col("is_filler_id"))
    codes = valid_identities.select(
        col("id").alias("fund_code"), "manager_id", "canonical_fund"
    ).distinct()
    quarters = lookup(fund_summary(activity), codes, ["fund_code"], costly=True)
    manager_id = coalesce("manager_id", _code_node("fund_code")).alias("manager_id")
    sums = [
        F.sum(name).alias(name) for name in ("buy_shares", "sell_shares", "n_trades")
    ]
    return quarters.groupBy(manager_id, "canonical_fund", "year", "quarter").agg(
        count("*").alias("n_codes"), *sums
    )


def _code_node(code_column: str) -> Column:
    return concat(lit("code:"), code_column)


def _with_match_keys(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and add their match keys and ``node``: their ``code``, falling back to their label."""
    named = materialize(
        entries.groupBy("id", "fund")
        .agg(F.max("fetched_at").alias("last_seen"))
        .withColumns(
            {"label": plain_label(col("fund")), "names": label_names(col("fund"))}
        )
        .withColumn("manager_name", get("names", 0))
    )
    is_placeholder = coalesce(
        col("is_shared") | is_placeholder_code(col("id")), lit(False)
    )
    return (
        lookup(
            named, _find_shared_codes(named).withColumn("is_shared", lit(True)), ["id"]
        )
        .withColumn("is_filler_id", is_placeholder)
        .withColumn("code", when(~col("is_filler_id"), col("id")))
        .withColumn("stem", code_stem(col("code")))
        .withColumn(
            "node", coalesce(_code_node("code"), concat_ws("", lit("label:"), "fund"))
        )
    )


def _find_shared_codes(entries: DataFrame) -> DataFrame:
    """Return each ``id`` shared by different managers who each also have an unrelated, exclusive code."""
    named = entries.dropna(subset=["id", "manager_name"]).withColumn(
        "stem", code_stem(col("id"))
    )
    is_exclusive = F.min("manager_name") == F.max("manager_name")
    named = materialize(
        lookup(
            named,
            named.groupBy("id").agg(is_exclusive.alias("is_sole")),
            ["id"],
            "inner",
        )
    )
    exclusive = (
        named.filter("is_sole")
        .groupBy("label")
        .agg(array(F.min("stem"), F.max("stem")).alias("own_stems"))
    )
    shared = lookup(named.filter(~col("is_sole")), exclusive, ["label"], "inner")
    mismatched = shared.filter(exists("own_stems", lambda stem: stem != col("stem")))
    return (
        mismatched.groupBy("id")
        .agg(is_exclusive.alias("is_sole"))
        .filter(~col("is_sole"))
        .select("id")
    )


def _find_ambiguous_labels(entries: DataFrame) -> DataFrame:
    """Return each ``label`` for which most nodes also appear under other, mutually distinct manager names."""
    aliases = entries.groupBy("node").agg(
        array(F.min("manager_name"), F.max("manager_name")).alias("also_named")
    )
    other_name = get(array_except("also_named", "names"), 0)
    is_ambiguous = count_distinct(other_name) > greatest(
        count_distinct("node") / 2, lit(1)
    )
    labels = (
        lookup(entries, aliases, ["node"], "inner")
        .groupBy("label")
        .agg(is_ambiguous.alias("is_contradicted"))
    )
    return labels.filter("is_contradicted").select("label")


def _cluster_nodes(keyed_entries: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each node with its connected ``component``, ``evidence`` and ``n_trades``."""
    links = materialize(_build_links(keyed_entries, activity))
    evidence = sort_array(collect_set("rule")).alias("evidence")
    trade_counts = count_trades_by_fund(activity).select(
        _code_node("fund_code").alias("node"), "n_trades"
    )
    defaults = {"component": col("node"), "evidence": array(), "n_trades": lit(0)}
    return (
        keyed_entries.select("node", "code")
        .distinct()
        .join(connected_components(links.drop("rule")), "node", "left")
        .join(
            symmetrize_edges(links, "node", "other").groupBy("node").agg(evidence),
            "node",
            "left",
        )
        .join(trade_counts, "node", "left")
        .withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
    )


def _build_links(keyed_entries: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the edges from ``node`` to ``other`` with the ``rule`` that links them, excluding self-loops."""
    named = keyed_entries.dropna(subset="manager_name")
    named = materialize(
        lookup(named, _find_ambiguous_labels(named), ["label"], "left_anti")
    )
    stem_counts = named.groupBy("manager_name").agg(
        count_distinct("stem").alias("n_stems")
    )
    ambiguous_names = materialize(stem_counts.filter(col("n_stems") > 1))

    coded_names = named.dropna(subset="stem").withColumn("name", explode("names"))
    unambiguous_entries = lookup(named, ambiguous_names, ["manager_name"], "left_anti")
    links = [
        _link_to_first(named, ["label"], "label"),
        _link_to_first(coded_names, ["name", "stem"], "similar_code"),
        _link_to_first(unambiguous_entries, ["manager_name"], "manager_name"),
    ]
    if not ambiguous_names.isEmpty():
        links.append(
            _link_by_trades(
                lookup(named, ambiguous_names, ["manager_name"], "left_semi"), activity
            )
        )
    return union_by_name(*links).filter(col("node") != col("other")).distinct()


def _link_to_first(entries: DataFrame, match_key: list[str], rule: str) -> DataFrame:
    node_bounds = entries.groupBy(*match_key).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared_keys = node_bounds.filter(col("other") != col("last"))
    return lookup(entries, shared_keys, match_key, "inner").select(
        "node", "other", lit(rule).alias("rule")
    )


def _link_by_trades(ambiguous_entries: DataFrame, activity: DataFrame) -> DataFrame:
    """Link codes that trade similar stocks. Each code's latest ambiguous name joins its tokens as a blocking key."""
    latest = first_per_key(
        ambiguous_entries, ["code"], [desc("last_seen"), "manager_name"]
    )
    codes = latest.select("code", "node", "manager_name").toDF(
        "fund_code", "owner", "manager_name"
    )
    trades = lookup(
        valid_trades(activity).select("fund_code", "symbol"),
        codes,
        ["fund_code"],
        "inner",
    )
    clusters = cluster_similar_sets(
        materialize(trades.drop("fund_code").distinct()), MIN_TRADE_SIMILARITY
    )
    return clusters.select("owner", "family", lit("trades")).toDF(
        "node", "other", "rule"
    )


def _summarize_managers(resolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each component's canonical entry and totals."""
    sort_order = [
        desc("n_trades"),
        asc_nulls_last("code"),
        desc("last_seen"),
        asc_nulls_last("fund"),
    ]
    canonical = first_per_key(resolved, ["component"], sort_order).select(
        "component", "node", "code", "fund"
    )
    totals = nodes.groupBy("component").agg(
        count("code").alias("n_codes"), F.sum("n_trades").alias("manager_trades")
    )
    return canonical.toDF(
        "component", "manager_id", "canonical_id", "canonical_fund"
    ).join(totals, "component")
