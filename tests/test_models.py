"""Tests for the ML models: quality on held-out data, absence of data leakage, and handling of tiny inputs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, when

from fundflow.definitions import build_definition_sql
from fundflow.models import forecast, industries, recommender, styles, trade_side
from fundflow.plans import learning
from fundflow.schemas import ACTIVITY, COMPANIES
from fundflow.sources.tables import Inputs
from tests.awkward import write_awkward_inputs
from tests.support import (
    directory_page,
    create_table_df,
    html_table,
    manager_fetch,
    collect_sorted,
    run_sql,
    trade,
    write_inputs,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def trades(sample) -> pd.DataFrame:
    """Return the sample's valid trades, left-joined with each symbol's known industry."""
    valid_pdf, industries_pdf = (
        run_sql(build_definition_sql(name), sample).to_pandas()
        for name in ("valid_trades", "symbol_industries")
    )
    return valid_pdf.merge(industries_pdf, how="left")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> Inputs:
    """Return edge-case inputs whose latest quarter is Q4 2023."""
    return Inputs(spark, write_awkward_inputs(tmp_path_factory.mktemp("awkward")))


def collect_by_fund(df) -> pd.DataFrame:
    return df.toPandas().set_index("fund_code").sort_index()


def assert_same_numbers(left_df, right_df):
    assert collect_sorted(left_df) == [
        pytest.approx(row, abs=1e-6) for row in collect_sorted(right_df)
    ]
    assert not left_df.isEmpty()


def test_style_clusters_are_compact_with_correct_centroids(
    spark, warehouse, sample, trades
):
    clusters = collect_by_fund(
        learning.fund_style_clusters(spark, sample, warehouse.root)
    )
    shares = trades.fillna("Unknown").pivot_table(
        "traded", "fund_code", "known_industry", "sum", fill_value=0
    )
    profiles = shares.div(shares.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(centroids.index) == list(range(8))
    assert clusters.top_industry.equals(shares.idxmax(axis=1))
    assert clusters.distance.values == pytest.approx(
        distances[np.arange(len(clusters)), clusters.cluster]
    )
    assert (distances.argmin(axis=1) == clusters.cluster).mean() >= 0.95
    assert (clusters.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    stored_styles = warehouse.read("fund_styles").toPandas()
    assert stored_styles.pivot_table(
        "mean_fraction", "cluster", "industry"
    ).values == pytest.approx(centroids.values)
    assert (
        dict(zip(stored_styles.cluster, stored_styles.n_funds))
        == clusters.cluster.value_counts().to_dict()
    )


@pytest.mark.parametrize("k_means_collapses", [False, True])
def test_cluster_count_matches_distinct_profile_count(
    spark, monkeypatch, k_means_collapses
):
    if k_means_collapses:
        monkeypatch.setattr(
            styles,
            "_k_means",
            lambda profiles, k: profiles.withColumn("cluster", lit(2)),
        )
    rows = [
        trade(f"F{n}", symbol, 1 + n % 3 * (symbol == "A"))
        for n in range(12)
        for symbol in "AB"
    ]
    companies_df = create_table_df(spark, COMPANIES, [("A", "A", "Energy", None)])
    funds_df, _ = styles.cluster_styles(
        create_table_df(spark, ACTIVITY, rows), companies_df
    )
    assert [n for _, n in funds_df.groupBy("cluster").count().collect()] == [4, 4, 4]
    assert funds_df.agg(F.max("distance")).first()[0] < 1e-12


def test_style_clustering_handles_high_industry_cardinality(spark):
    companies_df = create_table_df(
        spark,
        COMPANIES,
        [(f"S{n}", None, f"Industry {n}", None) for n in range(12_000)],
    )
    rows = [
        trade(f"F{n % 2}{suffix}", f"S{n}") for n in range(12_000) for suffix in "ab"
    ]
    funds_df, centroids_df = styles.cluster_styles(
        create_table_df(spark, ACTIVITY, rows), companies_df, k=2
    )
    members_df = (
        funds_df.groupBy("cluster")
        .agg(sort_array(collect_list("fund_code")))
        .drop("cluster")
    )
    assert (
        collect_sorted(members_df) == [(["F0a", "F0b"],), (["F1a", "F1b"],)]
        and centroids_df.count() == 12_000
    )


def test_trade_side_predictions_beat_random_baseline(spark, warehouse, sample, trades):
    predictions = learning.predict_trade_side(spark, sample, warehouse.root).toPandas()
    latest_totals = (
        trades[trades.period == trades.period.max()]
        .groupby(["fund_code", "symbol"])[["bought", "sold"]]
        .sum()
    )
    expected = (latest_totals.bought > latest_totals.sold)[
        latest_totals.bought != latest_totals.sold
    ]
    assert (
        predictions.set_index(["fund_code", "symbol"])
        .is_buy.sort_index()
        .equals(expected)
    )

    buy_scores, sell_scores = (
        predictions.buy_probability[predictions.is_buy == side].values
        for side in (True, False)
    )
    auc = (1 + np.sign(buy_scores[:, None] - sell_scores).mean()) / 2
    assert auc > 0.65 and predictions.buy_probability.between(0, 1).all()
    assert warehouse.read(
        "trade_sides_quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_trade_side_model(awkward):
    is_test = (col("year") == 2023) & (col("quarter") == 4)
    flipped_df = awkward.activity.where(is_test).replace(
        {"buy": "sell", "sell": "buy"}, subset=["transaction_type"]
    )
    altered_df = awkward.activity.where(~is_test).union(flipped_df)
    assert_same_numbers(
        *(
            trade_side.predict_trade_side(df, awkward.companies).drop("is_buy")
            for df in (awkward.activity, altered_df)
        )
    )


def test_forecasts_beat_historical_mean_baseline(spark, warehouse, sample, trades):
    forecasts = collect_by_fund(
        learning.forecast_fund_activity(spark, sample, warehouse.root)
    )
    test_period = trades.period.max()
    train_periods = trades[trades.period < test_period].groupby("fund_code").period
    actual = (
        trades[trades.period == test_period]
        .fund_code.value_counts()
        .reindex(train_periods.size().index, fill_value=0)
    )
    assert forecasts.actual_trades.equals(actual)
    assert forecasts.baseline_trades.values == pytest.approx(
        (train_periods.size() / (test_period - train_periods.min())).values
    )

    errors = [
        (forecasts[column] - actual).abs().mean()
        for column in ("forecast_trades", "baseline_trades")
    ]
    assert errors[0] < 0.85 * errors[1] and (forecasts.forecast_trades >= 0).all()
    assert warehouse.read("forecasts_quality").first() == pytest.approx(
        (len(forecasts), *errors)
    )


def test_holdout_trades_do_not_leak_into_forecast(awkward):
    augmented_df = awkward.activity.union(
        awkward.activity.where("year = 2023 AND quarter = 4")
    )
    assert_same_numbers(
        *(
            forecast.forecast_fund_activity(df).drop("actual_trades")
            for df in (awkward.activity, augmented_df)
        )
    )


def test_recommendations_are_unseen_and_match_or_beat_popularity_baseline(
    spark, warehouse, sample, trades
):
    recommendations = learning.recommend_stocks(
        spark, sample, warehouse.root
    ).toPandas()
    is_history = trades.period <= trades.period.max() - 4
    history, holdout = (
        split.groupby("fund_code").symbol.agg(set)
        for split in (trades[is_history], trades[~is_history])
    )
    popularity = (
        trades[is_history]
        .groupby("symbol")
        .fund_code.nunique()
        .sort_values(ascending=False, kind="stable")
    )

    baseline_hits = 0
    for fund, seen_symbols in history.items():
        fund_recs = recommendations[recommendations.fund_code == fund].sort_values(
            ["score", "symbol"], ascending=[False, True]
        )
        assert list(fund_recs.pick_rank) == list(range(1, 11))
        assert len(set(fund_recs.symbol) & set(popularity.index) - seen_symbols) == 10
        assert list(fund_recs.hit) == [
            symbol in holdout.get(fund, ()) for symbol in fund_recs.symbol
        ]
        baseline_hits += len(
            set(popularity.drop(seen_symbols).index[:10]) & holdout.get(fund, set())
        )
    assert warehouse.read("recommendations_quality").first() == (
        10 * len(history),
        recommendations.hit.sum(),
        baseline_hits,
    )
    assert recommendations.hit.sum() >= baseline_hits >= 50
    assert recommendations.groupby("symbol").score.nunique().max() > 1


def test_holdout_year_does_not_leak_into_recommendations(awkward, monkeypatch):
    monkeypatch.setattr(recommender, "PLACES_PER_TASK", 4)
    altered_df = awkward.activity.withColumn(
        "symbol", when(col("year") == 2023, "ZQ").otherwise(col("symbol"))
    )
    assert_same_numbers(
        *(
            recommender.recommend_stocks(df)[0].drop("hit")
            for df in (awkward.activity, altered_df)
        )
    )


def test_recommends_remaining_stock_when_fund_has_traded_all_others(
    strained, monkeypatch
):
    monkeypatch.setattr(recommender, "PLACES_PER_TASK", 4)
    rows = [trade("ALL", f"S{n}", year=2020) for n in range(30)] + [
        trade("ONE", "Z", year=2020),
        trade("ALL", "Z"),
    ]
    recommendations_df, _ = recommender.recommend_stocks(
        create_table_df(strained, ACTIVITY, rows)
    )
    assert collect_sorted(
        recommendations_df.where("fund_code = 'ALL'").drop("score")
    ) == [("ALL", "Z", 1, True)]
    assert recommendations_df.count() == 11


def test_industry_inference_beats_majority_class_baseline(
    spark, warehouse, sample, trades
):
    predictions = learning.infer_missing_industry(
        spark, sample, warehouse.root
    ).toPandas()
    labelled = predictions.dropna(subset="known_industry")
    assert sorted(predictions.symbol) == sorted(set(trades.symbol))
    assert (
        set(predictions.predicted_industry) <= set(labelled.known_industry)
        and predictions.confidence.between(0, 1).all()
    )

    accuracy = (labelled.known_industry == labelled.predicted_industry).mean()
    baseline_accuracy = labelled.known_industry.value_counts(normalize=True).max()
    assert accuracy > 2 * baseline_accuracy
    metrics = warehouse.read("inferred_industries_quality").first()
    assert metrics == pytest.approx((len(labelled), accuracy, baseline_accuracy))


@pytest.mark.parametrize("symbol", ["A", "D", "E"])
def test_own_label_does_not_leak_into_industry_prediction(spark, symbol):
    activity_df = create_table_df(
        spark,
        ACTIVITY,
        [trade(fund, s) for fund in ("ABC", "ACD", "BD", "E", "AX") for s in fund],
    )
    labels = {"A": "Energy", "B": "Mining", "C": "Mining", "D": "Alone", "E": "Energy"}
    companies_df = create_table_df(
        spark, COMPANIES, [(s, s, industry, None) for s, industry in labels.items()]
    )
    is_target = col("symbol") == symbol
    assert_same_numbers(
        *(
            industries.infer_industries(activity_df, labelled_df)
            .where(is_target)
            .drop("known_industry")
            for labelled_df in (companies_df, companies_df.where(~is_target))
        )
    )


@pytest.mark.parametrize("n_trades", [0, 1, 3])
@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (learning.fund_style_clusters, {1: 1, 3: 1}),
        (learning.predict_trade_side, {1: 1, 3: 1}),
        (learning.forecast_fund_activity, {3: 1}),
        (learning.recommend_stocks, {}),
        (learning.infer_missing_industry, {1: 1, 3: 1}),
    ],
)
def test_models_handle_empty_and_tiny_inputs(spark, tmp_path, job, n_rows, n_trades):
    data_dir = write_inputs(
        tmp_path, activity=[trade("AL", "A", quarter=1 + n) for n in range(n_trades)]
    )
    rows = collect_sorted(job(spark, data_dir))
    assert len(rows) == n_rows.get(n_trades, 0)
    assert job is learning.infer_missing_industry or all(
        0 <= row[-1] <= 1 for row in rows
    )


def test_entity_resolution_links_matches_and_separates_managers_with_same_name(
    spark, tmp_path
):
    # Synthetic managers. Each inner list holds one manager's listings over time.
    managers = [
        [
            ("EO1", "Eva Oak - Elm Capital"),
            ("EO1", "Eva Oak - Yew Partners"),
            (None, "ÉVA OAK, Fir Trust (closed)"),
        ],
        [
            ("BA2", "Bo Ash - Pine Trust"),
            ("BA2b", "Pine Trust LLC"),
            ("X9", "Bo Ash, Pine Trust Ltd"),
        ],
        [("CY3", "Cy Bay - Fig Capital"), ("Q7", "Cy Bay - Nut Advisers")],
        [("Z5", "Cy Bay - Other Partners")],
        [("eo1", "Someone Else")],
        [("N1", "n/a")],
        [("N2", "n/a"), ("N2", None)],
    ]
    entries = [entry for manager in managers for entry in manager]
    page = directory_page(entries.pop(1)) + html_table((entries.pop(1)[1], "$1", "1"))
    symbols_by_code = {"CY3": "ABC", "Q7": "ABCD", "Z5": "DEF", "EO1": "A"}
    activity = [
        trade(code, symbol)
        for code, symbols in symbols_by_code.items()
        for symbol in symbols
    ]
    data_dir = write_inputs(
        tmp_path,
        funds=entries * 2,
        manager_pages=[manager_fetch(page)],
        activity=activity,
    )

    identities = learning.resolve_fund_identities(spark, data_dir).collect()
    groups = [
        {(r.id, r.fund) for r in identities if r.manager_id == row.manager_id}
        for row in identities
    ]
    assert len(identities) == sum(map(len, managers))
    assert set(map(frozenset, groups)) == set(map(frozenset, managers))
    by_code = {row.id: row for row in identities}
    assert by_code["CY3"][3:] == (
        "Q7",
        "Cy Bay - Nut Advisers",
        ["trades"],
        2,
        3,
        7,
        False,
    )
    assert by_code[None][3:] == (
        "EO1",
        "Eva Oak - Yew Partners",
        ["manager_name"],
        1,
        0,
        1,
        False,
    )
    assert by_code["BA2"].evidence == ["label", "similar_code"]


def test_placeholder_code_or_label_does_not_merge_managers(spark, warehouse, tmp_path):
    funds = [
        row
        for n in range(30)
        for row in [(f"M{n}", f"Oak{n}"), ("TBD", f"Oak{n}"), (f"M{n}", "Closed")]
    ]
    data_dir = write_inputs(
        tmp_path,
        funds=[*funds, (None, None)],
        activity=[trade(code, "A") for code, _ in funds],
    )
    history_df = learning.manager_quarterly_activity(spark, data_dir, warehouse.root)
    assert sorted(n for (n,) in collect_sorted(history_df.select("n_trades"))) == [
        2
    ] * 30 + [30]
    placeholders_df = (
        warehouse.read("fund_identities")
        .where("is_filler_id")
        .select("fund", "canonical_id")
    )
    assert collect_sorted(placeholders_df) == sorted(
        (f"Oak{n}", f"M{n}") for n in range(30)
    )


def test_entity_resolution_handles_many_codes_per_manager_and_shared_placeholders(
    spark, tmp_path
):
    # Synthetic managers. Neither "Wound up" nor the ZZ-prefixed codes are recognizable as placeholders by text alone.
    managers = [
        [(f"/branch{n}/AL1", "Ann Alder - Alder Trust") for n in range(21)],
        [(f"BI{n}", "Bo Birch - Birch Trust") for n in range(200)],
    ]
    for group_size in (2, 40):
        names = [f"{group_size}x{n}" for n in range(group_size)]
        managers += [[(f"C{name}", "Closed fund")] for name in names]
        managers += [
            [(f"W{name}", f"Elm{name}"), (f"W{name}", f"Wound up {group_size}")]
            for name in names
        ]
        managers += [
            [(f"S{name}", f"Yew{name}"), (f"ZZ{group_size}", f"Yew{name}")]
            for name in names
        ]
    entries_by_manager = defaultdict(set)
    for row in learning.resolve_fund_identities(
        spark, write_inputs(tmp_path, funds=sum(managers, []))
    ).collect():
        entries_by_manager[row.manager_id].add((row.id, row.fund))
    assert set(map(frozenset, entries_by_manager.values())) == set(
        map(frozenset, managers)
    )


def test_trades_disambiguate_many_managers_with_same_name(spark, tmp_path):
    funds = [(f"N{n}", f"Jo Pine - Firm{n}") for n in range(30)]
    activity = [
        trade(f"N{n}", f"S{n // 2}-{stock}") for n in range(30) for stock in range(3)
    ]
    identities_df = learning.resolve_fund_identities(
        spark, write_inputs(tmp_path, funds=funds, activity=activity)
    )
    assert collect_sorted(identities_df.select("id", "canonical_id")) == sorted(
        (f"N{n}", f"N{n - n % 2}") for n in range(30)
    )


def test_manager_activity_is_aggregated_across_fund_codes(spark, tmp_path):
    activity = [
        trade("AL1", "A", 5),
        trade("AL1b", "B", 2, "sell"),
        trade("UNLISTED", "A", 1),
        trade(None, "A"),
    ]
    funds = [
        ("AL1", "Alder Trust"),
        ("AL1", "Alder Trust II"),
        ("AL1b", "Alder Partners"),
    ]
    data_dir = write_inputs(tmp_path, funds=funds, activity=activity)
    assert collect_sorted(learning.manager_quarterly_activity(spark, data_dir)) == [
        ("code:AL1", "Alder Trust", 2023, 1, 2, 5, 2, 2),
        ("code:UNLISTED", None, 2023, 1, 1, 1, 0, 1),
    ]
