"""Machine learning jobs over stored trades. Predictive jobs write evaluation metrics to ``TABLE_quality``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundflow.extract import directory
from fundflow.models import (
    forecast,
    identities,
    industries,
    recommender,
    styles,
    trade_side,
)
from fundflow.operators.merges import union_by_name
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fund_style_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster funds into eight styles by industry mix and write the cluster profiles to ``fund_styles``."""
    inputs = Inputs(spark, data_dir)
    assignments, clusters = styles.cluster_styles(inputs.activity, inputs.companies)
    Warehouse(spark, warehouse_dir).replace("fund_styles", clusters)
    return assignments


def predict_trade_side(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``trade_sides``: the predicted buy probability for each trade in the latest quarter."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    predictions = warehouse.replace(
        "trade_sides", trade_side.predict_trade_side(inputs.activity, inputs.companies)
    )
    _report_quality(warehouse, "trade_sides", trade_side.held_out_quality(predictions))
    return predictions


def recommend_stocks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``recommendations``: ten stocks that each fund has not traded yet but similar funds have."""
    warehouse = Warehouse(spark, warehouse_dir)
    recommendations, metrics = recommender.recommend_stocks(
        Inputs(spark, data_dir).activity
    )
    _report_quality(warehouse, "recommendations", metrics)
    return warehouse.replace("recommendations", recommendations)


def infer_missing_industry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``inferred_industries``: each traded stock's industry, inferred from the funds that trade it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    predictions = industries.infer_industries(inputs.activity, inputs.companies)
    predictions = warehouse.replace("inferred_industries", predictions)
    _report_quality(
        warehouse, "inferred_industries", industries.held_out_quality(predictions)
    )
    return predictions


def forecast_fund_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``forecasts``: each fund's predicted trade count for the latest quarter."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    forecasts = warehouse.replace(
        "forecasts", forecast.forecast_fund_activity(inputs.activity)
    )
    _report_quality(warehouse, "forecasts", forecast.evaluate_holdout(forecasts))
    return forecasts


def resolve_fund_identities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``fund_identities``: stored funds and entries from all saved pages, resolved to distinct managers."""
    inputs = Inputs(spark, data_dir)
    crawled_entries = directory.entries(directory.all_versions(inputs.manager_pages))
    resolved = identities.resolve_identities(
        union_by_name(inputs.funds, crawled_entries), inputs.activity
    )
    return Warehouse(spark, warehouse_dir).replace("fund_identities", resolved)


def manager_quarterly_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve fund identities, then aggregate each manager's quarterly trading across all its fund codes."""
    resolved = resolve_fund_identities(spark, data_dir, warehouse_dir)
    return identities.manager_quarterly_activity(
        resolved, Inputs(spark, data_dir).activity
    )


def _report_quality(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    log.info(
        "Held-out quality of %s: %s",
        name,
        warehouse.replace(f"{name}_quality", metrics).first().asDict(),
    )
