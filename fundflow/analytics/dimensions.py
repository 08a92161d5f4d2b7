"""Enrich trades with fund and company attributes.

Dimension tables may contain duplicate keys with conflicting values. Each is deduplicated to one row per
key before the join, so enrichment never fans out trades. ``costly`` indicates that the input is already
the result of a shuffle; see :func:`fundflow.operators.joins.lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from fundflow.operators.joins import lookup
from fundflow.operators.ranking import first_per_key

UNKNOWN = "Unknown"


def get_fund_names(funds: DataFrame) -> DataFrame:
    """Return one row per ``fund_code``, with its lexicographically smallest name as ``fund``."""
    return (
        funds.dropna(subset="id")
        .groupBy(col("id").alias("fund_code"))
        .agg(F.min("fund").alias("fund"))
    )


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """Keep the first row per symbol by industry, sub-industry and name. Nulls sort last to prefer populated rows."""
    order = [asc_nulls_last(name) for name in ("industry", "sub_industry", "name")]
    return first_per_key(companies, ["symbol"], order)


def get_symbol_industries(companies: DataFrame) -> DataFrame:
    """Return one row per ``symbol`` with a non-null ``industry``, consistent with :func:`deduplicate_companies`."""
    return (
        companies.dropna(subset="industry")
        .groupBy("symbol")
        .agg(F.min("industry").alias("industry"))
    )


def with_fund_name(df: DataFrame, funds: DataFrame, costly: bool = False) -> DataFrame:
    """Add ``fund``, which is null for codes with no name in the fund directory."""
    return lookup(df, get_fund_names(funds), ["fund_code"], costly=costly)


def with_industry(
    df: DataFrame, companies: DataFrame, costly: bool = False
) -> DataFrame:
    """Add ``industry``, defaulting to ``Unknown`` for symbols without one."""
    return lookup(
        df, get_symbol_industries(companies), ["symbol"], costly=costly
    ).fillna({"industry": UNKNOWN})


def with_company(
    df: DataFrame, companies: DataFrame, costly: bool = False
) -> DataFrame:
    """Add a nullable ``company_name``, plus ``industry`` and ``sub_industry``, which default to ``Unknown``."""
    company_dim = deduplicate_companies(companies).withColumnRenamed(
        "name", "company_name"
    )
    return lookup(df, company_dim, ["symbol"], costly=costly).fillna(
        UNKNOWN, ["industry", "sub_industry"]
    )


def enrich_trades(
    activity: DataFrame, funds: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add fund and company attributes to every trade, preserving the original rows and columns."""
    enriched = with_company(with_fund_name(activity, funds), companies)
    return enriched.select(
        *activity.columns, "fund", "company_name", "industry", "sub_industry"
    )
