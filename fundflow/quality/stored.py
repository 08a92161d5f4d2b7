"""Data quality checks for stored tables: duplicates, referential integrity and column skew."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    nullif,
    regexp_replace,
    struct,
    translate,
    when,
)

from fundflow.analytics.dimensions import deduplicate_companies
from fundflow.functions.measures import n_trades, sum_or_zero, total_shares
from fundflow.operators.joins import lookup


def duplicate_trades(activity_df: DataFrame) -> DataFrame:
    """Return funds with duplicate rows, with the surplus rows and shares beyond each row's first occurrence."""
    occurrences = col("count")
    shares = col("share_change")
    fund_totals_df = (
        activity_df.groupBy(*activity_df.columns)
        .count()
        .groupBy("fund_code")
        .agg(
            F.sum(occurrences).alias("n_rows"),
            sum_or_zero(occurrences * shares).alias("total_shares"),
            F.sum(occurrences - 1).alias("surplus_rows"),
            sum_or_zero((occurrences - 1) * shares).alias("surplus_shares"),
        )
    )
    funds_with_duplicates_df = fund_totals_df.filter(col("surplus_rows") > 0)
    return funds_with_duplicates_df.withColumn(
        "surplus_fraction", col("surplus_rows") / col("n_rows")
    )


def company_versions(companies_df: DataFrame) -> DataFrame:
    """Return each symbol's preferred row with its total (``n_copies``) and distinct (``n_versions``) row counts."""
    versions_df = companies_df.groupBy(*companies_df.columns).count()
    counts_df = versions_df.groupBy("symbol").agg(
        F.sum("count").alias("n_copies"), count("*").alias("n_versions")
    )
    return deduplicate_companies(companies_df).join(counts_df, "symbol")


def _normalize_symbol() -> Column:
    """Return the ticker's ASCII letters and digits in upper case, or null if it has none."""
    upper_symbol = translate("symbol", string.ascii_lowercase, string.ascii_uppercase)
    return nullif(regexp_replace(upper_symbol, "[^A-Z0-9]", ""), lit("")).alias("bare")


def unmatched_symbols(activity_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return traded tickers with no company, suggesting a listed ticker if exactly one matches after normalization."""
    listed_df = companies_df.select("symbol").distinct()
    traded_df = (
        activity_df.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(n_trades(), count_distinct("fund_code").alias("n_funds"), total_shares())
    )
    candidates_df = listed_df.groupBy(_normalize_symbol()).agg(
        count("*").alias("n_candidates"),
        when(count("*") == 1, F.min("symbol")).alias("suggested_symbol"),
    )
    unmatched_df = traded_df.join(listed_df, "symbol", "left_anti").select(
        "*", _normalize_symbol()
    )
    return (
        lookup(unmatched_df, candidates_df, ["bare"], costly=True)
        .drop("bare")
        .fillna({"n_candidates": 0})
    )


def profile_table(
    df: DataFrame, table_name: str, references: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each string or integer column, in one scan.

    ``references`` maps a string column to a single-column DataFrame of its allowed values. Rows with any
    other non-null value are counted in ``n_orphans``.
    """
    references = references or {}
    counts_df = _value_counts(df, references)
    is_not_null = col("number").isNotNull() | col("text").isNotNull()
    frequency = when(is_not_null & (col("n") > 0), col("n"))
    most_frequent_first = when(
        frequency.isNotNull(), struct(-frequency, "number", "text")
    )
    orphan_count = sum_or_zero(when(~col("is_allowed"), frequency))
    return counts_df.groupBy(lit(table_name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("n_rows"),
        sum_or_zero(when(~is_not_null, col("n"))).alias("n_nulls"),
        count(frequency).alias("n_distinct"),
        min_by(
            coalesce("text", col("number").cast("string")), most_frequent_first
        ).alias("top_value"),
        coalesce(F.max(frequency), lit(0)).alias("top_count"),
        when(col("column_name").isin(list(references)), orphan_count).alias(
            "n_orphans"
        ),
    )


def _value_counts(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot each column's values into ``number`` or ``text``, with their count ``n`` and an ``is_allowed`` flag."""

    def build_entry(
        column_name: str, number: Column | None = None, text: Column | None = None
    ) -> Column:
        return struct(
            lit(column_name).alias("column_name"),
            lit(number).cast("bigint").alias("number"),
            lit(text).cast("string").alias("text"),
        )

    def unpivot(
        source_df: DataFrame,
        entries: list[Column],
        weight: int,
        is_allowed: bool = False,
    ) -> DataFrame:
        return source_df.select(
            inline(array(*entries)),
            lit(weight).alias("n"),
            lit(is_allowed).alias("is_allowed"),
        )

    value_entries = [
        (
            build_entry(name, text=col(name))
            if dtype == "string"
            else build_entry(name, number=col(name))
        )
        for name, dtype in df.dtypes
    ]
    # Add a zero-count placeholder per column so that an empty table's columns still appear in the report.
    placeholders_df = unpivot(
        df.sparkSession.range(1), [build_entry(name) for name in df.columns], 0
    )
    unpivoted_df = unpivot(df, value_entries, 1).union(placeholders_df)
    for name, allowed_df in references.items():
        unpivoted_df = unpivoted_df.union(
            unpivot(
                allowed_df, [build_entry(name, text=allowed_df[0])], 0, is_allowed=True
            )
        )
    return unpivoted_df.groupBy("column_name", "number", "text").agg(
        F.sum("n").alias("n"), bool_or("is_allowed").alias("is_allowed")
    )


def warehouse_profile(
    activity_df: DataFrame, funds_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Run :func:`profile_table` on all three tables, checking the trades' foreign keys against both dimensions."""
    references = {
        "fund_code": funds_df.select("id"),
        "symbol": companies_df.select("symbol"),
    }
    dimension_profiles_df = profile_table(funds_df, "funds").unionByName(
        profile_table(companies_df, "companies")
    )
    return profile_table(activity_df, "activity", references).unionByName(
        dimension_profiles_df
    )
