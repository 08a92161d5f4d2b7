"""Detect conflicts between index constituent lists and changes to those lists over time.

Every function takes pages as parsed by :mod:`fundflow.extract.constituents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from fundflow.extract import constituents
from fundflow.extract.mapping import BUILT_IN_MAPPING, CompanyMapping
from fundflow.schemas import FETCH_ORDER


def distinct_industries(
    pages_df: DataFrame, mapping: CompanyMapping = BUILT_IN_MAPPING
) -> DataFrame:
    """Return the normalized industries of a company load, with their company counts and source spellings."""
    deduplicated_df = constituents.deduplicate_by_precedence(pages_df).withColumn(
        "spelling", col("industry")
    )
    return (
        constituents.normalize_industries(deduplicated_df, mapping)
        .groupBy("industry")
        .agg(
            count("*").alias("n_companies"),
            sort_array(collect_set("spelling")).alias("spellings"),
        )
    )


def constituent_conflicts(
    pages_df: DataFrame, mapping: CompanyMapping = BUILT_IN_MAPPING
) -> DataFrame:
    """Return symbols with multiple industries after normalizing synonyms, with the list and industry the load keeps."""
    companies_df = constituents.normalize_industries(
        constituents.extract_company_rows(pages_df).dropna(subset="symbol"), mapping
    )
    precedence = struct(*constituents.PRECEDENCE_COLUMNS)
    symbols_df = companies_df.groupBy("symbol").agg(
        sort_array(collect_set("industry")).alias("industries"),
        count("*").alias("n_rows"),
        size(collect_set("list_name")).cast("bigint").alias("n_lists"),
        min_by("list_name", precedence).alias("kept_list"),
        min_by("industry", precedence).alias("kept_industry"),
    )
    return symbols_df.filter(size("industries") > 1)


def index_membership_changes(page_versions_df: DataFrame) -> DataFrame:
    """Return symbols that ``joined`` or ``left`` a list between the first and last fetch of its pages.

    Fetches without symbols, such as maintenance notices, carry no membership information and are ignored.
    """
    listings_df = page_versions_df.withColumn(
        "symbols", array_compact(array_distinct(constituents.column_values("symbol")))
    )
    fetch_order = when(size("symbols") > 0, struct(*FETCH_ORDER))
    first_and_last_symbols = array(
        min_by("symbols", fetch_order), max_by("symbols", fetch_order)
    )
    members_df = (
        listings_df.groupBy(*constituents.PAGE_KEY)
        .agg(first_and_last_symbols.alias("ends"))
        .select("list_name", posexplode("ends").alias("end", "symbols"))
        .select(
            "list_name",
            explode("symbols").alias("symbol"),
            (col("end") == 0).alias("at_opening"),
        )
    )
    change_type = when(bool_and("at_opening"), "left").when(
        ~bool_or("at_opening"), "joined"
    )
    return (
        members_df.groupBy("list_name", "symbol")
        .agg(change_type.alias("movement"))
        .dropna(subset="movement")
    )
