"""Shared ingestion steps that run before a write: extract rows, record rejects and validate constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundflow.extract import activity, constituents, directory
from fundflow.extract.mapping import BUILT_IN_MAPPING, EMPTY_MAPPING, CompanyMapping
from fundflow.operators.sizing import compact_partitions
from fundflow.quality.constraints import violations
from fundflow.schemas import ACTIVITY, COMPANIES, COMPANY_AMENDMENTS, FUNDS, Table
from fundflow.scratch import materialize
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def extract_funds(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Extract funds from the manager pages. Skipped pages are written to ``funds_rejects``."""
    pages = materialize(directory.latest_pages(inputs.manager_pages))
    write_rejects(warehouse, FUNDS, directory.rejects(pages))
    return directory.funds(pages)


def extract_companies(
    inputs: Inputs, warehouse: Warehouse, amendments: CompanyMapping
) -> DataFrame:
    """Extract companies from the index pages using :func:`get_effective_mapping`.

    Skipped pages are written to ``companies_rejects``.
    """
    mapping = get_effective_mapping(warehouse, amendments)
    pages = materialize(
        constituents.latest_pages(inputs.index_pages, inputs.table_sources, mapping)
    )
    write_rejects(warehouse, COMPANIES, constituents.rejects(pages))
    constituents.require_columns(pages)
    return constituents.companies(pages, mapping)


def get_effective_mapping(
    warehouse: Warehouse, amendments: CompanyMapping
) -> CompanyMapping:
    """Return the built-in mapping, overridden first by amendments saved by backfills and then by the caller's."""
    return BUILT_IN_MAPPING | _read_saved_amendments(warehouse) | amendments


def save_amendments(warehouse: Warehouse, amendments: CompanyMapping) -> None:
    """Persist ``amendments`` so that they apply to all future company loads in the warehouse."""
    existing = _read_saved_amendments(warehouse)
    if (merged := existing | amendments) != existing:
        mapping_df = warehouse.spark.range(1, numPartitions=1).select(
            lit(merged.to_json()).alias("mapping")
        )
        warehouse.replace(COMPANY_AMENDMENTS.name, mapping_df)


def _read_saved_amendments(warehouse: Warehouse) -> CompanyMapping:
    if not warehouse.exists(COMPANY_AMENDMENTS.name):
        return EMPTY_MAPPING
    return CompanyMapping.from_json(
        warehouse.read(COMPANY_AMENDMENTS.name).first()["mapping"]
    )


def extract_trades(
    inputs: Inputs,
    warehouse: Warehouse,
    pages_per_side: int,
    funds: DataFrame | None = None,
) -> DataFrame:
    """Extract trades for the funds from :func:`get_funds_to_load`.

    Skipped pages and sections are written to ``activity_rejects``.
    """
    funds = get_funds_to_load(inputs, warehouse, funds)
    pages = materialize(
        activity.latest_pages(
            inputs.activity_pages, funds, pages_per_side=pages_per_side
        )
    )
    write_rejects(warehouse, ACTIVITY, activity.rejects(pages))
    return activity.trades(pages)


def get_funds_to_load(
    inputs: Inputs, warehouse: Warehouse, funds: DataFrame | None = None
) -> DataFrame:
    """Return ``funds`` if provided, otherwise the stored funds. Logs a warning if there are no non-null fund IDs."""
    funds = inputs.stored(FUNDS, warehouse) if funds is None else funds
    if funds.dropna(subset="id").isEmpty():
        log.warning(
            "The directory lists no fund code, so no activity page will be read."
        )
    return funds


def write_rejects(warehouse: Warehouse, table: Table, rejects: DataFrame) -> DataFrame:
    """Write the records skipped while loading ``table`` to ``TABLE_rejects`` and return them."""
    return warehouse.replace(f"{table.name}_rejects", compact_partitions(rejects))


def write_violations(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Write the constraint violations in ``df`` to ``TABLE_violations`` and log a warning if there are any."""
    violations_table = f"{table.name}_violations"
    n_violations = warehouse.replace(violations_table, violations(df, table)).count()
    if n_violations:
        log.warning(
            "%d values break the constraints of %s; see the table %s.",
            n_violations,
            table.name,
            violations_table,
        )


def validate_and_replace(
    warehouse: Warehouse, table: Table, df: DataFrame, token: str | None = None
) -> DataFrame:
    """Report any violations, then overwrite the table with ``df`` regardless. Returns the table as read back."""
    write_violations(warehouse, table, df)
    return warehouse.replace(table.name, df, token)
