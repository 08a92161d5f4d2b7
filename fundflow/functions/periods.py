"""Calendar quarters encoded as consecutive integers, so the previous quarter is always ``period - 1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, pmod

QUARTERS_PER_YEAR = 4


def has_valid_period() -> Column:
    """Return whether ``year`` and ``quarter`` identify a valid quarter. The result is never null."""
    quarter = col("quarter")
    return (
        col("year").isNotNull()
        & quarter.isNotNull()
        & quarter.between(1, QUARTERS_PER_YEAR)
    )


def period() -> Column:
    """Encode ``year`` and ``quarter`` as a period index."""
    return col("year").cast("bigint") * QUARTERS_PER_YEAR + col("quarter") - 1


def year_and_quarter(period_col: str = "period", prefix: str = "") -> list[Column]:
    """Decode a period index into ``year`` and ``quarter`` columns."""
    return [
        floor(col(period_col) / QUARTERS_PER_YEAR).cast("int").alias(f"{prefix}year"),
        (pmod(col(period_col), QUARTERS_PER_YEAR) + 1)
        .cast("int")
        .alias(f"{prefix}quarter"),
    ]
