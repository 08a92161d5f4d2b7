"""Archive of saved crawls with deduplicated page bodies.

``archived_bodies`` stores bodies keyed by feed, URL and SHA-256 digest. ``archived_fetches`` stores the metadata
of each fetch and references its body by digest. Both tables are append-only, and bodies are written first, so an
interrupted run never leaves a fetch without its body.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, octet_length, sha2, unhex

from fundflow.operators.joins import even_join, lookup
from fundflow.operators.merges import union_by_name
from fundflow.schemas import Table
from fundflow.scratch import materialize
from fundflow.sources.warehouse import Warehouse

BODIES = "archived_bodies"
FETCHES = "archived_fetches"

_BODY_KEY = ["feed", "url", "body"]


class ArchiveError(RuntimeError):
    """Raised when a fetch read back from the archive does not match its source."""


class PageArchive:
    """A page archive stored in ``warehouse``. Feeds are passed as a mapping of table name to DataFrame."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def bodies(self) -> DataFrame:
        """Archived bodies, with columns ``feed``, ``url``, ``body`` (the digest), ``n_bytes`` and ``html``."""
        return self.warehouse.read(BODIES)

    @property
    def fetches(self) -> DataFrame:
        """Archived fetches, with all feed columns except ``html``, plus ``feed``, ``body`` and ``n_bytes``."""
        return self.warehouse.read(FETCHES)

    def folders(self) -> list[str]:
        """Return the directories of the fetches table, or an empty list if nothing has been archived."""
        return self.warehouse.folders(FETCHES)

    def add(self, feeds: Mapping[str, DataFrame]) -> None:
        """Append the bodies and fetches in ``feeds`` that are not already archived."""
        body_columns = {
            "body": unhex(sha2("html", 256)),
            "n_bytes": octet_length("html").cast("bigint"),
        }
        pages_df = _union_feeds(feeds).withColumns(body_columns)
        self._add_missing(
            BODIES,
            pages_df.dropna(subset="html").select(*_BODY_KEY, "n_bytes", "html"),
            _BODY_KEY,
        )
        self._add_missing(FETCHES, pages_df.drop("html"), ["feed", "fetch_id"])

    def read(self, feed: Table) -> DataFrame:
        """Return one row per archived fetch of ``feed``, with its original columns restored."""
        fetches_df, bodies_df = (
            df.filter(col("feed") == feed.name) for df in (self.fetches, self.bodies)
        )
        # Both sides are plain scans, so Spark can split a skewed partition when many fetches share one body.
        return feed.conform(
            even_join(fetches_df, bodies_df.drop("n_bytes"), _BODY_KEY, "left")
        )

    def verify(self, feeds: Mapping[str, DataFrame]) -> None:
        """Raise :class:`ArchiveError` unless every fetch in ``feeds`` can be restored unchanged.

        Bodies are read back and compared using a second, independent digest to avoid shuffling the HTML.
        """
        expected_df = _union_feeds(feeds).withColumn("html", md5("html")).distinct()
        digests_df = materialize(
            self.bodies.select(*_BODY_KEY, md5("html").alias("html"))
        )
        if n_mismatched := expected_df.subtract(
            lookup(self.fetches, digests_df, _BODY_KEY).select(*expected_df.columns)
        ).count():
            raise ArchiveError(
                f"{n_mismatched} fetches differ from those archived under the same id"
            )

    def _add_missing(self, name: str, df: DataFrame, key_columns: list[str]) -> None:
        df = df.dropDuplicates(key_columns)
        if self.warehouse.exists(name):
            df = materialize(
                even_join(
                    df, self.warehouse.read(name), key_columns, "left_anti"
                ).select(*df.columns)
            )
            if df.isEmpty():
                return
        self.warehouse.append(name, df)


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(df.withColumn("feed", lit(name)) for name, df in feeds.items())
    )
