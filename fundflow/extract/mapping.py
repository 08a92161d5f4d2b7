"""Configuration for mapping index list headers and sectors to warehouse columns and canonical sector names."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from fundflow.schemas import COMPANIES


@dataclass(frozen=True)
class CompanyMapping:
    """Maps source headers to company columns (``headers``) and sectors to canonical names (``synonyms``).

    Both use exact, case-sensitive matching. With ``follow_moved_tables``, a page's table is selected by its headers
    as well as its index (see :mod:`fundflow.extract.locations`); None keeps the existing setting.
    ``a | b`` merges two mappings, with ``b`` taking precedence on conflict.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    synonyms: Mapping[str, str] = field(default_factory=dict)
    follow_moved_tables: bool | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.headers.values()) - set(COMPANIES.columns):
            raise ValueError(
                f"a header can feed {', '.join(COMPANIES.columns)}, but not {sorted(map(str, unknown))}"
            )
        if not isinstance(self.follow_moved_tables, bool | None):
            raise ValueError(
                f"follow_moved_tables must be true or false, not {self.follow_moved_tables!r}"
            )

    def __or__(self, other: CompanyMapping) -> CompanyMapping:
        follow_moved = (
            self.follow_moved_tables
            if other.follow_moved_tables is None
            else other.follow_moved_tables
        )
        return CompanyMapping(
            {**self.headers, **other.headers},
            {**self.synonyms, **other.synonyms},
            follow_moved,
        )

    @classmethod
    def from_json(cls, text: str) -> CompanyMapping:
        """Parse JSON such as ``{"headers": {"Sector [11]": "industry"}, "synonyms": {"Banks": "Finance"}}``."""
        return cls(**json.loads(text))

    @classmethod
    def from_file(cls, path: str) -> CompanyMapping:
        """Load a mapping from a local file using :meth:`from_json`."""
        return cls.from_json(Path(path).read_text(encoding="utf-8"))

    def to_json(self) -> str:
        """Serialize to the format read by :meth:`from_json`. Equal mappings produce identical output."""
        settings = {"headers": dict(self.headers), "synonyms": dict(self.synonyms)}
        if self.follow_moved_tables is not None:
            settings["follow_moved_tables"] = self.follow_moved_tables
        return json.dumps(settings, sort_keys=True)

    def fingerprint(self) -> str:
        """Return a short hash of the mapping's contents."""
        return hashlib.sha256(self.to_json().encode()).hexdigest()[:8]

    def titles(self, column: str) -> list[str]:
        """Return the source headers mapped to a company column."""
        return [title for title, target in self.headers.items() if target == column]


EMPTY_MAPPING = CompanyMapping()
BUILT_IN_MAPPING = CompanyMapping(
    # Source header -> company column.
    headers={
        "Symbol": "symbol",
        "Ticker": "symbol",
        "Security": "name",
        "Company": "name",
        "GICS Sector": "industry",
        "Sector [10]": "industry",
        "GICS Sub-Industry": "sub_industry",
        "Industry [10]": "sub_industry",
    },
    # Source sector name -> canonical warehouse name.
    synonyms={
        "Healthcare": "Health Care",
        "Consumer Cyclical": "Consumer Discretionary",
        "Financials": "Financial Services",
        "Consumer Staples": "Consumer Defensive",
        "Materials": "Basic Materials",
    },
)
