"""Reference definitions of each job's output in plain DuckDB SQL.

The ``sql`` folders next to the code contain one query per result. The queries favor clarity over scalability
and are never run by a job: they document the results, and the tests validate job output against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)


def list_definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by result name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, including the definition's dependencies as CTEs."""
    files, statements = list_definition_files(), {}

    def add_cte(cte_name: str) -> None:
        query = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(query))):
            add_cte(dependency)
        statements.setdefault(cte_name, query)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
