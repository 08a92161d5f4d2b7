"""Discovery of runnable jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundflow.plans import (
    audits,
    databases,
    exports,
    extracts,
    imports,
    learning,
    loads,
    refresh,
    reports,
    resumable,
    streams,
    updates,
)

_WRITE_MODULES = (loads, resumable, updates, refresh, imports, exports, databases)
_JOB_MODULES = (*_WRITE_MODULES, extracts, audits, reports, learning, streams)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name, in definition order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
