"""Run test modules in parallel, with one Spark session per worker process.

On inputs this small, Spark's runtime is dominated by single-threaded query planning. ``TEST_WORKERS`` sets the
number of processes; set it to 1 to run the tests serially.
"""

from __future__ import annotations

import itertools
import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, as_completed

import pytest
from _pytest.runner import runtestprotocol

_BYTES_PER_WORKER = 7 << 30
_groups: list[list[pytest.Item]] = []


def run_in_parallel(session: pytest.Session) -> bool:
    """Run and report the collected tests in parallel. Return False without running them if they should run serially."""
    config = session.config
    _groups[:] = [
        list(items) for _, items in itertools.groupby(session.items, _get_group_key)
    ]
    n_workers = min(
        int(os.environ.get("TEST_WORKERS", _get_max_workers())), len(_groups)
    )
    if (
        n_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return False
    # Create the base temp directory before forking so that all workers share it.
    config._tmp_path_factory.getbasetemp()
    with ProcessPoolExecutor(
        n_workers, multiprocessing.get_context("fork"), _restart_capture, [config]
    ) as pool:
        largest_first = sorted(
            range(len(_groups)), key=lambda number: -len(_groups[number])
        )
        for future in as_completed(
            pool.submit(_run_group, number) for number in largest_first
        ):
            for serialized_report in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=serialized_report
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True


def _get_max_workers() -> int:
    if "fork" not in multiprocessing.get_all_start_methods():
        return 1
    return min(
        os.cpu_count() // 2,
        os.sysconf("SC_PHYS_PAGES") * os.sysconf("SC_PAGE_SIZE") // _BYTES_PER_WORKER,
    )


def _get_group_key(item: pytest.Item) -> tuple:
    """Return the key that groups tests by module and ``outcomes`` fixture parameter."""
    return item.path, (
        item.callspec.params.get("outcomes") if hasattr(item, "callspec") else None
    )


def _restart_capture(config: pytest.Config) -> None:
    capture_manager = config.pluginmanager.get_plugin("capturemanager")
    capture_manager.stop_global_capturing()
    capture_manager.start_global_capturing()


def _run_group(number: int) -> list[dict]:
    items = _groups[number]
    config = items[0].config
    return [
        config.hook.pytest_report_to_serializable(config=config, report=report)
        for item, next_item in itertools.pairwise([*items, None])
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    ]
