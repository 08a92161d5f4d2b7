"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fundflow import filesystem
from fundflow.session import default_settings, is_local

# Once a result is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundflow-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that exists for the lifetime of the application."""
    return filesystem.make_temporary_folder(spark, shared_folder(spark))


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``target_session`` if given.

    This truncates the lineage like ``checkpoint()``. Downstream reads also get column pruning, and the planner
    uses the actual data size instead of an estimate.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = (
        (target_session or spark).read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    )
    _materialized_paths[materialized_df] = scratch_dir
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` was returned directly by :func:`materialize`."""
    return df in _materialized_paths


def release(*tables: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if scratch_dir := _materialized_paths.pop(table, None):
            filesystem.remove_temporary_folder(table.sparkSession, scratch_dir)


@contextmanager
def released_afterwards() -> Iterator[list[DataFrame]]:
    """On exit, release every table this thread materialized in the block, except those added to the yielded list."""
    created, retained = [], []
    token = _materialized_in_scope.set(created)
    try:
        yield retained
    finally:
        _materialized_in_scope.reset(token)
        _materialized_in_scope.get([]).extend(
            table for table in created if table in retained
        )
        release(*(table for table in created if table not in retained))


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with released_afterwards() as retained:
            retained.append(result_df := materialize(compute(*args, **kwargs)))
        return result_df

    return wrapper
