"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result that several steps reuse is written once. Unlike a cached DataFrame, the written table survives
executor loss and gives Spark accurate size statistics for deciding whether to broadcast it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.files import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def resolve_shared_folder(
    spark: SparkSession, output_dir: str | None = None
) -> Location:
    """Return a folder shared by all executors, trying the checkpoint folder, ``output_dir``, then the warehouse.

    A warehouse on the local file system (Spark's default) is rejected unless Spark runs in local mode.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or output_dir
    )
    folder = Location(spark, configured_dir or spark.conf.get(WAREHOUSE_SETTING))
    if (
        not configured_dir
        and folder.uri.startswith("file:")
        and not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master)
    ):
        raise ValueError(
            f"Executors may not share {folder.path}; set {CHECKPOINT_SETTING} or give --scratch"
        )
    return folder


def create_scratch_folder(
    spark: SparkSession, output_dir: str | None = None
) -> ManagedFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = ManagedFolder(resolve_shared_folder(spark, output_dir), "scratch")
    folder.remove_at_exit()
    return folder


def new_scratch_table_path(spark: SparkSession) -> ManagedFolder:
    """Return a unique table path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return ManagedFolder(_scope.get() or create_scratch_folder(spark), "table")


def _write_and_reload(rows: DataFrame, location: Location) -> DataFrame:
    rows.write.parquet(location.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage."""
    return _write_and_reload(rows, new_scratch_table_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    location = new_scratch_table_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), location)


@contextmanager
def scratch_scope(spark: SparkSession, output_dir: str | None = None) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Results must be saved before the block ends."""
    parent_scope = _scope.get()
    folder = create_scratch_folder(
        spark, parent_scope.path if parent_scope else output_dir
    )
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
