"""Spark session creation, default configuration and concurrent job submission."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wardlens.sources.scratch import CHECKPOINT_SETTING

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

JOB_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one writer open per month partition. Otherwise each task sorts, and spills, all of its output.
    "spark.sql.maxConcurrentOutputFileWriters": "36",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_DEFAULTS`` to the session without overriding values that are already set."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under ``spark-submit``, leave ``master`` unset to use the cluster's master."""
    builder = SparkSession.builder.appName("wardlens").config(
        map={**STARTUP_DEFAULTS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def add_session_options(parser: ArgumentParser) -> None:
    """Add CLI options for the Spark master and the scratch directory used for intermediate tables."""
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not needed under spark-submit"
    )
    parser.add_argument(
        "--scratch",
        help=f"folder that all executors share; default: {CHECKPOINT_SETTING}",
    )


def create_session_from_options(args: Namespace) -> SparkSession:
    """Create a Spark session from the CLI options defined by ``add_session_options``."""
    return build_session(
        args.master, {CHECKPOINT_SETTING: args.scratch} if args.scratch else None
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
