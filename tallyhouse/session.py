"""Helpers for creating a tuned SparkSession and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; results do not depend on these settings.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark only tracks average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load generates several hundred classes; the default codegen cache of 100 forces recompilation every run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing call sites and rendering every AQE plan update is expensive for query plans of this size.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings` overriding the defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run each action in its own thread, so their Spark jobs execute concurrently on the cluster.

    Threads inherit the caller's job group and are cancelled with it. A failure is raised after all actions finish.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
