"""Helpers for building a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark renders the query plan for its listeners on every AQE update, even if nothing displays it.
    "spark.sql.ui.explainMode": "simple",
    # Isolated sessions use their own class loaders, which forces all generated code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_CONCURRENT_STEPS = 32


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("feedweir").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(step, *args)`, which runs a step in a worker thread so that its Spark jobs run concurrently.

    On exit, waits for all steps before raising the first error, so no writes are still running once it propagates.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:

        def submit(step: Callable[..., Any], *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    with in_background(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
