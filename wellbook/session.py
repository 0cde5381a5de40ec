"""Spark session setup with the recommended configuration for these jobs.

The library works with any session, in any time zone and with ANSI mode on or off; the CLI uses the
session built here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 6

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile larger methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A full run generates a few hundred classes, and streaming reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wellbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session-only Spark options, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def concurrent_jobs(
    spark: SparkSession, at_once: int = CONCURRENT_JOBS
) -> Iterator[Callable[..., Future]]:
    """Yield a thread pool submit function that propagates the caller's job group and context.

    On exit, pending calls are cancelled and running calls are awaited.
    """
    pool = ThreadPoolExecutor(at_once)

    def submit(func: Callable, *args) -> Future:
        thread_target = inheritable_thread_target(spark)(func)
        return pool.submit(copy_context().run, thread_target, *args)

    try:
        yield submit
    finally:
        pool.shutdown(cancel_futures=True)
