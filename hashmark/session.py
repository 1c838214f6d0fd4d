"""Helpers for creating a Spark session and running independent jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results don't depend on these settings, so the library works with any caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For each overridden setting: the original value, followed by the active overrides in the order they were applied.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("hashmark").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Contexts in different threads may exit in any order."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_session_setting(spark, key, value))
        yield


@contextmanager
def _override_session_setting(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    token = object()
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        values_by_token = _conf_overrides.setdefault(
            (spark, key), {None: previous_value}
        )
        values_by_token[token] = value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values_by_token[token]
            if len(values_by_token) == 1:
                del _conf_overrides[spark, key]
            spark.conf.set(key, next(reversed(values_by_token.values())))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that a small job doesn't leave the cluster idle.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
