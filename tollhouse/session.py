"""Create and configure a Spark session, and run independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # One build generates several hundred classes. The default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes about a third of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, and trip data is about ten times larger in memory. A low file open cost
# keeps the small files of outlier months from getting their own tasks.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    "spark.sql.files.openCostInBytes": 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

# Per session and shared settings: the reference count, and the ExitStack that restores the previous values.
_shared_contexts: dict[tuple, tuple[int, ExitStack]] = {}
_shared_contexts_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("tollhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the session's SQL settings for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def sharing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Reference-counted ``using_settings`` for concurrent steps: apply on first entry, restore on last exit."""
    key = (spark, *settings.items())
    with _shared_contexts_lock:
        ref_count, exit_stack = _shared_contexts.get(key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(using_settings(spark, settings))
        _shared_contexts[key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _shared_contexts_lock:
            ref_count, _ = _shared_contexts.pop(key)
            if ref_count > 1:
                _shared_contexts[key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap task sizes at ``TASK_SIZE_SETTINGS`` within a ``with`` block, keeping any smaller session values.

    This bounds per-task memory regardless of input size and avoids stragglers that leave other cores idle.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {
        name: str(min(max_bytes, parse_bytes(spark.conf.get(name))))
        for name, max_bytes in TASK_SIZE_SETTINGS.items()
    }
    return sharing_settings(spark, sizes)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one job's stragglers don't leave the cluster idle.

    Returns results in input order. All steps finish before the first error, if any, is raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``step`` to a small number of items, such as services or tables, using ``run_concurrently``."""
    return run_concurrently(spark, *[partial(step, item) for item in items])
