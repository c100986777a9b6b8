"""Helpers to create and configure Spark sessions and run independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results do not depend on these settings, so any other Spark session also works.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For steps that sort stays in the scan stage. Rows are over 10x larger in memory than in Parquet,
# so sorting a default 128 MB input split would spill to disk.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Per (session, setting): the original value under the key None, then each active override in order.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("wardlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the current config of `spark`, applying `settings` permanently."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Use only for settings that tune execution.

    Contexts in different threads can overlap without blocking. The most recent active override
    takes precedence, and the original value is restored when the last context exits.
    """
    token = object()
    with _overrides_lock:
        current_conf = spark.conf.getAll
        for name, value in settings.items():
            _overrides.setdefault((spark, name), {None: current_conf.get(name)})[
                token
            ] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                _remove_override(spark, name, token)


def _remove_override(spark: SparkSession, name: str, token: object) -> None:
    values_by_token = _overrides[spark, name]
    del values_by_token[token]
    if (latest_value := next(reversed(values_by_token.values()))) is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, latest_value)
    if len(values_by_token) == 1:
        del _overrides[spark, name]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
