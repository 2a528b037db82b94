"""SparkSession creation and session-level utilities."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from millweir.sources import files, scratch

T = TypeVar("T")

# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
STORAGE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Make the variant parser keep the last value of a duplicate key instead of failing.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = {
    **STORAGE_SETTINGS,
    **VARIANT_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Share the codegen cache between streams and jobs to avoid recompiling on every micro-batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def build_session(
    app_name: str = "millweir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def has_settings(spark: SparkSession, settings: Mapping[str, str]) -> bool:
    """Return whether the session configuration matches all the given settings."""
    return all(spark.conf.get(key, None) == value for key, value in settings.items())


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with the given settings overridden. The clone has its own temporary views and functions."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python tasks can import it on executors where it isn't installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = scratch.new_application_path(spark, package_dir.name) + ".zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions in up to ``at_once`` threads to improve cluster utilization.

    The threads inherit the caller's job group, so cancelling the caller cancels their jobs too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
