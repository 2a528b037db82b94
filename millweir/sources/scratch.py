"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from millweir.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def _get_run_folder(spark: SparkSession, parent: str) -> str:
    """Get or create this application's folder under ``parent``. It is deleted when the application exits."""
    key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if key not in _run_folders:
            folder = files.ManagedFolder(spark, parent, "millweir")
            folder.remove_at_exit()
            _run_folders[key] = folder.path
        return _run_folders[key]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_run_folder(spark, f"file://{tempfile.gettempdir()}")


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return the job's output folder: ``chosen`` if provided, otherwise a unique path in the shared folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_shared_folder(spark)}/{files.generate_unique_name(job)}"
    )


def new_application_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{files.generate_unique_name(label)}"


def new_temporary_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active :func:`temporary_scope`, falling back to :func:`new_application_path`."""
    scope_path = _scope.get()
    return (
        f"{scope_path}/{files.generate_unique_name(label)}"
        if scope_path
        else new_application_path(spark, label)
    )


@contextmanager
def temporary_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that micro-batches don't leak temporary files."""
    folder = files.ManagedFolder(
        spark, _get_run_folder(spark, get_shared_folder(spark)), "scope"
    )
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once by writing it to the shared folder and reading it back.

    Unlike caching, this survives executor loss. It avoids repeating paid API calls, keeps random IDs
    stable, and truncates the lineage of iterative jobs.
    """
    return write_table(df, new_temporary_path(df.sparkSession, "pinned"))


def materialize_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Call :func:`materialize` on ``df`` and return the result along with the value of ``agg_expr`` over it."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


class IterationCheckpoint:
    """Checkpoint for an iterative job's state. Each iteration replaces the previous one to limit disk usage."""

    def __init__(self) -> None:
        self._current: files.ManagedFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous checkpoint, and then delete that checkpoint."""
        folder = files.ManagedFolder(
            df.sparkSession, new_temporary_path(df.sparkSession, "loop"), "pass"
        )
        materialized_df = write_table(df, folder.path)
        if self._current is not None:
            self._current.remove()
        self._current = folder
        return materialized_df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
