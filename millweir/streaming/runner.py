"""Start streaming queries that process each micro-batch with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millweir.operators.joins import MAX_PUSHED_KEYS
from millweir.session import STORAGE_SETTINGS
from millweir.sources.scratch import temporary_scope

# For IN lists above this threshold, only the min and max keys are checked against Parquet statistics.
_BATCH_SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_KEYS),
}


@dataclass(frozen=True)
class JobFolders:
    """A job's output directories. ``state`` holds the checkpoint and any other state needed for a restart.

    The three must be kept together, because the outputs track which of that checkpoint's batches are committed.
    """

    results: str
    dead_letters: str
    state: str

    @classmethod
    def under(cls, root: str) -> JobFolders:
        """Return the default directory layout under ``root``."""
        return cls(f"{root}/results", f"{root}/dead_letters", f"{root}/state")


def start_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folders: JobFolders,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn(batch_df, batch_id)`` every ``trigger_interval``, e.g. ``"20 seconds"``.

    Without an interval, the query processes all available data and stops. After a failure, the incomplete
    batch is retried with the same ID, so ``batch_fn`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each streaming query runs in a cloned session, so these settings do not affect other jobs.
        for key, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        with temporary_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{folders.state}/checkpoint"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
