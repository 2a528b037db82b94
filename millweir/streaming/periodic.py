"""Enrich events from periodic snapshots of a lookup file.

An event uses the timer tick of its own period. If the tick comes after the event, the event is buffered, because any
version uploaded before the tick still applies. The clock is driven by the stream's timestamps, and each tick's version
is pinned when the clock passes it. Results are thus independent of batch boundaries, and a replay matches the live run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millweir.functions.times import MICROS_PER_SECOND, MINUTE, floor_time, shift_time
from millweir.operators.joins import lookup_join
from millweir.operators.lookups import with_merged_record, with_version_as_of
from millweir.operators.timer import Timer
from millweir.session import run_concurrently
from millweir.sources.tables import Schema
from millweir.streaming.enrichment import EnrichFn, MessageRouter
from millweir.streaming.file_lookups import EVENT_WINDOW_S, FileLookup
from millweir.streaming.runner import JobFolders, start_batches
from millweir.streaming.snapshots import SnapshotStore
from millweir.streaming.state_log import StateLog

_TICK_SCHEMA = "tick_ts timestamp, upload_id bigint"


@dataclass(frozen=True)
class PeriodicSnapshot(FileLookup):
    """Enrich each event window from the snapshot at its period's tick. The latest ``publish_ts`` drives the clock."""

    period_s: int = MINUTE
    window_s: int = EVENT_WINDOW_S

    def open(self, spark: SparkSession, state_dir: str) -> EnrichFn:
        tick_state = TickState(self, state_dir)
        return lambda events, batch_id: tick_state.release(
            events, batch_id, events.select("publish_ts")
        )


class TickState:
    """Job state persisted under ``state_dir``: snapshots, the lookup version of each tick, and buffered events."""

    def __init__(self, policy: PeriodicSnapshot, state_dir: str):
        self._policy = policy
        self._snapshots = SnapshotStore(policy.source, state_dir, policy.fields)
        self._ticks = StateLog(f"{state_dir}/ticks")
        self._held = StateLog(f"{state_dir}/held", keep=self._of_last_batch)

    def release(
        self, events: DataFrame, batch_id: int, timestamps: DataFrame
    ) -> DataFrame:
        """Advance the clock to the latest of ``timestamps``, enrich the events that are due, and buffer the rest.

        Both new and previously buffered events are considered. An event is due at its tick. If its period has no
        tick, it is due at the end of the period and results in a lookup miss.
        """
        spark = events.sparkSession
        versions = self._policy.source.versions(spark)
        tasks = [
            lambda: Timer.starting_with(versions, self._policy.period_s),
            lambda: self._clock(timestamps),
        ]
        timer, (earliest_micros, now_micros, is_logged) = run_concurrently(spark, tasks)

        buffered_df = (
            self._held.read(spark, events.schema)
            .where(F.col("batch_id") == batch_id - 1)
            .drop("batch_id")
        )
        scheduled_df = self._timed(events.unionByName(buffered_df), timer)
        is_due = F.unix_micros("due_ts") <= F.lit(now_micros).cast("bigint")
        new_ticks_df = timer.ticks_between(spark, earliest_micros, now_micros).where(
            ~is_logged
        )
        writes = [
            lambda: self._ticks.append_once(
                with_version_as_of(new_ticks_df, "tick_ts", versions), batch_id
            ),
            lambda: self._held.append_once(
                scheduled_df.where(~is_due.eqNullSafe(True)).select(events.columns),
                batch_id,
            ),
        ]
        run_concurrently(spark, writes)
        ticks_df = self._ticks.read(spark, _TICK_SCHEMA).drop("batch_id")
        due_df = scheduled_df.where(is_due)
        return self._snapshots.enrich(
            lookup_join(due_df, ticks_df, ["tick_ts"]), unversioned=due_df
        )

    def pending(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return the buffered events that are not yet due."""
        return self._of_last_batch(self._held.read(spark, schema)).drop("batch_id")

    def preview(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Enrich the :meth:`pending` events, assuming no new version is uploaded before their tick."""
        versions = self._policy.source.versions(spark)
        scheduled_df = self._timed(
            self.pending(spark, schema),
            Timer.starting_with(versions, self._policy.period_s),
        )
        return self._snapshots.enrich(
            with_version_as_of(scheduled_df, "tick_ts", versions)
        )

    def _of_last_batch(self, buffered_df: DataFrame) -> DataFrame:
        """Filter to the latest batch. Each batch stores the full buffer, which is at most one period of events."""
        return buffered_df.where(
            F.col("batch_id") == F.lit(self._held.last_batch(buffered_df.sparkSession))
        )

    def _timed(self, events: DataFrame, timer: Timer) -> DataFrame:
        window_start = floor_time("publish_ts", self._policy.window_s)
        tick_ts = timer.tick_for(window_start)
        period_end = shift_time(
            floor_time(window_start, timer.period_s), timer.period_s * MICROS_PER_SECOND
        )
        due_ts = F.coalesce(tick_ts, period_end)
        return events.withColumns(
            {"window_start": window_start, "tick_ts": tick_ts, "due_ts": due_ts}
        )

    def _clock(self, timestamps: DataFrame) -> tuple[int | None, int | None, Column]:
        """Return the earliest and latest known times in microseconds, and a predicate for logged ``tick_ts`` values.

        Future timestamps are ignored so that one producer's clock skew cannot fire ticks early.
        """
        ticks_df = self._ticks.read(timestamps.sparkSession, _TICK_SCHEMA).select(
            F.col("tick_ts").alias("time"), "tick_ts"
        )
        past_df = timestamps.toDF("time").where(F.col("time") <= F.current_timestamp())
        bounds = (
            F.unix_micros(agg_fn(col_name))
            for col_name in ("time", "tick_ts")
            for agg_fn in (F.min, F.max)
        )
        earliest, now, min_tick, max_tick = (
            past_df.unionByName(ticks_df, allowMissingColumns=True).agg(*bounds).first()
        )
        return (
            earliest,
            now,
            (
                F.lit(False)
                if min_tick is None
                else F.unix_micros("tick_ts").between(min_tick, max_tick)
            ),
        )


def start_hold_and_merge(
    messages: DataFrame,
    policy: PeriodicSnapshot,
    folders: JobFolders,
    target_field: str = "user_name",
    payload_fields: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that buffers each message until its tick, then writes it merged with its lookup entry.

    ``arrival_ts`` drives the clock. The output includes ``released_ts`` and ``enriched``, which is the payload
    with ``target_field`` set.
    """
    router = MessageRouter(policy.key, folders, payload_fields)
    tick_state = TickState(policy, folders.state)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def enrich(events: DataFrame, batch_id: int) -> DataFrame:
            released_df = tick_state.release(
                events, batch_id, batch_df.select("arrival_ts")
            )
            timestamped_df = released_df.withColumn(
                "released_ts", F.greatest("due_ts", "arrival_ts")
            )
            return with_merged_record(timestamped_df, target_field, policy.fields)

        router.route(batch_df, batch_id, enrich)

    return start_batches(messages, process_batch, folders, trigger_interval)
