"""Lookup file reloads triggered by storage change notifications.

A reload applies only to the window (one hour by default) that contains its notification. Events are buffered in a
pending table until their window has a reload. A late notification or file version can invalidate earlier
reloads and enriched events. These are then reprocessed, so results don't depend on arrival order.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millweir.functions.times import HOUR, MICROS_PER_SECOND, floor_time, shift_time
from millweir.operators.joins import as_of_join, lookup_join
from millweir.operators.lookups import (
    USER_NAMES,
    LookupFields,
    inline_or_materialize,
    collect_version_ids,
    with_version_as_of,
)
from millweir.operators.ordering import with_window_columns
from millweir.session import run_concurrently
from millweir.sources.lookup_files import LookupFile
from millweir.sources.scratch import materialize
from millweir.sources.tables import BatchTable, Schema, as_struct_type
from millweir.streaming.enrichment import MessageRouter
from millweir.streaming.runner import JobFolders, start_batches
from millweir.streaming.snapshots import SnapshotStore
from millweir.streaming.state_log import StateLog

_RELOAD_SCHEMA = "notice_upload_id bigint, reload_ts timestamp, upload_id bigint"
_SERVING_RELOAD_SCHEMA = "publish_ts timestamp, reload_ts timestamp, upload_id bigint"


class ReloadOnChange:
    """The change-triggered job and its persistent state: snapshots, reloads and buffered events.

    The results table is append-only. When a late notification affects events that were already written,
    they are re-enriched into a separate ``corrections`` table. :meth:`results` merges the two on read.
    """

    def __init__(
        self,
        source: LookupFile,
        folders: JobFolders,
        fields: LookupFields = USER_NAMES,
        window_s: int = HOUR,
    ):
        self.folders, self.window_s = folders, window_s
        self.snapshots = SnapshotStore(source, folders.state, fields)
        self._reloads = StateLog(f"{folders.state}/reloads")
        self._held = StateLog(f"{folders.state}/held", keep=self._not_released)
        self._served = StateLog(f"{folders.state}/served")
        self._results = BatchTable(folders.results)
        self.corrections = BatchTable(f"{folders.results}_corrections")

    def start_reloading(
        self, notifications: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Maintain the snapshots without enriching messages.

        Each distinct notification triggers one full reload, regardless of which object it refers to.
        """
        return start_batches(
            _observe_notification_count(notifications),
            self._reload,
            self.folders,
            every,
        )

    def start_enriching(
        self,
        messages: DataFrame,
        notifications: DataFrame,
        members: Sequence[str] = (),
        every: str | None = None,
    ) -> StreamingQuery:
        """Enrich each message from the latest preceding reload in its window, falling back to the window's first.

        Both streams share one checkpoint, and a batch's notifications are applied before its messages.
        """
        router = MessageRouter(self.snapshots.fields.key, self.folders, members)
        notification = F.when(
            F.col("notified_ts").isNotNull(), F.struct("upload_id", "notified_ts")
        )
        is_notification = F.col("_notice").isNotNull()

        def reload_and_enrich(df: DataFrame, batch_id: int) -> DataFrame:
            self._reload(df.where(is_notification).select("_notice.*"), batch_id)
            return self._enrich(df.where(~is_notification).drop("_notice"), batch_id)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Notifications share the router's cache. Nest their columns to avoid collisions with payload fields.
            df = batch_df.select(*messages.columns, notification.alias("_notice"))
            router.route(df, batch_id, reload_and_enrich, is_signal=is_notification)

        signals = _observe_notification_count(
            notifications.select("upload_id", "notified_ts")
        )
        return start_batches(
            messages.unionByName(signals, allowMissingColumns=True),
            process_batch,
            self.folders,
            every,
        )

    def results(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return each enriched event once, with corrections applied for all reloads recorded so far."""
        output_schema = as_struct_type(schema)
        extra_fields = (
            field
            for field in as_struct_type(_SERVING_RELOAD_SCHEMA)
            if field.name not in output_schema.names
        )
        read_schema = StructType([*output_schema, *extra_fields])
        enriched = self._results.rows(spark, read_schema)
        if self.corrections.batch_ids(spark):
            enriched = enriched.unionByName(self.corrections.rows(spark, read_schema))
            enriched = _filter_by_serving_reload(
                enriched, _get_reload_boundaries(self._read_reloads(spark))
            )
        return enriched.select(output_schema.names)

    def pending(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return the buffered events whose window has no reload yet."""
        buffered = (
            self._held.read(spark, schema)
            .drop("batch_id")
            .withColumn("window", self._window("publish_ts"))
        )
        return lookup_join(
            buffered, self._open_windows(spark).select("window"), ["window"], "anti"
        ).drop("window")

    def reload_log(self, spark: SparkSession) -> DataFrame:
        """Return each reload with its loaded version, ``entry_count`` and ``valid_to`` timestamp."""
        reloads = self._read_reloads(spark).withColumn(
            "micros", F.unix_micros("reload_ts")
        )
        order_cols = ["micros", "notice_upload_id"]
        ordered = with_window_columns(
            reloads, ["window"], order_cols, following={"next_ts": F.col("reload_ts")}
        )
        entry_counts = (
            self.snapshots.entries.read(spark, "upload_id bigint")
            .groupBy("upload_id")
            .count()
        )
        return ordered.join(entry_counts, "upload_id", "left").select(
            "notice_upload_id",
            "reload_ts",
            F.coalesce(
                "next_ts", shift_time("window", self.window_s * MICROS_PER_SECOND)
            ).alias("valid_to"),
            F.col("upload_id").alias("loaded_upload_id"),
            F.coalesce("count", F.lit(0)).alias("entry_count"),
        )

    def _window(self, time_col: str) -> Column:
        return floor_time(time_col, self.window_s)

    def _read_reloads(
        self, spark: SparkSession, before_batch_id: int | None = None
    ) -> DataFrame:
        """Return the latest record of each reload, with its ``window`` and first batch ID (``announced_in``)."""
        records = self._reloads.read(spark, _RELOAD_SCHEMA)
        records = (
            records
            if before_batch_id is None
            else records.where(F.col("batch_id") < before_batch_id)
        )
        return records.groupBy(
            "notice_upload_id", "reload_ts", self._window("reload_ts").alias("window")
        ).agg(
            F.max_by("upload_id", "batch_id").alias("upload_id"),
            F.min("batch_id").alias("announced_in"),
        )

    def _open_windows(self, spark: SparkSession) -> DataFrame:
        """Return each window that has a reload, with the ID of the first batch to record one (``opened_in``)."""
        return (
            self._read_reloads(spark)
            .groupBy("window")
            .agg(F.min("announced_in").alias("opened_in"))
        )

    def _not_released(self, buffered: DataFrame) -> DataFrame:
        """Filter out buffered events that a completed batch has already released."""
        spark = buffered.sparkSession
        released_windows = self._open_windows(spark).where(
            F.col("opened_in") <= self._held.last_batch(spark)
        )
        return lookup_join(
            buffered, released_windows.select("window"), ["window"], "anti"
        )

    def _reload(self, notifications: DataFrame, batch_id: int) -> None:
        """Record new reloads, update those that now resolve to a late-arriving version, and load their snapshots."""
        spark = notifications.sparkSession
        previous_reloads = self._read_reloads(notifications.sparkSession, batch_id)
        incoming = (
            notifications.select("upload_id", "notified_ts")
            .distinct()
            .toDF("notice_upload_id", "reload_ts")
        )
        reloads = incoming.join(
            previous_reloads.withColumnRenamed("upload_id", "recorded"),
            incoming.columns,
            "full",
        )
        resolved = with_version_as_of(
            reloads, "reload_ts", self.snapshots.source.versions(spark)
        )
        changed = resolved.where(
            F.col("announced_in").isNull()
            | ~F.col("upload_id").eqNullSafe(F.col("recorded"))
        )
        self._reloads.append_once(
            changed.select(*incoming.columns, "upload_id"), batch_id
        )
        batch_reloads = self._reloads.read(spark, _RELOAD_SCHEMA).where(
            F.col("batch_id") == batch_id
        )
        self.snapshots.load(spark, collect_version_ids(batch_reloads))

    def _enrich(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Buffer events whose window has no reload. Enrich the rest, plus buffered events that this batch releases."""
        spark, schema = events.sparkSession, events.schema
        boundaries = _get_reload_boundaries(self._read_reloads(spark))
        windows = boundaries.dropna(subset="opened_in").select(
            F.col("serves_from").alias("window"), "opened_in"
        )
        events = lookup_join(
            events.withColumn("window", self._window("publish_ts")), windows, ["window"]
        )
        has_reload = F.col("opened_in").isNotNull()
        ready, pending = (
            events.where(condition).drop("opened_in")
            for condition in (has_reload, ~has_reload)
        )

        if (
            batch_id > 0
            and not self._reloads.read(spark)
            .where(F.col("batch_id") == batch_id)
            .isEmpty()
        ):
            self._correct(boundaries, schema, batch_id)
            new_windows = windows.where(F.col("opened_in") == batch_id).select("window")
            buffered = self._held.read(spark, ready.schema).drop("batch_id")
            ready = ready.unionByName(
                lookup_join(buffered, new_windows, ["window"], "semi")
            )
        max_event_times = ready.groupBy("window").agg(
            F.max("publish_ts").alias("until_ts")
        )
        writes = [
            lambda: self._held.append_once(pending, batch_id),
            lambda: self._served.append_once(max_event_times, batch_id),
        ]
        return run_concurrently(
            spark, [lambda: self._serve(ready.drop("window"), boundaries), *writes]
        )[0]

    def _serve(self, events: DataFrame, boundaries: DataFrame) -> DataFrame:
        versioned = as_of_join(
            events, "publish_ts", boundaries.drop("opened_in"), ["serves_from"]
        )
        return self.snapshots.enrich(versioned, unversioned=events)

    def _correct(
        self, boundaries: DataFrame, schema: StructType, batch_id: int
    ) -> None:
        """Re-enrich written events invalidated by this batch's reloads, reading only the affected result batches."""
        spark = boundaries.sparkSession
        previous_boundaries = _get_reload_boundaries(
            self._read_reloads(spark, batch_id)
        )
        changes = boundaries.exceptAll(previous_boundaries).groupBy(
            self._window("serves_from").alias("window")
        )
        max_event_times = self._served.read(
            spark, "window timestamp, until_ts timestamp"
        ).where(F.col("batch_id") < batch_id)
        candidates = max_event_times.join(
            changes.agg(F.min("serves_from").alias("from_ts")), "window"
        )
        affected_batch_ids = [
            row[0]
            for row in candidates.where("until_ts >= from_ts")
            .select("batch_id")
            .distinct()
            .collect()
        ]
        if not affected_batch_ids:
            return
        read_schema = StructType([*schema, *as_struct_type(_SERVING_RELOAD_SCHEMA)[1:]])
        batch_dfs = (
            self._results.read_batch(spark, read_schema, affected_id)
            for affected_id in affected_batch_ids
        )
        enriched = functools.reduce(
            DataFrame.unionByName, batch_dfs, self.corrections.rows(spark, read_schema)
        )
        stale = _filter_by_serving_reload(
            _filter_by_serving_reload(enriched, previous_boundaries),
            boundaries,
            negated=True,
        )
        self.corrections.append_once(
            self._serve(materialize(stale.select(schema.names)), boundaries), batch_id
        )


def _get_reload_boundaries(reloads: DataFrame) -> DataFrame:
    """Return the time at which each reload takes effect, as ``serves_from``.

    Each reload has a row at its own timestamp. A window's first reload also has a row at the window
    start, with ``opened_in`` set.
    """
    earliest = F.min(F.struct("reload_ts", "upload_id")).alias("earliest")
    windows = reloads.groupBy("window").agg(
        earliest, F.min("announced_in").alias("opened_in")
    )
    window_starts = windows.select(
        F.col("window").alias("serves_from"), "earliest.*", "opened_in"
    )
    reload_starts = reloads.select(
        F.col("reload_ts").alias("serves_from"), "reload_ts", "upload_id"
    )
    return inline_or_materialize(
        window_starts.unionByName(reload_starts, allowMissingColumns=True)
    )


def _filter_by_serving_reload(
    enriched: DataFrame, boundaries: DataFrame, negated: bool = False
) -> DataFrame:
    """Keep rows whose reload and version match those assigned by ``boundaries``. ``negated`` inverts the filter."""
    expected = boundaries.select(
        "serves_from",
        F.col("reload_ts").alias("_reload_ts"),
        F.col("upload_id").alias("_upload_id"),
    )
    is_match = (F.col("reload_ts") == F.col("_reload_ts")) & F.col(
        "upload_id"
    ).eqNullSafe(F.col("_upload_id"))
    return (
        as_of_join(enriched, "publish_ts", expected, ["serves_from"])
        .where(is_match != negated)
        .select(enriched.columns)
    )


def _observe_notification_count(notifications: DataFrame) -> DataFrame:
    """Add the ``notifications`` metric to the stream's progress reports, leaving the rows unchanged."""
    return notifications.observe(
        "notifications",
        F.count("*").alias("received"),
        F.max("notified_ts").alias("latest"),
    )
