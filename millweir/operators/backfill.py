"""An hourly partitioned table of enriched events, with batch backfill, reprocessing and repair."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millweir.functions.times import HOUR, period_number
from millweir.operators.layout import stored
from millweir.operators.lookup_history import backfill_lookup_misses
from millweir.operators.lookups import (
    USER_NAMES,
    LookupFields,
    join_lookup_entries,
    get_version_ids_between,
    with_version_as_of,
)
from millweir.operators.messages import accepted, validate_messages, dead_letters
from millweir.session import run_concurrently
from millweir.sources import files
from millweir.sources.scratch import materialize, new_temporary_path, temporary_scope
from millweir.sources.tables import VersionedTable


class EnrichedArchive:
    """The ``events`` and ``dead_letters`` tables under ``folder``, partitioned by publish hour.

    A backfill processes ``hours_at_once`` hours per batch, which limits shuffle size without affecting results.
    """

    def __init__(
        self, folder: str, fields: LookupFields = USER_NAMES, hours_at_once: int = 24
    ):
        self.fields = fields
        self.hours_at_once = hours_at_once
        self.events = VersionedTable(f"{folder}/events", "hour_no")
        self.dead_letters = VersionedTable(f"{folder}/dead_letters", "hour_no")

    def backfill(
        self,
        messages: DataFrame,
        versions: DataFrame,
        entries: DataFrame,
        hours: Collection[datetime] | None = None,
    ) -> None:
        """Deduplicate messages and enrich each with its lookup entry as of publish time.

        If ``hours`` is given, only those hours are read and overwritten; otherwise the whole archive is. Messages
        are parsed once and staged by hour without a shuffle. Each batch of hours is then joined to only the lookup
        versions in effect during it, and is committed as soon as it completes.
        """
        if any(hour.timestamp() % HOUR for hour in hours or ()):
            raise ValueError("name each hour by its start")
        messages = messages.withColumn("hour_no", period_number("publish_ts", HOUR))
        hour_numbers = (
            None
            if hours is None
            else sorted({int(hour.timestamp() // HOUR) for hour in hours})
        )
        if hour_numbers is not None:
            messages = _filter_by_hours(messages, hour_numbers)
        spark = messages.sparkSession
        with temporary_scope(spark):
            staged, staged_hours = _stage_by_hour(
                validate_messages(messages, self.fields.key)
            )
            if hour_numbers is None:
                hour_numbers = sorted(
                    staged_hours
                    | self.events.partitions(spark)
                    | self.dead_letters.partitions(spark)
                )
            if len(hour_numbers) <= self.hours_at_once:
                self._fill(staged, versions, entries, hour_numbers)
                return
            entries = stored(entries)
            for offset in range(0, len(hour_numbers), self.hours_at_once):
                batch_hours = hour_numbers[offset : offset + self.hours_at_once]
                start, end = (
                    datetime.fromtimestamp(hour * HOUR, UTC)
                    for hour in (batch_hours[0], batch_hours[-1] + 1)
                )
                batch_entries = entries.where(
                    F.col("upload_id").isin(
                        get_version_ids_between(versions, start, end)
                    )
                )
                self._fill(
                    _filter_by_hours(staged, batch_hours),
                    versions,
                    batch_entries,
                    batch_hours,
                )

    def _fill(
        self,
        validated: DataFrame,
        versions: DataFrame,
        entries: DataFrame,
        hours: Sequence[int],
    ) -> None:
        """Overwrite ``hours`` in both tables. Duplicates share a publish time, so per-batch deduplication suffices."""
        null_repair_cols = {
            "repaired_upload_id": F.lit(None).cast("bigint"),
            "wait_s": F.lit(None).cast("double"),
        }
        with temporary_scope(validated.sparkSession):
            events = with_version_as_of(
                accepted(validated).distinct(), "publish_ts", versions
            )
            enriched = join_lookup_entries(events, entries, self.fields).withColumns(
                null_repair_cols
            )
            rejected = dead_letters(validated.distinct()).withColumn(
                "hour_no", period_number("publish_ts", HOUR)
            )
            writes = [
                lambda: self.events.replace(enriched, hours),
                lambda: self.dead_letters.replace(rejected, hours),
            ]
            run_concurrently(validated.sparkSession, writes)

    def repair(self, validity_periods: DataFrame) -> None:
        """Backfill lookup misses whose key appears in a later version, rewriting only the affected partitions.

        ``validity_periods`` is the result of :func:`millweir.operators.lookup_history.build_validity_periods`.
        """
        spark = validity_periods.sparkSession
        needs_repair = ~F.col("matched") & F.col("repaired_upload_id").isNull()
        with temporary_scope(spark):
            retried = materialize(
                backfill_lookup_misses(
                    self.events.read(spark).where(needs_repair),
                    validity_periods,
                    self.fields,
                )
            )
            repaired = retried.dropna(subset="repaired_upload_id")
            hours = [
                row.hour_no for row in repaired.select("hour_no").distinct().collect()
            ]
            if hours:
                unchanged = self.events.read(spark, partitions=hours).where(
                    ~needs_repair
                )
                self.events.replace(
                    unchanged.unionByName(retried.where(F.col("hour_no").isin(hours))),
                    hours,
                )


def _stage_by_hour(validated: DataFrame) -> tuple[DataFrame, set[int]]:
    """Write a temporary table partitioned by ``hour_no`` and return it with its partition values."""
    spark = validated.sparkSession
    path = new_temporary_path(validated.sparkSession, "staged")
    validated.write.partitionBy("hour_no").parquet(path)
    partition_dirs = (
        name for name in files.list_folder(spark, path) if name.startswith("hour_no=")
    )
    return spark.read.schema(validated.schema).parquet(path), {
        int(name.removeprefix("hour_no=")) for name in partition_dirs
    }


def _filter_by_hours(messages: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Filter messages to ``hours``, which must be ascending. The timestamp range predicate enables file skipping."""
    if not hours:
        raise ValueError("name at least one hour")
    start, end = (
        F.timestamp_seconds(F.lit(hour * HOUR)) for hour in (hours[0], hours[-1] + 1)
    )
    return messages.where(
        (F.col("publish_ts") >= start)
        & (F.col("publish_ts") < end)
        & F.col("hour_no").isin(hours)
    )
