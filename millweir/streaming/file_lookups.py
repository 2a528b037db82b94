"""Reload policies for a stream's lookup file.

Policies use each message's publish time rather than processing time. Results therefore
don't depend on batch boundaries, and a replay produces the same output as the live run.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millweir.functions.times import MINUTE, floor_time
from millweir.operators.lookups import (
    USER_NAMES,
    LookupFields,
    OnMiss,
    join_lookup_entries,
    get_first_version_ids,
    with_merged_record,
    with_version_as_of,
)
from millweir.sources import files
from millweir.sources.lookup_files import LookupFile
from millweir.streaming.enrichment import EnrichFn
from millweir.streaming.snapshots import SnapshotStore

EVENT_WINDOW_S = 20


@dataclass(frozen=True)
class FileLookup(ABC):
    """Base class for file-backed lookups, defined by a source file and the fields of its records."""

    source: LookupFile
    fields: LookupFields = USER_NAMES

    @property
    def key(self) -> str:
        """The join key between messages and lookup records."""
        return self.fields.key

    @abstractmethod
    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        """See :class:`millweir.streaming.enrichment.Lookup`."""


@dataclass(frozen=True)
class LoadOnce(FileLookup):
    """Loads the file's first version on the job's initial run and pins it, even across restarts."""

    on_miss: OnMiss = "default"

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        version_path = f"{state}/loaded_version.json"
        if not files.exists(spark, version_path):
            files.write_json(
                spark, version_path, get_first_version_ids(self.source.versions(spark))
            )
        entries = SnapshotStore(self.source, state, self.fields).load(
            spark, files.read_json(spark, version_path)
        )
        return lambda events, batch_id: join_lookup_entries(
            events, entries, self.fields, self.on_miss
        )


@dataclass(frozen=True)
class TimeToLive(FileLookup):
    """Uses the file version as of ``reload_ts``, the start of the message's TTL period.

    Periods without messages don't trigger a reload.
    """

    lifetime_s: int = MINUTE

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        snapshots = SnapshotStore(self.source, state, self.fields)

        def enrich(events: DataFrame, batch_id: int) -> DataFrame:
            timestamped_events = events.withColumn(
                "reload_ts", floor_time("publish_ts", self.lifetime_s)
            )
            versioned = with_version_as_of(
                timestamped_events,
                "reload_ts",
                self.source.versions(events.sparkSession),
            )
            return snapshots.enrich(versioned, unversioned=timestamped_events)

        return enrich


@dataclass(frozen=True)
class MergedRecordLookup:
    """Wraps a reload policy and adds ``enriched``: the event's payload with the lookup entry in field ``member``."""

    policy: FileLookup
    member: str = "user_name"

    @property
    def key(self) -> str:
        """The join key between messages and lookup records."""
        return self.policy.key

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        enrich = self.policy.open(spark, state)
        return lambda events, batch_id: with_merged_record(
            enrich(events, batch_id), self.member, self.policy.fields
        )
