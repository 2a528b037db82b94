"""Persisted snapshots of the lookup versions that a job has loaded."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from millweir.operators.layout import cached
from millweir.operators.lookups import (
    USER_NAMES,
    LookupFields,
    join_lookup_entries,
    filter_invalid_lines,
    validate_lines,
    entries_of,
    collect_version_ids,
)
from millweir.session import run_concurrently
from millweir.sources.lookup_files import LookupFile
from millweir.sources.tables import VersionedTable


class SnapshotStore:
    """Loads each lookup version once into the ``entries`` and ``quarantine`` tables under ``folder``.

    Unlike a cache, a persisted snapshot does not change when the source file is replaced or an executor is lost.
    """

    def __init__(
        self, source: LookupFile, folder: str, fields: LookupFields = USER_NAMES
    ):
        self.source, self.fields = source, fields
        self.entries = VersionedTable(f"{folder}/entries", "upload_id")
        self.quarantine = VersionedTable(f"{folder}/quarantine", "upload_id")

    def load(self, spark: SparkSession, upload_ids: Collection[int]) -> DataFrame:
        """Return the entries for the given versions, reading the source only for versions not yet stored."""
        if missing_ids := set(upload_ids) - (
            self.entries.partitions(spark) & self.quarantine.partitions(spark)
        ):
            with cached(
                validate_lines(self.source.lines(spark, missing_ids), self.fields)
            ) as validated_df:
                writes = [
                    lambda: self.quarantine.replace(
                        filter_invalid_lines(validated_df), missing_ids
                    ),
                    lambda: self.entries.replace(
                        entries_of(validated_df, self.fields), missing_ids
                    ),
                ]
                # Run sequentially: the quarantine write populates the cache that the entries write reuses.
                run_concurrently(spark, writes, at_once=1)
        return self.entries.read(spark, self.fields.entry_schema, upload_ids)

    def enrich(
        self, events: DataFrame, unversioned: DataFrame | None = None
    ) -> DataFrame:
        """Join each event to the lookup version identified by its ``upload_id``.

        ``unversioned`` holds the same events before that column was added. If given, it is used to count hot
        keys, which avoids materializing the events or resolving their versions again for the count.
        """
        entries_df = self.load(events.sparkSession, collect_version_ids(events))
        event_keys_df = (
            None if unversioned is None else unversioned.select(self.fields.key)
        )
        return join_lookup_entries(
            events, entries_df, self.fields, traffic=event_keys_df
        )
