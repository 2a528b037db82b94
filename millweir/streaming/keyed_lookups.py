"""Key-based lookups against a warehouse table or a remote service, each with an optional cache."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators.joins import get_latest_per_key, lookup_join, prefilter_by_keys
from millweir.operators.lookups import (
    LookupFields,
    join_lookup_entries,
    merge_table_row,
)
from millweir.operators.protection import Tokenizer
from millweir.operators.remote import (
    UNREACHABLE,
    NameService,
    cache_key,
    with_gender_prediction,
)
from millweir.session import get_broadcast_threshold
from millweir.sources.tables import BatchTable
from millweir.streaming.cache import SEED_BATCH_ID, KeyCache
from millweir.streaming.enrichment import EnrichFn


@dataclass(frozen=True)
class Caching:
    """Enables caching for a lookup. The cache is stored in ``<state>/cache`` and can be prewarmed from ``seed``."""

    lifetime: timedelta | None = None
    seed: DataFrame | None = None

    def open(self, state: str, key: str, transient: Column | None = None) -> KeyCache:
        """Open the job's cache, seeding it if configured."""
        cache = KeyCache(f"{state}/cache", key, self.lifetime, transient)
        if self.seed is not None:
            cache.seed(self.seed)
        return cache


@dataclass(frozen=True)
class WarehouseTable:
    """A lookup table. ``read`` is called for every batch, so the job picks up newly added rows.

    Rows are deduplicated by key, keeping the entire row with the greatest ``newest_by`` values. If
    ``newest_by`` is empty, an arbitrary row is kept.
    """

    read: Callable[[SparkSession], DataFrame]
    key: str
    newest_by: Sequence[str] = ()

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the deduplicated rows for ``keys``. The result may also include other keys.

        Small key sets are pushed down to the scan, and an empty key set skips the scan.
        """
        spark = keys.sparkSession
        candidates = prefilter_by_keys(
            self.read(spark), keys, self.key, small_bytes=get_broadcast_threshold(spark)
        )
        return get_latest_per_key(candidates, [self.key], self.newest_by or [self.key])


@dataclass(frozen=True)
class TableLookup:
    """Merges the matching table row into each event.

    Unmatched events are kept, and the event takes precedence when column names conflict.
    """

    table: WarehouseTable
    caching: Caching | None = None

    @property
    def key(self) -> str:
        """The join key between messages and the table."""
        return self.table.key

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        cache = self.caching.open(state, self.key) if self.caching else None

        def fetch_entries(keys: DataFrame) -> DataFrame:
            return keys.join(self.table.rows_for(keys), self.key, "left")

        def enrich(events: DataFrame, batch_id: int) -> DataFrame:
            keys = events.select(self.key).distinct()
            if cache is None:
                return merge_table_row(events, self.table.rows_for(keys), [self.key])
            entries = cache.resolve(keys, fetch_entries, batch_id)
            return merge_table_row(
                events, entries.drop("fetched_ts", "batch_id"), [self.key]
            )

        return enrich


@dataclass(frozen=True)
class TokenizedTableLookup:
    """Adds only the tokenized ``values`` of the matching table row, plus a ``matched`` flag.

    Values are tokenized once per key per batch, before the join, so events never contain the plaintext.
    """

    table: WarehouseTable
    values: Mapping[str, Column]
    tokenizer: Tokenizer

    @property
    def key(self) -> str:
        """The join key between messages and the table."""
        return self.table.key

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        def enrich(events: DataFrame, batch_id: int) -> DataFrame:
            tokens = self.tokenizer.tokenize(
                self.table.rows_for(events.select(self.key).distinct()), self.values
            )
            return join_lookup_entries(
                events, tokens, LookupFields(self.key, tuple(self.values))
            )

        return enrich


@dataclass(frozen=True)
class RemoteLookup:
    """Adds ``gender`` and ``probability`` from the name service, looking up each name at most once per batch.

    With caching enabled, all responses are cached, including error statuses, but network failures are not.
    Events then also get a ``prewarmed`` flag indicating whether the response came from the cache's seed.
    """

    service: NameService
    key: str = "first_name"
    caching: Caching | None = None

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        cache = (
            self.caching.open(state, "cache_key", F.col("status") == UNREACHABLE)
            if self.caching
            else None
        )

        def enrich(events: DataFrame, batch_id: int) -> DataFrame:
            keyed_events = events.withColumn("cache_key", cache_key(self.key))
            keys = keyed_events.select("cache_key").distinct()
            if cache is None:
                responses = BatchTable(f"{state}/replies").append_once(
                    self.service.ask(keys), batch_id
                )
            else:
                entries = cache.resolve(keys, self.service.ask, batch_id)
                responses = entries.withColumn(
                    "prewarmed", F.col("batch_id") == SEED_BATCH_ID
                )
            return lookup_join(
                keyed_events,
                with_gender_prediction(responses).drop(
                    "body", "fetched_ts", "batch_id"
                ),
                ["cache_key"],
            )

        return enrich
