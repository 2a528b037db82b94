"""A persistent cache shared across executors and job restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators.joins import get_latest_per_key, prefilter_by_keys
from millweir.sources.scratch import materialize
from millweir.sources.tables import Schema
from millweir.streaming.state_log import StateLog

SEED_BATCH_ID = -1


class KeyCache:
    """A table-backed cache keyed by ``key``. Entries never expire unless a TTL is set with ``lifetime``.

    Entries matching the ``transient`` condition, such as outage errors, are valid only in the batch that fetched them.
    """

    def __init__(
        self,
        path: str,
        key: str,
        lifetime: timedelta | None = None,
        transient: Column | None = None,
    ):
        self.key = key
        self.lifetime = lifetime
        self.transient = transient
        self._log = StateLog(path, keep=self._fresh, sorted_by=key)
        self._batch_time = datetime.now(UTC)

    def seed(self, entries: DataFrame) -> None:
        """Prewarm the cache with entries fetched elsewhere. Idempotent across restarts."""
        self._log.append_once(entries.sortWithinPartitions(self.key), SEED_BATCH_ID)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return all entries, each with the ``batch_id`` that wrote it."""
        return self._log.read(spark, schema)

    def resolve(
        self,
        requests: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> DataFrame:
        """Return the entry for each row of ``requests``, which must have one row per key.

        ``fetch`` is called with the cache misses. Its result is persisted with a ``fetched_ts`` before
        use, so a replayed batch fetches nothing. Entries from previous batches are read once, with the
        batch's keys pushed down to the scan.
        """
        spark, hits, self._batch_time = requests.sparkSession, None, datetime.now(UTC)
        if self._log.last_batch(spark) is not None:
            previous_entries = self._log.read(spark).where(F.col("batch_id") < batch_id)
            hits = materialize(
                prefilter_by_keys(previous_entries, requests, self.key).join(
                    requests, self.key, "semi"
                )
            )
            requests = requests.join(self._fresh(hits), self.key, "anti")
        fetched = fetch(requests).withColumn("fetched_ts", F.lit(self._batch_time))
        self._log.append_once(fetched, batch_id)
        entries = self.read(spark, fetched.schema).where(F.col("batch_id") == batch_id)
        return (
            entries
            if hits is None
            else get_latest_per_key(entries.unionByName(hits), [self.key], ["batch_id"])
        )

    def _fresh(self, entries: DataFrame) -> DataFrame:
        """Filter out expired and transient entries.

        Expiry is evaluated against one timestamp per batch, so entries the batch depends on aren't evicted.
        """
        if self.lifetime is not None:
            entries = entries.where(
                F.col("fetched_ts") > F.lit(self._batch_time - self.lifetime)
            )
        return entries if self.transient is None else entries.where(~self.transient)
