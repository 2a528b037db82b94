"""A remote lookup with a cache that expires by event time, so that a replay makes the same service calls.

Deliveries are ordered by ``arrival_ts`` and ``delivery_id``. A delivery triggers a call if its key isn't cached, or if
it was published at least one TTL after the delivery that created the entry. Each call therefore depends on the
previous one. For most keys, the calls are found by folding over an array in a single row. Hot keys with too many
deliveries for one row use iterative distributed aggregations instead, which give the same result.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.arrays import count_leading
from millweir.functions.times import HOUR, MICROS_PER_SECOND, shift_time
from millweir.operators.joins import get_latest_per_key, lookup_join, prefilter_by_keys
from millweir.operators.remote import NameService, cache_key, with_gender_prediction
from millweir.sources.scratch import materialize, materialize_and_aggregate
from millweir.streaming.enrichment import EnrichFn
from millweir.streaming.state_log import StateLog

MAX_REQUESTS_IN_ONE_ROW = 250_000

_CACHE_ENTRY_SCHEMA = """
    cache_key string, place struct<arrival_ts: timestamp, delivery_id: bigint>, fetched_ts timestamp, status int,
    body string"""


@dataclass(frozen=True)
class ExpiringRemoteLookup:
    """Adds ``gender``, ``probability``, the cache entry's ``fetched_ts``, and ``called`` (true on a cache miss).

    Every response is cached in ``<state>/cache`` regardless of status, and a cache hit doesn't extend the TTL.
    Batches must be in arrival order, but results don't depend on batch boundaries.
    """

    service: NameService
    lifetime_s: int = HOUR
    key: str = "first_name"
    max_in_one_row: int = MAX_REQUESTS_IN_ONE_ROW

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        if self.lifetime_s <= 0:
            raise ValueError("the lifetime must be positive")
        return functools.partial(
            self._enrich,
            StateLog(f"{state}/cache", keep=_latest, sorted_by="cache_key"),
        )

    def _enrich(self, cache: StateLog, events: DataFrame, batch_id: int) -> DataFrame:
        spark = events.sparkSession
        position = F.struct("arrival_ts", "delivery_id")
        keyed_events = events.withColumn("cache_key", cache_key(self.key))
        stored_entries = cache.read(spark, _CACHE_ENTRY_SCHEMA).where(
            F.col("batch_id") < batch_id
        )
        previous_entries = materialize(
            _latest(prefilter_by_keys(stored_entries, keyed_events, "cache_key"))
        )

        expiries = previous_entries.select(
            "cache_key", self._expiry("fetched_ts").alias("expires_ts")
        )
        requests = keyed_events.select(
            "cache_key",
            position.alias("place"),
            F.col("publish_ts").alias("fetched_ts"),
        )
        if cache.last_batch(spark) != batch_id:
            cache.append_once(
                self.service.ask(self._calls(_filter_cache_misses(requests, expiries))),
                batch_id,
            )

        entries = with_gender_prediction(
            previous_entries.unionByName(
                cache.read(spark, _CACHE_ENTRY_SCHEMA).where(
                    F.col("batch_id") == batch_id
                )
            )
        )
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("place", "fetched_ts", "gender", "probability"))
        )
        joined = lookup_join(
            keyed_events,
            entries.groupBy("cache_key").agg(sorted_entries.alias("_entries")),
            ["cache_key"],
        )
        active_entry = F.element_at(
            "_entries",
            count_leading(F.col("_entries"), lambda entry: entry["place"] <= position),
        )
        enriched = joined.withColumn("_entry", active_entry).select(
            *keyed_events.columns, "_entry.*"
        )
        return enriched.withColumn("called", F.col("place") == position).drop("place")

    def _expiry(self, fetched_ts: Column | str) -> Column:
        return shift_time(fetched_ts, self.lifetime_s * MICROS_PER_SECOND)

    def _calls(self, requests: DataFrame) -> DataFrame:
        """Return the requests that trigger a service call, given those that missed the existing cache."""
        requests = materialize(requests)
        key_counts = requests.groupBy("cache_key").count()
        hot_keys, count = materialize_and_aggregate(
            key_counts.where(F.col("count") > self.max_in_one_row).drop("count"),
            F.count("*"),
        )
        if count == 0:
            return self._walk(requests)
        calls = self._walk(lookup_join(requests, hot_keys, ["cache_key"], "anti"))
        remaining = lookup_join(requests, hot_keys, ["cache_key"], "semi")
        while count:
            first_request = F.min(F.struct("place", "fetched_ts")).alias("first")
            new_calls = materialize(
                remaining.groupBy("cache_key")
                .agg(first_request)
                .select("cache_key", "first.*")
            )
            expiries = new_calls.select(
                "cache_key", self._expiry("fetched_ts").alias("expires_ts")
            )
            remaining, count = materialize_and_aggregate(
                _filter_cache_misses(remaining, expiries), F.count("*")
            )
            calls = calls.unionByName(new_calls)
        return calls

    def _walk(self, requests: DataFrame) -> DataFrame:
        def append_if_expired(acc: Column, request: Column) -> Column:
            has_expired = request["fetched_ts"] >= self._expiry(
                F.element_at(acc, -1)["fetched_ts"]
            )
            return F.when(has_expired, F.array_append(acc, request)).otherwise(acc)

        sorted_requests = F.sort_array(
            F.collect_list(F.struct("place", "fetched_ts"))
        ).alias("requests")
        calls = F.aggregate("requests", F.slice("requests", 1, 1), append_if_expired)
        return (
            requests.groupBy("cache_key")
            .agg(sorted_requests)
            .select("cache_key", F.inline(calls))
        )


def _latest(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(entries, ["cache_key"], ["batch_id", "place"])


def _filter_cache_misses(requests: DataFrame, expiries: DataFrame) -> DataFrame:
    is_cache_hit = F.coalesce(F.col("fetched_ts") < F.col("expires_ts"), F.lit(False))
    return (
        lookup_join(requests, expiries, ["cache_key"])
        .where(~is_cache_hit)
        .drop("expires_ts")
    )
