"""Batch jobs for the remote name service: enrichment, response caching and call volume estimates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.times import DAY, HOUR, MINUTE
from millweir.operators import remote
from millweir.operators.cache_budget import simulate_ttl_cache
from millweir.operators.joins import lookup_join
from millweir.operators.lookups import merge_table_row
from millweir.operators.messages import accepted, validate_messages, get_distinct_events
from millweir.operators.remote import NameService
from millweir.plans import settings
from millweir.plans.inputs import read_latest_accounts
from millweir.sources.datasets import read_table
from millweir.sources.scratch import resolve_output_folder, materialize
from millweir.sources.tables import VersionedTable

CACHE_REFRESH_TIME = datetime(2025, 3, 3, 18, tzinfo=UTC)
CACHE_LIFETIME = timedelta(days=1)
LIFETIMES_TO_COMPARE_S = (MINUTE, HOUR, DAY)


def _read_messages_with_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(
        validate_messages(
            read_table(spark, data_dir, "queue_messages").select("payload"),
            "first_name",
        )
    )


def enrich_chained_lookups(
    spark: SparkSession, data_dir: str, service: NameService | None = None
) -> DataFrame:
    """Aggregate events by type and gender, looking up each user's first name and then its gender via the service.

    Events are pre-aggregated by user, type and name, so both lookups join counts rather than individual messages.
    """
    messages = read_table(spark, data_dir, "queue_messages")
    accounts = read_latest_accounts(spark, data_dir, "first_name")
    events = get_distinct_events(
        messages, "user_id", ["event", "first_name"], columns=[]
    )
    counts = events.groupBy("user_id", "event", "first_name").count()
    enriched_counts = materialize(
        merge_table_row(counts, accounts.drop("account_id"), ["user_id"])
    )
    responses = (service or settings.get_name_service(spark)).resolve(
        enriched_counts, "first_name"
    )

    gender = F.when(F.col("first_name").isNull(), remote.UNKNOWN_GENDER).otherwise(
        F.col("gender")
    )
    count_with_probability = F.sum(
        F.when(F.col("probability").isNotNull(), F.col("count"))
    )
    groups = lookup_join(enriched_counts, responses, ["first_name"]).groupBy(
        "event", gender.alias("gender")
    )
    return groups.agg(
        F.sum("count").alias("messages"),
        F.count_distinct("user_id").alias("users"),
        (F.sum(F.col("probability") * F.col("count")) / count_with_probability).alias(
            "mean_probability"
        ),
    )


def enrich_remote_with_fallback(
    spark: SparkSession, data_dir: str, service: NameService | None = None
) -> DataFrame:
    """Resolve each first name in the messages via the service, falling back to ``birth_names`` if the call fails."""
    responses = (service or settings.get_name_service(spark)).resolve(
        _read_messages_with_first_name(spark, data_dir), "first_name"
    )
    return remote.with_fallback(
        responses, "first_name", read_table(spark, data_dir, "birth_names")
    )


def remote_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: NameService | None = None,
    now: datetime = CACHE_REFRESH_TIME,
) -> DataFrame:
    """Compact the stored responses into a cache with one entry per key, and warm it for the names in the messages.

    Returns the refresh outcome for each key. Responses fetched within a day before ``now`` count as fresh.
    """
    cache = VersionedTable(resolve_output_folder(spark, output, "reply_cache"))
    if not cache.exists(spark):
        cache.replace(
            remote.get_latest_responses(read_table(spark, data_dir, "service_replies"))
        )
    requested_keys = _read_messages_with_first_name(spark, data_dir).select(
        remote.cache_key("first_name").alias("cache_key")
    )
    outcomes = remote.refresh_cache(
        cache,
        requested_keys,
        service or settings.get_name_service(spark),
        now,
        CACHE_LIFETIME,
    )
    return outcomes.select("cache_key", "outcome", "status", "fetched_ts")


def remote_call_budget(
    spark: SparkSession, data_dir: str, ttls_s: Sequence[int] = LIFETIMES_TO_COMPARE_S
) -> DataFrame:
    """Count the billable calls and cache hits per first name for each cache TTL."""
    requests = get_distinct_events(
        read_table(spark, data_dir, "queue_messages"), "first_name"
    )
    return simulate_ttl_cache(requests, "first_name", "publish_ts", ttls_s)
