"""Streaming jobs that validate and enrich the message queue.

Each job processes all available messages and returns columns of its result table. There is one
row per accepted delivery: redeliveries are not deduplicated, and late messages are included.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.times import HOUR
from millweir.operators.messages import DEAD_LETTER_SCHEMA
from millweir.operators.protection import Tokenizer
from millweir.operators.remote import NameService, get_latest_responses
from millweir.plans import settings
from millweir.plans.inputs import get_lookup_archive
from millweir.sources.datasets import (
    ALL_FILES,
    read_table,
    stream_notifications,
    stream_table,
)
from millweir.sources.lookup_files import RestoredArchive
from millweir.sources.scratch import resolve_output_folder
from millweir.sources.tables import BatchTable
from millweir.streaming.enrichment import Lookup, ValidateOnly, start_enrichment
from millweir.streaming.expiring_cache import ExpiringRemoteLookup
from millweir.streaming.file_lookups import LoadOnce, TimeToLive
from millweir.streaming.keyed_lookups import (
    Caching,
    RemoteLookup,
    TableLookup,
    TokenizedTableLookup,
    WarehouseTable,
)
from millweir.streaming.landing import start_ingestion
from millweir.streaming.on_change import ReloadOnChange
from millweir.streaming.outcomes import get_outcome_table, start_outcome_counts
from millweir.streaming.periodic import (
    PeriodicSnapshot,
    TickState,
    start_hold_and_merge,
)
from millweir.streaming.runner import JobFolders

RESPONSE_FRESHNESS_CUTOFF = datetime(2025, 3, 2, 18, tzinfo=UTC)

_EVENT_SCHEMA = "message_id bigint, user_id string, event string"
_NAMES_SCHEMA = "first_name string, last_name string"
_PREDICTION_SCHEMA = "gender string, probability double"


def _enrich(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    lookup: Lookup,
    fields: Sequence[str],
    keep_payloads: bool = True,
) -> JobFolders:
    folders = JobFolders.under(resolve_output_folder(spark, output, "enrichment"))
    messages = stream_table(spark, data_dir, "queue_messages")
    start_enrichment(
        messages, lookup, folders, fields, keep_payloads=keep_payloads
    ).awaitTermination()
    return folders


def _get_lookup_file(data_dir: str) -> RestoredArchive:
    return RestoredArchive(get_lookup_archive(data_dir))


def _stream_upload_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_notifications(spark, get_lookup_archive(data_dir).uploads_path)


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available delivery files in one micro-batch, because file order doesn't reflect arrival order."""
    return stream_table(spark, data_dir, "queue_deliveries", ALL_FILES)


def _get_accounts_table(data_dir: str, *columns: str) -> WarehouseTable:
    def read_accounts(spark: SparkSession) -> DataFrame:
        return read_table(spark, data_dir, "user_accounts").select(
            "user_id", "account_id", *columns
        )

    return WarehouseTable(read_accounts, "user_id", newest_by=["account_id"])


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the queue into messages with a ``user_id`` and dead letters; return the dead letters."""
    folders = _enrich(spark, data_dir, output, ValidateOnly("user_id"), [])
    return BatchTable(folders.dead_letters).rows(spark, DEAD_LETTER_SCHEMA)


def stream_enrich_load_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add user names from the lookup file's first version. This is the cheapest strategy, but it never refreshes."""
    folders = _enrich(
        spark, data_dir, output, LoadOnce(_get_lookup_file(data_dir)), ["event"]
    )
    return BatchTable(folders.results).rows(
        spark, f"{_EVENT_SCHEMA}, matched boolean, {_NAMES_SCHEMA}"
    )


def stream_enrich_ttl_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add user names from the lookup file as of the start of each message's minute."""
    folders = _enrich(
        spark, data_dir, output, TimeToLive(_get_lookup_file(data_dir)), ["event"]
    )
    schema = f"{_EVENT_SCHEMA}, reload_ts timestamp, upload_id bigint, matched boolean, {_NAMES_SCHEMA}"
    return BatchTable(folders.results).rows(spark, schema)


def stream_enrich_periodic_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add user names to 20-second windows from the periodic snapshot taken in the same minute.

    Returns the enriched events and a preview of the pending events still waiting for their timer tick.
    """
    policy = PeriodicSnapshot(_get_lookup_file(data_dir))
    folders = _enrich(spark, data_dir, output, policy, ["event"])
    schema = f"{_EVENT_SCHEMA}, window_start timestamp, tick_ts timestamp, upload_id bigint, matched boolean, {_NAMES_SCHEMA}"
    enriched = BatchTable(folders.results).rows(spark, schema)
    pending = TickState(policy, folders.state).preview(
        spark, f"{_EVENT_SCHEMA}, publish_ts timestamp"
    )
    return enriched.unionByName(pending.select(enriched.columns))


def stream_hold_and_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer each delivery until the snapshot for its minute is taken, then emit it with ``user_name`` merged in.

    Returns the merged records and, flagged as ``held``, the deliveries whose timer tick is after the last arrival.
    """
    policy = PeriodicSnapshot(_get_lookup_file(data_dir))
    folders = JobFolders.under(resolve_output_folder(spark, output, "merged"))
    start_hold_and_merge(
        _stream_deliveries(spark, data_dir), policy, folders
    ).awaitTermination()
    schema = "delivery_id bigint, upload_id bigint, released_ts timestamp, user_name string, enriched string"
    merged = (
        BatchTable(folders.results).rows(spark, schema).withColumn("held", F.lit(False))
    )
    pending = (
        TickState(policy, folders.state)
        .pending(spark, "delivery_id bigint")
        .withColumn("held", F.lit(True))
    )
    return pending.unionByName(merged, allowMissingColumns=True)


def stream_enrich_on_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add user names from the lookup file, reloading it on every notification.

    Returns the enriched events and, flagged as ``held``, those still waiting for a notification in their hour.
    """
    job = ReloadOnChange(
        _get_lookup_file(data_dir),
        JobFolders.under(resolve_output_folder(spark, output, "on_change")),
    )
    messages = stream_table(spark, data_dir, "queue_messages")
    job.start_enriching(
        messages, _stream_upload_notifications(spark, data_dir), ["event"]
    ).awaitTermination()

    lookup_schema = (
        f"reload_ts timestamp, upload_id bigint, matched boolean, {_NAMES_SCHEMA}"
    )
    enriched = job.results(spark, f"{_EVENT_SCHEMA}, {lookup_schema}").withColumn(
        "held", F.lit(False)
    )
    pending = (
        job.pending(spark, f"{_EVENT_SCHEMA}, publish_ts timestamp")
        .drop("publish_ts")
        .withColumn("held", F.lit(True))
    )
    return pending.unionByName(enriched, allowMissingColumns=True)


def stream_reload_on_notice(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the lookup file on every notification; return the reloads and their validity periods."""
    job = ReloadOnChange(
        _get_lookup_file(data_dir),
        JobFolders.under(resolve_output_folder(spark, output, "reloads")),
    )
    job.start_reloading(
        _stream_upload_notifications(spark, data_dir)
    ).awaitTermination()
    return job.reload_log(spark)


def stream_enrich_table_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each message with the user's latest account. Names already in the message take precedence."""
    lookup = TableLookup(_get_accounts_table(data_dir, "first_name", "last_name"))
    folders = _enrich(
        spark, data_dir, output, lookup, ["event", "first_name", "last_name"]
    )
    return BatchTable(folders.results).rows(
        spark, f"{_EVENT_SCHEMA}, account_id bigint, {_NAMES_SCHEMA}"
    )


def stream_enrich_table_cached(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the table lookup, caching both matches and misses; return the cache entries with request and hit counts."""
    cache_config = Caching()
    lookup = TableLookup(
        _get_accounts_table(data_dir, "first_name", "last_name"), cache_config
    )
    folders = _enrich(
        spark, data_dir, output, lookup, ["event", "first_name", "last_name"]
    )

    cache = cache_config.open(folders.state, "user_id").read(
        spark, f"user_id string, account_id bigint, {_NAMES_SCHEMA}"
    )
    requests = BatchTable(folders.results).read(spark, "user_id string")
    requests_per_batch = requests.groupBy(
        "user_id", F.col("batch_id").alias("asked_in")
    ).count()
    cache_hits = F.when(
        F.col("asked_in") > F.col("batch_id"), F.col("count")
    ).otherwise(0)
    return (
        requests_per_batch.join(cache, "user_id")
        .groupBy("user_id", "account_id", "first_name", "last_name")
        .agg(F.sum("count").alias("requests"), F.sum(cache_hits).alias("cache_hits"))
    )


def stream_enrich_remote_call(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: NameService | None = None,
) -> DataFrame:
    """Call the name service for each message's first name. If a call fails, the row is kept as ``unknown``."""
    folders = _enrich(
        spark,
        data_dir,
        output,
        RemoteLookup(service or settings.get_name_service(spark)),
        ["last_name"],
    )
    return BatchTable(folders.results).rows(
        spark, f"message_id bigint, {_NAMES_SCHEMA}, {_PREDICTION_SCHEMA}"
    )


def stream_enrich_remote_cached(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: NameService | None = None,
    fresh_after: datetime = RESPONSE_FRESHNESS_CUTOFF,
) -> DataFrame:
    """Run the remote lookup with a cache prewarmed from the responses fetched after ``fresh_after``."""
    fresh_responses = read_table(spark, data_dir, "service_replies").where(
        F.col("fetched_ts") > F.lit(fresh_after)
    )
    lookup = RemoteLookup(
        service or settings.get_name_service(spark),
        caching=Caching(seed=get_latest_responses(fresh_responses)),
    )
    folders = _enrich(spark, data_dir, output, lookup, [])
    return BatchTable(folders.results).rows(
        spark,
        f"message_id bigint, cache_key string, prewarmed boolean, {_PREDICTION_SCHEMA}",
    )


def stream_enrich_cache_expiry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: NameService | None = None,
    ttl_s: int = HOUR,
) -> DataFrame:
    """Run the remote lookup on recorded deliveries, with a TTL cache whose entries expire by publish time."""
    folders = JobFolders.under(resolve_output_folder(spark, output, "enrichment"))
    lookup = ExpiringRemoteLookup(service or settings.get_name_service(spark), ttl_s)
    start_enrichment(
        _stream_deliveries(spark, data_dir), lookup, folders
    ).awaitTermination()
    schema = f"delivery_id bigint, first_name string, called boolean, fetched_ts timestamp, {_PREDICTION_SCHEMA}"
    return BatchTable(folders.results).rows(spark, schema)


def stream_enrich_and_protect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the user's tokenized name and email. Payloads and plaintext names or emails are never written."""
    pii_columns = {
        "name_token": F.concat("first_name", F.lit(" "), "last_name"),
        "email_token": F.col("email"),
    }
    accounts = _get_accounts_table(data_dir, "first_name", "last_name", "email")
    lookup = TokenizedTableLookup(
        accounts, pii_columns, Tokenizer(settings.get_token_keys(spark))
    )
    folders = _enrich(spark, data_dir, output, lookup, ["event"], keep_payloads=False)
    schema = "message_id bigint, event string, matched boolean, name_token string, email_token string"
    return BatchTable(folders.results).rows(spark, schema)


def stream_dedupe_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the queue into a table, deduplicating redeliveries no matter how late they arrive."""
    folders = JobFolders.under(resolve_output_folder(spark, output, "landed_messages"))
    messages = stream_table(spark, data_dir, "queue_messages")
    start_ingestion(messages, "message_id", "publish_ts", folders).awaitTermination()
    return BatchTable(folders.results).rows(spark, messages.schema)


def stream_window_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count messages per 20-second window by outcome: malformed, missing key, known user or unknown user."""
    folders = JobFolders.under(resolve_output_folder(spark, output, "window_outcomes"))
    messages = stream_table(spark, data_dir, "queue_messages")
    start_outcome_counts(
        messages, _get_accounts_table(data_dir).read, "user_id", folders
    ).awaitTermination()
    return get_outcome_table(folders).read(spark)
