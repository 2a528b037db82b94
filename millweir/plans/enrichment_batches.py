"""Batch jobs that enrich archived messages or reprocess records that the streaming jobs couldn't enrich."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions import json_text
from millweir.operators import lookups, messages
from millweir.operators.backfill import EnrichedArchive
from millweir.operators.lookup_history import build_validity_periods
from millweir.operators.messages import Field
from millweir.operators.replay import replay_dead_letters
from millweir.operators.strict_lookup import build_publisher_report, with_strict_outcome
from millweir.plans.inputs import get_lookup_archive, read_latest_accounts
from millweir.session import VARIANT_SETTINGS, clone_session
from millweir.sources.datasets import read_table
from millweir.sources.scratch import resolve_output_folder, materialize
from millweir.sources.tables import BatchTable, VersionedTable

MESSAGE_FIELDS = (
    Field("user_id", "user_id"),
    Field("event", "event"),
    Field("sent_at", "sent_at", json_text.as_instant),
    Field("amount", "amount", json_text.as_number),
    Field("consent", "consent", json_text.as_boolean),
    Field(
        "device_os",
        "device",
        lambda device: json_text.as_string(
            F.try_variant_get(device, "$.os", "variant")
        ),
    ),
    Field("tags", "tags", json_text.as_string_array),
)


def _read_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def message_fields_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct JSON message into the declared columns, and list its undeclared fields."""
    return messages.parse_typed_fields(
        _read_queue_messages(clone_session(spark, VARIANT_SETTINGS), data_dir),
        MESSAGE_FIELDS,
    ).distinct()


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and their JSON types, to help define a schema and detect schema drift."""
    return messages.profile_members(
        _read_queue_messages(clone_session(spark, VARIANT_SETTINGS), data_dir)
    )


def enrich_keep_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``user_name`` in each distinct event from the latest lookup version, preserving all other fields.

    The value is an array of first and last name, or the string ``"unknown"`` on a lookup miss.
    """
    events = messages.get_distinct_events(
        _read_queue_messages(spark, data_dir), "user_id", columns=["payload"]
    )
    joined = lookups.join_lookup_entries(
        events, get_lookup_archive(data_dir).newest_entries(spark)
    )
    merged = lookups.with_merged_record(joined, "user_name").withColumn(
        "names", json_text.get_field_names("payload")
    )
    return merged.select(
        "message_id",
        "user_name",
        "enriched",
        F.sort_array(F.array_union("names", F.lit(["user_name"]))).alias("members"),
        F.array_contains("names", "user_name").alias("overwritten"),
    )


def enrich_strict_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich from the latest lookup version with no default value; return each publisher's progress.

    The output is partitioned by ``outcome``: enriched, failed on an unknown key, or blocked by an earlier failure.
    """
    columns = ["publish_ts", "ordering_key", "payload"]
    events = messages.get_distinct_events(
        _read_queue_messages(spark, data_dir), "user_id", columns=columns
    )
    entries = get_lookup_archive(data_dir).newest_entries(spark)
    folder = f"{resolve_output_folder(spark, output, 'strict_lookup')}/events"
    outcomes = with_strict_outcome(
        materialize(lookups.join_lookup_entries(events, entries, on_miss="null"))
    )
    outcomes.write.partitionBy("outcome").parquet(folder)
    return build_publisher_report(
        spark.read.schema(outcomes.schema).parquet(folder), "user_id"
    )


def enrich_backfill_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hours: Collection[datetime] | None = None,
) -> DataFrame:
    """Backfill archived messages with user names from the lookup as of each message's publish time.

    If ``hours`` (hour start times) is given, only those hours of the table at ``output`` are computed and overwritten.
    """
    archive = EnrichedArchive(resolve_output_folder(spark, output, "backfill"))
    lookup = get_lookup_archive(data_dir)
    versions = lookup.versions(spark)
    if hours:
        entries = lookup.entries(
            spark,
            lookups.get_version_ids_between(
                versions, min(hours), max(hours) + timedelta(hours=1)
            ),
        )
    else:
        entries = lookup.all_entries(spark)
    archive.backfill(_read_queue_messages(spark, data_dir), versions, entries, hours)
    columns = [
        "message_id",
        "publish_ts",
        "user_id",
        "upload_id",
        "matched",
        "first_name",
        "last_name",
    ]
    return archive.events.read(spark).select(columns)


def unknown_events_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich unmatched events whose user appears in a later lookup version; return all originally unmatched events.

    ``output`` is the table written by :func:`enrich_backfill_as_of`; it is backfilled first if it doesn't exist.
    """
    archive = EnrichedArchive(resolve_output_folder(spark, output, "repair"))
    lookup = get_lookup_archive(data_dir)
    versions = lookups.with_version_numbers(lookup.versions(spark))
    entries = materialize(lookup.all_entries(spark))
    if not archive.events.exists(spark):
        archive.backfill(_read_queue_messages(spark, data_dir), versions, entries)
    archive.repair(build_validity_periods(entries, versions))
    unmatched = archive.events.read(spark).where(~F.col("matched"))
    return unmatched.select(
        "message_id",
        "user_id",
        "repaired_upload_id",
        "first_name",
        "last_name",
        "wait_s",
    )


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream_dead_letters: str | None = None,
) -> DataFrame:
    """Recover and enrich dead letters that use the key alias ``userId`` or batch their events in an array.

    Each run ingests only new dead letters. They come from the queue or, if ``stream_dead_letters`` is given,
    from the streaming job's dead-letter table at that path.
    """
    spark, folder = clone_session(spark, VARIANT_SETTINGS), resolve_output_folder(
        spark, output, "replay"
    )
    dead_letter_table = VersionedTable(f"{folder}/dead_letters")
    recovered_table = VersionedTable(f"{folder}/recovered")
    if stream_dead_letters is None:
        incoming = messages.dead_letters(
            messages.validate_messages(_read_queue_messages(spark, data_dir), "user_id")
        )
    else:
        incoming = BatchTable(stream_dead_letters).rows(
            spark, messages.DEAD_LETTER_SCHEMA
        )

    def enrich(events: DataFrame) -> DataFrame:
        return lookups.merge_table_row(
            events,
            read_latest_accounts(spark, data_dir, "first_name", "last_name"),
            ["user_id"],
        )

    replay_dead_letters(
        incoming,
        dead_letter_table,
        recovered_table,
        enrich,
        "user_id",
        ["userId"],
        ["event"],
    )
    columns = [
        "message_id",
        "element_no",
        "user_id",
        "event",
        "account_id",
        "first_name",
        "last_name",
    ]
    return recovered_table.read(spark).select(columns)
