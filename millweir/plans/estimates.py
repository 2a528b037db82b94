"""Approximate statistics for sizing and tuning, where exact results aren't worth the cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.times import HOUR, floor_time
from millweir.operators import sketches
from millweir.operators.call_statistics import latency_percentiles
from millweir.operators.findings import with_findings
from millweir.operators.joins import lookup_join
from millweir.operators.messages import accepted, validate_messages
from millweir.operators.sampling import sample_per_group
from millweir.plans.inputs import load_default_finding_types, read_distinct_calls
from millweir.sources.datasets import read_table
from millweir.sources.scratch import resolve_output_folder, materialize

LOOKUP_KEYS = ("user_id", "first_name")
NOTES_INSPECTED_PER_CHANNEL = 2_000


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages").select("publish_ts", "payload")


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = LOOKUP_KEYS
) -> DataFrame:
    """Estimate the cardinality of each lookup key per hour and overall, to size lookups and caches."""
    parsed = validate_messages(_read_payloads(spark, data_dir), keys[0], keys[1:])
    key_values = parsed.unpivot(
        floor_time("publish_ts", HOUR).alias("hour_start"),
        list(keys),
        "key_name",
        "value",
    )
    return sketches.estimate_distinct_counts(
        key_values.dropna(subset="value"), "value", ["key_name"], "hour_start"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the users who send at least ``min_share`` of all events, using a fixed-size heavy hitters sketch."""
    events = accepted(validate_messages(_read_payloads(spark, data_dir), "user_id"))
    return sketches.find_heavy_hitters(events, "user_id", min_share).withColumnRenamed(
        "rows", "est_rows"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per model and status, to set timeouts."""
    group_by = ["model_name", "status"]
    return latency_percentiles(
        read_distinct_calls(spark, data_dir, *group_by),
        group_by,
        {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99},
    )


def approx_lookup_prefilter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the account keys, and flag the message keys that may match an account."""
    bloom_filter = sketches.KeyBloomFilter(
        resolve_output_folder(spark, output, "key_filter")
    )
    bloom_filter.build(read_table(spark, data_dir, "user_accounts"), "user_id")
    events = accepted(validate_messages(_read_payloads(spark, data_dir), "user_id"))
    return bloom_filter.with_may_match(
        events.groupBy("user_id").agg(F.count("*").alias("messages")), "user_id"
    )


def approx_pii_share(
    spark: SparkSession, data_dir: str, sample_size: int = NOTES_INSPECTED_PER_CHANNEL
) -> DataFrame:
    """Estimate the fraction of notes containing PII per channel, from a deterministic sample.

    Sampling uses only the IDs, so only the bodies of sampled notes are shuffled and scanned.
    """
    notes = read_table(spark, data_dir, "support_notes")
    sampled = materialize(sample_per_group(notes, "note_id", "channel", sample_size))
    bodies = lookup_join(
        notes.select("note_id", "body"), sampled.select("note_id"), ["note_id"], "semi"
    ).distinct()
    inspected = with_findings(
        bodies, "body", load_default_finding_types(spark, data_dir)
    ).join(sampled, "note_id")
    return inspected.groupBy("channel").agg(
        F.max("group_size").alias("notes"),
        F.count("*").alias("inspected"),
        (F.count_if(F.array_size("findings") > 0) / F.count("*")).alias("share"),
    )
