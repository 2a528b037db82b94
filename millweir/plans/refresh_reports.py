"""Reports that evaluate the lookup and its refresh policies against real traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
)
from millweir.operators import lookups
from millweir.operators.joins import as_of_join, lookup_join
from millweir.operators.lateness import build_lateness_report
from millweir.operators.lookups import with_version_as_of
from millweir.operators.messages import get_distinct_events
from millweir.operators.timer import Timer
from millweir.plans.inputs import get_lookup_archive
from millweir.session import run_concurrently
from millweir.sources.datasets import read_table
from millweir.sources.scratch import materialize
from millweir.streaming.file_lookups import EVENT_WINDOW_S

ALLOWED_LATENESS_S = (0, MINUTE, 10 * MINUTE, HOUR)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_events(read_table(spark, data_dir, "queue_messages"), "user_id")


def refresh_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tick of the one-minute refresh timer, with the loaded version and that minute's message count."""
    archive = get_lookup_archive(data_dir)
    versions = archive.versions(spark)
    messages = read_table(spark, data_dir, "queue_messages")
    timer = Timer.starting_with(versions, MINUTE)
    ticks = with_version_as_of(
        timer.ticks(spark, timer.periods_of(messages, "publish_ts").stop),
        "tick_ts",
        versions,
    )
    ticks = with_version_as_of(
        ticks,
        shift_time("tick_ts", -MINUTE * MICROS_PER_SECOND),
        versions,
        "previous_id",
    )

    valid_lines = lookups.filter_valid_lines(
        lookups.validate_lines(archive.all_lines(spark))
    )
    entry_counts = valid_lines.groupBy("upload_id").agg(
        F.count_distinct("user_id").alias("entry_count")
    )
    message_counts = messages.groupBy(
        floor_time("publish_ts", MINUTE).alias("minute")
    ).agg(F.count("*").alias("messages"))
    return (
        ticks.withColumn("minute", floor_time("tick_ts", MINUTE))
        .join(entry_counts, "upload_id", "left")
        .join(message_counts, "minute", "left")
        .fillna(0, ["entry_count", "messages"])
        .withColumn("changed", ~F.col("upload_id").eqNullSafe(F.col("previous_id")))
        .select("tick_ts", "upload_id", "entry_count", "changed", "messages")
    )


def _resolve_versions_by_policy(
    events: DataFrame, versions: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return one row per event and policy, with the version current at publish time and the version the policy used."""
    first_version_id = next(iter(lookups.get_first_version_ids(versions)), None)
    reloads = with_version_as_of(
        notifications.select("notified_ts"), "notified_ts", versions, "on_change"
    )
    events = with_version_as_of(events, "publish_ts", versions, "true_id")
    events = with_version_as_of(
        events, floor_time("publish_ts", MINUTE), versions, "ttl"
    )
    events = as_of_join(events, "publish_ts", reloads, ["notified_ts"])
    return events.withColumn(
        "load_once", F.lit(first_version_id).cast("bigint")
    ).unpivot(
        ["publish_ts", "user_id", "true_id"],
        ["load_once", "ttl", "on_change"],
        "policy",
        "used_id",
    )


def refresh_policy_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per refresh policy and hour, the events that use a stale version and those that get incorrect names.

    Only events served from a stale version are looked up, once per user and hour.
    """
    archive = get_lookup_archive(data_dir)
    notifications = read_table(spark, data_dir, "lookup_uploads")
    versioned_events = _resolve_versions_by_policy(
        _read_events(spark, data_dir), archive.versions(spark), notifications
    )
    is_stale = ~F.col("used_id").eqNullSafe(F.col("true_id"))
    stale_user_id = F.when(is_stale, F.col("user_id")).alias("user_id")
    hour_start = floor_time("publish_ts", HOUR).alias("hour_start")
    counts = versioned_events.groupBy(
        "policy", hour_start, "true_id", "used_id", stale_user_id
    ).count()
    usage_df, entries = run_concurrently(
        spark,
        [lambda: materialize(counts), lambda: materialize(archive.all_entries(spark))],
    )

    for prefix in ("true", "used"):
        names = F.struct("first_name", "last_name").alias(f"{prefix}_names")
        lookup = entries.select(
            F.col("upload_id").alias(f"{prefix}_id"), "user_id", names
        )
        usage_df = lookup_join(usage_df, lookup, [f"{prefix}_id", "user_id"])
    is_mismatch = ~F.col("used_names").eqNullSafe(F.col("true_names"))
    return usage_df.groupBy("policy", "hour_start").agg(
        F.sum("count").alias("messages"),
        F.sum(F.when(is_stale, F.col("count")).otherwise(0)).alias("stale"),
        F.sum(F.when(is_mismatch, F.col("count")).otherwise(0)).alias("wrong"),
    )


def held_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, the events that the change-triggered job emits immediately, emits later, or still buffers."""
    notifications = read_table(spark, data_dir, "lookup_uploads")
    first_notifications = notifications.groupBy(
        floor_time("notified_ts", HOUR).alias("hour_start")
    ).agg(F.min("notified_ts").alias("first_notice_ts"))
    events = _read_events(spark, data_dir).withColumn(
        "hour_start", floor_time("publish_ts", HOUR)
    )
    events_by_hour = lookup_join(events, first_notifications, ["hour_start"]).groupBy(
        "hour_start", "first_notice_ts"
    )
    wait_s = seconds_between("publish_ts", "first_notice_ts")
    return events_by_hour.agg(
        F.count_if(wait_s <= 0).alias("immediate"),
        F.count_if(wait_s > 0).alias("released"),
        F.count_if(wait_s.isNull()).alias("still_held"),
        F.max(F.when(wait_s > 0, wait_s)).alias("max_wait_s"),
    )


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event keys missing from the latest lookup version, with their message counts and the likely cause.

    The cause is ``removed`` if an earlier version contained the key, ``near match`` if it differs from
    a current key only by case or leading and trailing spaces, and ``never known`` otherwise.
    """
    archive = get_lookup_archive(data_dir)
    versions = archive.versions(spark)
    lines = lookup_join(
        archive.all_lines(spark), versions.select("upload_id"), ["upload_id"], "semi"
    )
    is_current = F.bool_or(
        F.col("upload_id").isin(lookups.get_latest_version_ids(versions))
    )
    known_keys = materialize(
        lookups.filter_valid_lines(lookups.validate_lines(lines))
        .groupBy("user_id")
        .agg(is_current.alias("is_current"))
    )

    normalized_key = F.lower(F.trim("user_id"))
    near_match_keys = (
        known_keys.where("is_current")
        .select(normalized_key.alias("folded"))
        .distinct()
        .withColumn("is_near", F.lit(True))
    )
    time_range_aggs = [
        F.min("publish_ts").alias("first_ts"),
        F.max("publish_ts").alias("last_ts"),
    ]
    user_stats = (
        _read_events(spark, data_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("messages"), *time_range_aggs)
    )
    cause = (
        F.when(~F.col("is_current"), "removed")
        .when(F.col("is_near"), "near match")
        .otherwise("never known")
    )
    return (
        user_stats.join(known_keys, "user_id", "left")
        .where(~F.col("is_current").eqNullSafe(True))
        .withColumn("folded", normalized_key)
        .join(near_match_keys, "folded", "left")
        .select("user_id", "messages", "first_ts", "last_ts", cause.alias("cause"))
    )


def delivery_lateness_report(
    spark: SparkSession,
    data_dir: str,
    allowed_lateness_s: Sequence[int] = ALLOWED_LATENESS_S,
) -> DataFrame:
    """Report hourly message lateness and what 20-second windows would drop at each allowed lateness."""
    return build_lateness_report(
        read_table(spark, data_dir, "queue_deliveries"),
        allowed_lateness_s,
        EVENT_WINDOW_S,
    )
