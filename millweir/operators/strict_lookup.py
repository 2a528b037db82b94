"""Strict enrichment with no default value: a lookup miss blocks later messages from the same publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join

ENRICHED = "enriched"
FAILED = "failed"
BLOCKED = "blocked"


def with_strict_outcome(df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to deduplicated events with a ``matched`` column, in publish order per ``ordering_key``.

    Events before the publisher's first lookup miss are enriched, that event fails, and later ones are
    blocked. The first miss is found by aggregation to avoid sorting a publisher's events in a single task.
    """
    sort_key = F.struct("publish_ts", "message_id")
    # Wrap the key in an array to make the join null-safe.
    events_df = df.withColumn("_publisher", F.array("ordering_key"))
    first_misses_df = (
        events_df.where(~F.col("matched"))
        .groupBy("_publisher")
        .agg(F.min(sort_key).alias("_stop"))
    )
    first_miss = F.col("_stop")
    outcome = (
        F.when(sort_key == first_miss, FAILED)
        .when(sort_key > first_miss, BLOCKED)
        .otherwise(ENRICHED)
    )
    return (
        lookup_join(events_df, first_misses_df, ["_publisher"])
        .withColumn("outcome", outcome)
        .drop("_publisher", "_stop")
    )


def build_publisher_report(outcomes_df: DataFrame, key_col: str) -> DataFrame:
    """Return enriched and blocked counts per ``ordering_key``, with the failed message's id and lookup key."""
    outcome = F.col("outcome")
    return outcomes_df.groupBy("ordering_key").agg(
        F.count_if(outcome == ENRICHED).alias(ENRICHED),
        F.max(F.when(outcome == FAILED, F.col("message_id"))).alias(
            "failed_message_id"
        ),
        F.max(F.when(outcome == FAILED, F.col(key_col))).alias(f"failed_{key_col}"),
        F.count_if(outcome == BLOCKED).alias(BLOCKED),
    )
