"""Tumbling-window counts of rejected, matched and unmatched messages in a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millweir.functions.times import DAY, floor_time, period_number
from millweir.operators.joins import lookup_join, prefilter_by_keys
from millweir.operators.messages import MALFORMED, MISSING_KEY, validate_messages
from millweir.sources.scratch import materialize
from millweir.streaming.file_lookups import EVENT_WINDOW_S
from millweir.streaming.runner import JobFolders, start_batches
from millweir.streaming.upserts import UpsertTable

OUTCOMES = ("malformed", "missing_key", "matched", "unmatched")
COUNT_SCHEMA = ", ".join(
    ["window_start timestamp", *(f"{outcome} bigint" for outcome in OUTCOMES)]
)


def count_outcomes(
    messages: DataFrame, lookup_df: DataFrame, key: str, window_s: int = EVENT_WINDOW_S
) -> DataFrame:
    """Count messages by outcome for each ``window_start``, matching their keys against ``lookup_df``."""
    validated = validate_messages(messages.select("publish_ts", "payload"), key)
    key_counts = materialize(
        validated.groupBy(
            floor_time("publish_ts", window_s).alias("window_start"), "reason", key
        ).count()
    )
    lookup_keys = prefilter_by_keys(lookup_df.select(key), key_counts, key).distinct()
    joined = lookup_join(
        key_counts, lookup_keys.withColumn("known", F.lit(True)), [key]
    )
    reason = F.col("reason")
    is_match = F.col("known").isNotNull()
    conditions = (
        reason == MALFORMED,
        reason == MISSING_KEY,
        is_match,
        reason.isNull() & ~is_match,
    )
    return joined.groupBy("window_start").agg(
        *(
            F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
            for name, cond in zip(OUTCOMES, conditions)
        )
    )


def get_outcome_table(folders: JobFolders) -> UpsertTable:
    """Return the table of outcome counts, partitioned by day.

    Upserts add to the stored counts, so a message is counted in its window no matter how late it arrives.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in OUTCOMES)
        )

    return UpsertTable(
        folders.results, COUNT_SCHEMA, period_number("window_start", DAY), sum_counts
    )


def start_outcome_counts(
    messages: DataFrame,
    read_lookup: Callable[[SparkSession], DataFrame],
    key: str,
    folders: JobFolders,
    window_s: int = EVENT_WINDOW_S,
    every: str | None = None,
) -> StreamingQuery:
    """Start upserting each batch's outcome counts into the table returned by :func:`get_outcome_table`."""
    table = get_outcome_table(folders)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold_in(
            count_outcomes(batch_df, read_lookup(batch_df.sparkSession), key, window_s),
            batch_id,
        )

    return start_batches(messages, process_batch, folders, every)
