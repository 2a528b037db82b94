"""Latency, concurrency and retry metrics for a log of model calls with ``start_s`` and ``end_s`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.operators.ordering import with_window_columns


def latency() -> Column:
    """Return the call duration in seconds, or null for an unfinished call."""
    return F.col("end_s") - F.col("start_s")


def latency_summary(calls: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute call counts, min/max/mean latency, and elapsed time from the first start to the last end."""
    return calls.groupBy(*group_cols).agg(
        F.count("start_s").alias("calls"),
        F.count("end_s").alias("finished"),
        F.min(latency()).alias("min_s"),
        F.max(latency()).alias("max_s"),
        F.avg(latency()).alias("mean_s"),
        (F.max("end_s") - F.min("start_s")).alias("elapsed_s"),
    )


def latency_percentiles(
    calls: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate the named latency quantiles of finished calls, using one mergeable sketch per group."""
    sketch = F.percentile_approx(
        latency(), list(quantiles.values()), round(1 / rank_error)
    )
    stats = (
        calls.dropna(subset="end_s")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("calls"), sketch.alias("_values"))
    )
    return stats.select(
        *group_cols,
        "calls",
        *(F.get("_values", i).alias(name) for i, name in enumerate(quantiles)),
    )


def concurrency(calls: DataFrame, run_col: str) -> DataFrame:
    """Compute each run's ``peak`` concurrency, peak start time, busy time and mean concurrency while busy.

    A call is in flight over the half-open interval ``[start_s, end_s)``, so back-to-back calls don't overlap.
    """
    events = F.array(
        F.struct(F.col("start_s").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_s").alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        calls.where(F.col("end_s") > F.col("start_s"))
        .select(run_col, F.inline(events))
        .groupBy(run_col, "at")
        .agg(F.sum("change").alias("change"))
    )
    intervals = with_window_columns(
        deltas,
        [run_col],
        ["at"],
        sums={"in_flight": F.col("change")},
        following={"until": F.col("at")},
    )
    in_flight = F.col("in_flight")
    busy_s = F.when(in_flight > 0, F.col("until") - F.col("at"))
    peak = F.max(in_flight)
    # Clamp to [1, peak], since floating-point error in the two sums could push the ratio out of range.
    mean = F.least(
        F.greatest(F.sum(busy_s * in_flight) / F.sum(busy_s), F.lit(1.0)), peak
    )
    return intervals.groupBy(run_col).agg(
        peak.cast("int").alias("peak"),
        F.min_by("at", F.struct(-in_flight, "at")).alias("peak_start_s"),
        F.sum(busy_s).alias("busy_s"),
        mean.alias("mean_in_flight"),
    )


def retry_outcomes(calls: DataFrame, task_keys: Sequence[str]) -> DataFrame:
    """Count tasks by final model, final status and number of attempts.

    ``wasted_s`` is the total duration of their non-final attempts.
    """
    duration = F.coalesce(latency(), F.lit(0.0))
    last_attempt = F.max_by(
        F.struct("model_name", "status", duration.alias("duration")),
        F.struct("start_s", "call_id"),
    )
    tasks = calls.groupBy(*task_keys).agg(
        F.count("*").cast("int").alias("attempts"),
        F.sum(duration).alias("spent"),
        last_attempt.alias("last"),
    )
    return tasks.groupBy(
        F.col("last.model_name"), F.col("last.status").alias("final_status"), "attempts"
    ).agg(
        F.count("*").alias("tasks"),
        F.sum(F.col("spent") - F.col("last.duration")).alias("wasted_s"),
    )
