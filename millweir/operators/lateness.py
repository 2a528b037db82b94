"""Measure late-arriving stream data and how much of it a watermark would drop from windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millweir.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    seconds_between,
)
from millweir.operators.joins import lookup_join
from millweir.operators.ordering import with_window_columns


def build_lateness_report(
    deliveries: DataFrame, allowed_lateness_s: Sequence[int], window_s: int
) -> DataFrame:
    """Report ``deliveries``, ``dropped``, ``lost_messages`` and ``max_lag_s`` per allowed lateness and publish hour.

    A row's watermark is the maximum ``publish_ts`` that arrived strictly before it, minus the allowed lateness.
    The row is dropped if its window ends at or before the watermark, and a message is lost if all its rows in
    that hour are dropped. Lateness is computed once per row; the thresholds are only applied in the per-message
    aggregation.
    """
    df = deliveries.select(
        "message_id",
        "publish_ts",
        "arrival_ts",
        F.unix_micros("arrival_ts").alias("arrival"),
    )
    arrivals = df.groupBy("arrival").agg(
        F.max(F.unix_micros("publish_ts")).alias("newest")
    )
    progress = with_window_columns(
        arrivals, [], ["arrival"], earlier_maxima={"seen": F.col("newest")}
    ).drop("newest")

    lateness = (
        F.col("seen")
        - F.unix_micros(floor_time("publish_ts", window_s))
        - window_s * MICROS_PER_SECOND
    )
    dropped_cols = {
        seconds: f"dropped_{index}" for index, seconds in enumerate(allowed_lateness_s)
    }
    hour = floor_time("publish_ts", HOUR).alias("hour_start")
    message_stats = (
        lookup_join(df, progress, ["arrival"])
        .groupBy(hour, "message_id")
        .agg(
            F.count("*").alias("rows"),
            F.max(seconds_between("publish_ts", "arrival_ts")).alias("lag_s"),
            *(
                F.count_if(lateness >= seconds * MICROS_PER_SECOND).alias(name)
                for seconds, name in dropped_cols.items()
            ),
        )
    )
    losses = (
        F.struct(
            F.lit(seconds).alias("allowed_s"),
            F.sum(name).alias("dropped"),
            F.count_if(F.col(name) == F.col("rows")).alias("lost_messages"),
        )
        for seconds, name in dropped_cols.items()
    )
    hourly_stats = message_stats.groupBy("hour_start").agg(
        F.sum("rows").alias("deliveries"),
        F.max("lag_s").alias("max_lag_s"),
        F.array(*losses).alias("losses"),
    )
    output_cols = [
        "allowed_s",
        "hour_start",
        "deliveries",
        "dropped",
        "lost_messages",
        "max_lag_s",
    ]
    return hourly_stats.select("*", F.inline("losses")).select(output_cols)
