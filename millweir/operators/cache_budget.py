"""Simulate an expire-after-write TTL cache to count the backend calls that a request log would cause.

Whether a request misses the cache depends on the previous call, so each key's requests form a chain.
Most keys are processed as an array in a single row. Hot keys with too many requests for that use
distributed pointer doubling, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions.times import MICROS_PER_SECOND
from millweir.operators.joins import lookup_join
from millweir.operators.ordering import with_window_columns
from millweir.sources.scratch import IterationCheckpoint, materialize

MAX_TIMESTAMPS_PER_ROW = 250_000


def simulate_ttl_cache(
    requests: DataFrame,
    key: str,
    time_col: str,
    ttls_s: Sequence[int],
    max_timestamps_per_row: int = MAX_TIMESTAMPS_PER_ROW,
) -> DataFrame:
    """Return the backend ``calls``, cache ``hits`` and ``last_call_ts`` for each ``ttl_s`` and key."""
    if min(ttls_s) <= 0:
        raise ValueError("lifetimes must be positive")
    timestamps = materialize(
        requests.groupBy(key, F.unix_micros(time_col).alias("at")).agg(
            F.count("*").alias("requests")
        )
    )
    key_counts = timestamps.groupBy(key).agg(
        F.count("*").alias("times"), F.sum("requests").alias("requests")
    )
    hot_keys = key_counts.where(F.col("times") > max_timestamps_per_row).drop("times")
    ttl = F.explode(F.lit(list(ttls_s)))

    if hot_keys.isEmpty():
        chains = _walk_chains(timestamps, key, ttl)
    else:
        hot_keys = materialize(hot_keys)
        hot_rows = lookup_join(
            timestamps, hot_keys.select(key), [key], "semi"
        ).withColumn("ttl_s", ttl)
        regular_rows = lookup_join(timestamps, hot_keys.select(key), [key], "anti")
        chains = _walk_chains(regular_rows, key, ttl).unionByName(
            _walk_chains_by_doubling(hot_rows, key).join(hot_keys, key)
        )
    hits = F.col("requests") - F.col("calls")
    last_call = F.timestamp_micros("last_call")
    return chains.select(
        "ttl_s", key, "calls", hits.alias("hits"), last_call.alias("last_call_ts")
    )


def _ttl_micros() -> Column:
    return F.col("ttl_s").cast("bigint") * MICROS_PER_SECOND


def _walk_chains(timestamps: DataFrame, key: str, ttl: Column) -> DataFrame:
    def update_state(state: Column, request_ts: Column) -> Column:
        new_call = F.struct(
            (state["calls"] + 1).alias("calls"), request_ts.alias("last_call")
        )
        return F.when(
            request_ts >= state["last_call"] + _ttl_micros(), new_call
        ).otherwise(state)

    initial_state = F.struct(
        F.lit(1).cast("bigint").alias("calls"), F.get("times", 0).alias("last_call")
    )
    return (
        timestamps.groupBy(key)
        .agg(
            F.sort_array(F.collect_list("at")).alias("times"),
            F.sum("requests").alias("requests"),
        )
        .withColumn("ttl_s", ttl)
        .select(
            key,
            "ttl_s",
            "requests",
            F.aggregate("times", initial_state, update_state).alias("chain"),
        )
        .select(key, "ttl_s", "requests", "chain.*")
    )


def _walk_chains_by_doubling(timestamps: DataFrame, key: str) -> DataFrame:
    """Traverse each chain from its first timestamp by pointer doubling: each pass doubles the calls a link spans."""
    chain_keys = [key, "ttl_s"]
    # Sort request and expiry timestamps into one timeline. Requests before a call's expiry would be
    # cache hits, so the first request at or after the expiry triggers the next call.
    events = F.array(
        F.struct(
            (F.col("at") + _ttl_micros()).alias("point"), F.lit(0).alias("is_time")
        ),
        F.struct(F.col("at").alias("point"), F.lit(1).alias("is_time")),
    )
    timeline = timestamps.select(*chain_keys, "at", F.inline(events))
    counts = {"node": 1 - F.col("is_time"), "covered": F.col("is_time")}
    expiries = with_window_columns(
        timeline, chain_keys, ["point", "is_time"], sums=counts
    ).where(F.col("is_time") == 0)
    checkpoint = IterationCheckpoint()
    links = checkpoint.replace(
        expiries.select(
            *chain_keys,
            "node",
            (F.col("covered") + 1).alias("next"),
            F.lit(1).cast("bigint").alias("calls"),
            F.col("at").alias("last_call"),
        )
    )
    is_head = F.col("node") == 1
    while not links.where(is_head & F.col("next").isNotNull()).isEmpty():
        # As chains merge, prune non-head nodes with no incoming link: they are unreachable from the head.
        targets = links.select(
            *chain_keys, F.explode(F.array("next", F.lit(1))).alias("node")
        ).distinct()
        link = F.struct("next", "calls", "last_call")
        successors = links.select(
            *chain_keys, F.col("node").alias("next"), link.alias("onward")
        )
        links = checkpoint.replace(
            lookup_join(
                links.join(targets, [*chain_keys, "node"], "semi"),
                successors,
                [*chain_keys, "next"],
            ).select(
                *chain_keys,
                "node",
                F.col("onward.next").alias("next"),
                (F.col("calls") + F.coalesce("onward.calls", F.lit(0))).alias("calls"),
                F.coalesce("onward.last_call", "last_call").alias("last_call"),
            )
        )
    return links.where(is_head).select(*chain_keys, "calls", "last_call")
