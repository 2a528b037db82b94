"""Joins that tolerate skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from millweir.functions.arrays import count_leading, literal_array
from millweir.functions.constants import is_in
from millweir.operators.layout import (
    collect_if_small,
    estimate_in_memory_bytes,
    estimate_size_bytes,
    row_hash,
    stored,
)
from millweir.operators.ordering import with_window_columns
from millweir.session import get_broadcast_threshold, get_shuffle_partitions

MAX_BROADCAST_MARKS = 10_000
MAX_PUSHED_KEYS, MAX_PUSHED_KEY_BYTES = 500, 1_000
MAX_BROADCAST_KEY_HASHES = 2_000_000
# The broadcast threshold applies to compressed file size. The in-memory size may exceed it by this factor.
MAX_EXPANSION = 8


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    confidential: bool = False,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be skewed, to a lookup table of any size.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast if its in-memory size also fits, which
    avoids shuffling ``rows``. A larger lookup is first filtered to the keys in ``rows`` if there are few of them,
    as in a micro-batch. If it is still too large, the join falls back to :func:`salted_join`.

    Without ``traffic`` for hot key detection, the salted join reads ``rows`` twice, so they are materialized first
    unless ``confidential`` is set. ``how`` is left, inner, semi or anti.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if estimate_size_bytes(lookup) > threshold:
        if estimate_size_bytes(rows.select(*keys)) <= threshold:
            lookup = _prefilter_lookup(lookup, rows, keys)
        lookup = stored(lookup)
    if estimate_size_bytes(lookup) <= threshold:
        if estimate_in_memory_bytes(lookup) <= MAX_EXPANSION * threshold:
            return rows.join(F.broadcast(lookup), list(keys), how)
        lookup = lookup.hint("merge")
    if traffic is None and not confidential:
        rows = stored(rows)
    return salted_join(rows, lookup, keys, how, traffic=traffic)


def _prefilter_lookup(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``lookup`` to the keys in ``rows``. Broadcasts key hashes, which stay small even for wide keys."""
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    key_hashes_df = rows.select(key_hash.alias("_key_hash")).distinct()
    return lookup.join(
        F.broadcast(key_hashes_df), key_hash == F.col("_key_hash"), "semi"
    )


def collect_pushdown_keys(rows: DataFrame, key: str) -> list[str] | None:
    """Collect distinct non-null string keys for predicate pushdown, or return ``None`` if too many or too long."""
    short_key = F.when(F.octet_length(key) <= MAX_PUSHED_KEY_BYTES, F.col(key))
    values = [
        row[0]
        for row in rows.dropna(subset=key)
        .select(short_key)
        .distinct()
        .take(MAX_PUSHED_KEYS + 1)
    ]
    return values if len(values) <= MAX_PUSHED_KEYS and None not in values else None


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, key: str, small_bytes: int = 0
) -> DataFrame:
    """Filter ``table`` to the string ``key`` values in ``rows`` without shuffling it. Unmatched rows may remain.

    With no keys, nothing is read. A few keys are pushed down as a predicate, so the scan skips files and row groups.
    Up to :data:`MAX_BROADCAST_KEY_HASHES` keys are broadcast as hashes. Beyond that the table is returned unfiltered,
    as is a table of at most ``small_bytes``, where a full scan is cheaper than counting and broadcasting many keys.
    """
    if (size_bytes := estimate_size_bytes(table)) == 0:
        return table
    if (pushdown_keys := collect_pushdown_keys(rows, key)) is not None:
        return table.where(is_in(F.col(key).cast("string"), pushdown_keys))
    should_prefilter = (
        size_bytes > small_bytes
        and rows.select(key).distinct().count() <= MAX_BROADCAST_KEY_HASHES
    )
    return _prefilter_lookup(table, rows, [key]) if should_prefilter else table


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join with salting, spreading each hot key in ``rows`` across tasks according to its frequency.

    Only the lookup rows for hot keys are replicated. Adaptive query execution (AQE) isn't enough here: by
    default it doesn't split a join that shares its partitioning with an upstream or downstream aggregation.

    If given, ``traffic`` is used to detect hot keys. It holds some or all of the key columns of ``rows``, from a
    source that is cheaper to read. A subset is enough, since a composite key is never more frequent than its parts.
    """
    traffic = rows.select(*keys) if traffic is None else traffic
    salt_factors = _compute_salt_factors(traffic, traffic.columns)
    if salt_factors is None:
        return rows.join(lookup, list(keys), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed_df = df.withColumn("_key_hash", F.xxhash64(*traffic.columns)).withColumn(
            "_splits", salt_factors
        )
        return keyed_df.withColumn("_salt", salt).drop("_key_hash", "_splits")

    num_salts = F.col("_splits")
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable across task retries.
    row_salt = F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), row_hash(rows)), num_salts)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    return (
        with_salt(rows, row_salt)
        .join(with_salt(cast_lookup, all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _compute_salt_factors(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression mapping ``_key_hash`` to a power-of-two salt factor, or ``None`` if no key is hot.

    A key is hot if it exceeds half the average rows per task, so there are at most two per shuffle partition.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    counts_df = rows.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    rollup_df = counts_df.rollup("_key_hash").agg(F.sum("count").alias("rows"))
    top_counts = {
        row["_key_hash"]: row["rows"]
        for row in rollup_df.orderBy(F.desc("rows")).take(max_hot_keys + 1)
    }
    skew_threshold = max(1.0, top_counts.pop(None, 0) / max_hot_keys)
    hot_keys: dict[int, list[str]] = {}
    for key_hash, count in top_counts.items():
        if count > skew_threshold:
            hot_keys.setdefault(
                2 ** math.ceil(math.log2(4 * count / skew_threshold)), []
            ).append(f"{key_hash}L")
    cases = " ".join(
        f"WHEN _key_hash IN ({', '.join(hashes)}) THEN {factor}"
        for factor, hashes in hot_keys.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END") if hot_keys else None


def as_of_join(
    rows: DataFrame,
    time_col: Column | str,
    right_df: DataFrame,
    order_by: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_MARKS,
) -> DataFrame:
    """Add the columns of the latest ``right_df`` record at or before each row's ``time_col``, or nulls if none.

    ``order_by`` lists the time column of ``right_df`` (a timestamp or integer, omitted from the output), followed
    by any tie-breakers. The columns of ``right_df`` must be numbers, strings or timestamps. Up to ``max_broadcast``
    records are inlined in the query plan and searched without a shuffle; larger inputs use a range-partitioned join.
    """
    left_time, right_time = (
        F.col(time_col) if isinstance(time_col, str) else time_col
    ), F.col(order_by[0])
    if right_df.schema[order_by[0]].dataType == TimestampType():
        left_time, right_time = F.unix_micros(left_time), F.unix_micros(right_time)
    lookup_df = right_df.withColumn("_from", right_time).drop(order_by[0])
    sort_cols = ["_from", *order_by[1:]]
    collected = collect_if_small(lookup_df, max_broadcast)
    if collected is None:
        return _range_partitioned_as_of_join(rows, left_time, lookup_df, sort_cols)
    collected = collected.sort_by([(name, "ascending") for name in sort_cols])
    num_preceding = count_leading(
        literal_array(collected["_from"].to_pylist(), "bigint"),
        lambda start: start <= left_time,
    )

    def lookup_value(name: str, dtype: str) -> Column:
        if dtype == "timestamp":
            return F.timestamp_micros(
                F.get(
                    literal_array(
                        collected[name].cast(pa.int64()).to_pylist(), "bigint"
                    ),
                    "_mark",
                )
            )
        return F.get(literal_array(collected[name].to_pylist(), dtype), "_mark")

    values = {
        name: lookup_value(name, dtype)
        for name, dtype in lookup_df.drop("_from").dtypes
    }
    return rows.withColumn("_mark", num_preceding - 1).withColumns(values).drop("_mark")


def _range_partitioned_as_of_join(
    rows: DataFrame, left_time: Column, right_df: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Union ``right_df`` with the distinct left-side times and match them by a running count of right-side rows."""
    probes = (
        rows.select(left_time.alias("_from"))
        .dropna()
        .distinct()
        .withColumn("_is_probe", F.lit(True))
    )
    timeline = right_df.withColumn("_is_probe", F.lit(False)).unionByName(
        probes, allowMissingColumns=True
    )
    order_by = [sort_cols[0], "_is_probe", *sort_cols[1:]]
    indexed_df = with_window_columns(
        timeline, [], order_by, sums={"_mark": (~F.col("_is_probe")).cast("bigint")}
    )
    lookup_df = indexed_df.where(~F.col("_is_probe")).drop("_from", "_is_probe")
    matched_df = lookup_join(
        indexed_df.where("_is_probe").select("_from", "_mark"), lookup_df, ["_mark"]
    ).drop("_mark")
    return lookup_join(rows.withColumn("_from", left_time), matched_df, ["_from"]).drop(
        "_from"
    )
