"""Tests that skew-safe operators match their native Spark equivalents and split hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millweir.operators.joins import as_of_join, get_latest_per_key, lookup_join
from millweir.operators.layout import collect_if_small, repartition_for_parallelism
from millweir.operators.ordering import (
    with_window_columns,
    range_bucket_id,
    with_row_index,
)
from millweir.session import session_settings
from tests.support import assert_rows, at, create_df, get_query_plans, collect_tuples


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame with key 0 in every third row and a null key in a tenth of the remaining rows."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 5_000
    )
    return spark.range(num_rows).withColumn("key", key)


def make_even_keys_df(spark):
    return spark.range(0, 4_000, 2).select(
        F.col("id").cast("int").alias("key"), (F.col("id") + 1).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_join_matches_native_join(spark, no_broadcast, how):
    df = make_skewed_df(spark, 3_000)
    lookup_df = make_even_keys_df(spark)
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_hot_key_is_split_across_partitions(spark, no_broadcast):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            make_skewed_df(spark), make_even_keys_df(spark), ["key"]
        )
        partition_sizes = Counter(
            partition
            for partition, _ in collect_tuples(
                joined_df.select(F.spark_partition_id(), "value")
            )
        )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_detection_on_partial_join_key_preserves_results(spark, no_broadcast, how):
    df = make_skewed_df(spark, 3_000).withColumn(
        "version", F.nullif(F.col("id") % 4, F.lit(3))
    )
    lookup_df = make_even_keys_df(spark).withColumn(
        "version", F.explode(F.lit([0, 1, 1]))
    )
    join_keys = ["version", "key"]
    joined_df = lookup_join(df, lookup_df, join_keys, how, traffic=df.select("key"))
    assert_rows(joined_df, collect_tuples(df.join(lookup_df, join_keys, how)))


def test_hot_key_detected_from_traffic_is_split_without_materializing_input(
    spark, no_broadcast
):
    df = make_skewed_df(spark).crossJoin(F.broadcast(spark.range(1).toDF("version")))
    lookup_df = make_even_keys_df(spark).withColumn("version", F.lit(0))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df,
            lookup_df,
            ["version", "key"],
            traffic=make_skewed_df(spark).select("key"),
        )
        partition_sizes = Counter(
            partition
            for partition, _ in collect_tuples(
                joined_df.select(F.spark_partition_id(), "value")
            )
        )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()
    assert joined_df.inputFiles() == []


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_query_plans(
        lookup_join(make_skewed_df(spark), make_even_keys_df(spark), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_prefiltered_by_small_batch_keys(spark):
    lookup_df = spark.range(3_000_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = lookup_join(
        create_df(spark, [(5,), (5,), (-1,), (None,)], "key bigint"), lookup_df, ["key"]
    )
    assert_rows(joined_df, [(5, 10), (5, 10), (-1, None), (None, None)])
    assert "hashpartitioning" not in get_query_plans(joined_df)


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    spark.range(2_000).selectExpr(
        "id AS key", "repeat('x', 2000) AS value"
    ).write.parquet(f"{tmp_path}/lookup")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        joined_df = lookup_join(
            make_skewed_df(spark), spark.read.parquet(f"{tmp_path}/lookup"), ["key"]
        )
        assert "Broadcast" not in get_query_plans(joined_df)


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        "key string, number int, value string",
    )
    assert_rows(
        get_latest_per_key(df, ["key"], ["number"]), [("a", 2, None), (None, 1, "x")]
    )


@pytest.mark.parametrize("max_broadcast", [1_000, 3], ids=["few marks", "many marks"])
def test_as_of_join_matches_latest_version_at_or_before_timestamp(spark, max_broadcast):
    rng = random.Random(1)
    versions = [(at(rng.randrange(10, 60)), version_id) for version_id in range(70)]
    timestamps = [None, *(at(rng.randrange(140) / 2) for _ in range(400))]
    expected = [
        (ts, *max((v for v in versions if ts and v[0] <= ts), default=(None, None)))
        for ts in timestamps
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "time timestamp")
    versions_df = create_df(spark, versions, "since timestamp, id int")
    versions_df = versions_df.selectExpr("since", "since AS copy", "id")
    assert_rows(
        as_of_join(df, "time", versions_df, ["since", "id"], max_broadcast), expected
    )


def test_with_window_columns_matches_native_window_functions(spark):
    value = F.when(F.col("id") % 7 != 0, F.col("id").cast("string"))
    df = (
        make_skewed_df(spark, 6_000)
        .fillna(-1)
        .withColumns({"time": F.xxhash64("id") % 500, "value": value})
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.select(
        "*", *(f.over(window) for f in (F.sum("id"), F.lag("value"), F.lead("value")))
    )
    window_kwargs = {
        "sums": {"total": F.col("id")},
        "previous": {"last": value},
        "following": {"next": value},
    }
    result_df = with_window_columns(df, ["key"], ["time", "id"], **window_kwargs)
    assert_rows(
        result_df.select(*df.columns, "total", "last", "next"),
        collect_tuples(expected_df),
    )


def test_max_over_preceding_rows_spans_range_buckets(spark):
    df = make_skewed_df(spark, 3_000).fillna(-1).withColumn("value", F.xxhash64("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_window_columns(
        df, ["key"], ["id"], earlier_maxima={"peak": F.col("value")}
    )
    assert_rows(
        result_df.select("id", "peak"),
        collect_tuples(df.select("id", F.max("value").over(preceding_window))),
    )


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(16_000).select(F.exp(F.col("id") / 100).alias("value"))
    bucket_sizes = Counter(collect_tuples(df.select(range_bucket_id(df, "value"))))
    assert len(bucket_sizes) == 16 and max(bucket_sizes.values()) < 1_300


def test_repartition_for_parallelism_skips_tiny_and_large_inputs(spark):
    assert (
        repartition_for_parallelism(
            spark.range(500_000, numPartitions=1)
        ).rdd.getNumPartitions()
        > 1
    )
    for df in (spark.range(10), spark.range(10**12)):
        assert repartition_for_parallelism(df) is df


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert len(collect_if_small(spark.range(5), 5)) == 5
    assert collect_if_small(spark.range(10**12), 5) is None


@pytest.mark.parametrize("count", [0, 500])
def test_row_index_is_contiguous_across_partitions(spark, count):
    names = [f"name{i}" for i in range(count)]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = with_row_index(
            create_df(spark, zip(names), "name string"), "position", ["name"]
        )
    assert_rows(indexed_df, zip(sorted(names), range(count)))
