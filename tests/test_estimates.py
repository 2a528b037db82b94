"""Tests that estimates match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millweir.operators.sampling import sample_per_group
from millweir.operators.sketches import KeyBloomFilter, find_heavy_hitters
from millweir.plans import estimates
from tests import plain
from tests.support import assert_rows, read_rows, collect_tuples


def expected_user_counts(data_dir):
    counts = Counter(
        plain.member(row["payload"], "user_id")
        for row in read_rows(data_dir, "queue_messages")
    )
    del counts[None]
    return counts


def test_approx_distinct_keys(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in read_rows(data_dir, "queue_messages"):
        for field in ("user_id", "first_name"):
            if (value := plain.member(row["payload"], field)) is not None:
                values_by_group[
                    field, row["publish_ts"].replace(minute=0, second=0, microsecond=0)
                ].append(value)
                values_by_group[field, None].append(value)
    rows = collect_tuples(estimates.approx_distinct_keys(spark, data_dir))
    assert_rows(
        [row[:3] for row in rows],
        [(*group, len(values)) for group, values in values_by_group.items()],
    )
    for field, hour, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(values_by_group[field, hour])), rel=0.03
        )


def test_approx_hot_keys(spark, data_dir):
    counts = expected_user_counts(data_dir)
    expected = [
        (user_id, count, counts.total())
        for user_id, count in counts.items()
        if 100 * count >= counts.total()
    ]
    assert_rows(estimates.approx_hot_keys(spark, data_dir), expected)


def test_finds_heavy_hitter_at_exact_threshold_among_rare_keys(spark):
    keys_df = spark.range(100_000).select(
        F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert_rows(find_heavy_hitters(keys_df, "key", 0.01), [(-1, 1_000, 100_000)])


def test_approx_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for call in plain.once(read_rows(data_dir, "model_calls"), "call_id"):
        if call["end_s"] is not None:
            latencies[call["model_name"], call["status"]].append(
                call["end_s"] - call["start_s"]
            )
    rows = estimates.approx_latency_percentiles(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*group, len(values)) for group, values in latencies.items()],
    )
    for model, status, count, *percentiles in rows:
        sorted_latencies = sorted(latencies[model, status])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_latencies[max(min_rank, 1) - 1]
                <= value
                <= sorted_latencies[min(max_rank, count) - 1]
            )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    known_user_ids = {
        account["user_id"] for account in read_rows(data_dir, "user_accounts")
    }
    rows = estimates.approx_lookup_prefilter(spark, data_dir).collect()
    assert {row.user_id: row.messages for row in rows} == expected_user_counts(data_dir)
    assert all(row.may_match for row in rows if row.user_id in known_user_ids)
    false_positive_flags = [
        row.may_match for row in rows if row.user_id not in known_user_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def test_persisted_bloom_filter_is_compact_and_usable_without_source_table(
    spark, tmp_path
):
    def create_keys_df(start, stop):
        return spark.range(start, stop).select(F.col("id").cast("string").alias("key"))

    KeyBloomFilter(f"{tmp_path}/filter").build(create_keys_df(0, 200_000), "key")
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir())
        < 3 * 200_000
    )
    bloom_filter = KeyBloomFilter(f"{tmp_path}/filter")
    assert (
        bloom_filter.with_may_match(create_keys_df(0, 200_000), "key")
        .where("NOT may_match")
        .isEmpty()
    )
    assert (
        bloom_filter.with_may_match(create_keys_df(-100_000, 0), "key")
        .where("may_match")
        .count()
        < 200
    )


def test_sample_per_group_selects_rows_with_smallest_hashes(spark):
    group_col = F.when(F.col("id") < 5, "small").when(F.col("id") % 2 == 0, "even")
    df = spark.range(20_000).withColumn("group", group_col)
    ids_by_group = defaultdict(list)
    for row_id, group, _ in sorted(
        collect_tuples(df.select("*", F.xxhash64("id"))), key=lambda row: row[2] % 2**64
    ):
        ids_by_group[group].append(row_id)
    expected = [
        (row_id, group, len(row_ids))
        for group, row_ids in ids_by_group.items()
        for row_id in row_ids[:50]
    ]
    assert_rows(sample_per_group(df.union(df), "id", "group", 50), expected)


def test_approx_pii_share(spark, data_dir):
    names = {row["name"].lower() for row in read_rows(data_dir, "known_names")}
    pii_flags = defaultdict(list)
    for note in plain.once(read_rows(data_dir, "support_notes"), "note_id"):
        pii_flags[note["channel"]].append(bool(plain.findings(note["body"], names)))
    for sample_size, tolerance in ((2_000, 0.05), (100, 0.15)):
        rows = estimates.approx_pii_share(spark, data_dir, sample_size).collect()
        assert_rows(
            [row[:3] for row in rows],
            [(c, len(f), min(len(f), sample_size)) for c, f in pii_flags.items()],
        )
        for channel, total, sampled, share in rows:
            assert share == pytest.approx(
                sum(pii_flags[channel]) / total, abs=tolerance if sampled < total else 0
            )
