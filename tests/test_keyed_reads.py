"""Tests that looking up a few keys scans only a small fraction of a table or cache."""

import pytest
from pyspark.sql import functions as F

from millweir.operators import joins
from millweir.operators.joins import prefilter_by_keys
from millweir.operators.keyed_table import KeyedTable
from millweir.streaming import state_log
from millweir.streaming.keyed_lookups import WarehouseTable
from millweir.streaming.state_log import StateLog
from tests.support import assert_rows, create_df


def keys(spark, *values):
    return create_df(spark, [(value,) for value in values], "key string")


def make_keyed_range(spark, *bounds):
    return spark.range(*bounds).select(F.col("id").cast("string").alias("key"), "id")


def count_scanned_rows(df):
    """Execute the query and return its file scan's output row count. The plan must not contain shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_keyed_table_prunes_scan_and_fetches_appended_rows(spark, tmp_path):
    KeyedTable.create(
        make_keyed_range(spark, 64_000), "key", f"{tmp_path}/table", buckets=64
    )
    table = KeyedTable(spark, f"{tmp_path}/table")
    assert 0 < count_scanned_rows(table.candidates(keys(spark, "7", "8"))) < 2_500
    assert (
        count_scanned_rows(table.candidates(keys(spark, "7 and absent")))
        == count_scanned_rows(table.candidates(keys(spark)))
        == 0
    )

    table.append(
        create_df(
            spark,
            [("7", -1), ("", -2), ("it's \\\"", -3), (None, -4)],
            "key string, id bigint",
        )
    )
    fetched_df = table.fetch(keys(spark, "7", "7", "", "it's \\\"", " 7", None))
    assert_rows(
        fetched_df,
        [("7", 2, 7), ("7", 2, -1), ("", 1, -2), ("it's \\\"", 1, -3), (" 7", 0, None)],
    )


def test_small_key_set_prunes_scan_of_range_partitioned_table(spark, tmp_path):
    make_keyed_range(spark, 40_000).repartitionByRange(20, "key").write.parquet(
        f"{tmp_path}/table"
    )
    table = WarehouseTable(
        lambda session: session.read.parquet(f"{tmp_path}/table"), "key"
    )
    assert_rows(table.rows_for(keys(spark, "1", "9999")), [("1", 1), ("9999", 9_999)])
    assert (
        count_scanned_rows(
            prefilter_by_keys(table.read(spark), keys(spark, "1", "9999"), "key")
        )
        < 8_000
    )


@pytest.mark.parametrize(("max_hashes", "rows"), [(1_000, 600), (599, 5_000)])
def test_prefilter_broadcasts_key_hashes_only_within_limit(
    spark, monkeypatch, max_hashes, rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_HASHES", max_hashes)
    assert (
        prefilter_by_keys(
            make_keyed_range(spark, 5_000), make_keyed_range(spark, 600), "key"
        ).count()
        == rows
    )


def test_small_table_is_prefiltered_only_for_small_key_sets(spark):
    df = make_keyed_range(spark, 5_000)
    assert (
        prefilter_by_keys(df, keys(spark, "1", "2"), "key", small_bytes=10**6).count()
        == 2
    )
    assert (
        prefilter_by_keys(df, make_keyed_range(spark, 600), "key", small_bytes=10**6)
        is df
    )
    assert (
        prefilter_by_keys(
            df, make_keyed_range(spark, 600), "key", small_bytes=100
        ).count()
        == 600
    )


def test_log_compaction_does_not_rewrite_large_old_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_log, "BATCHES_BETWEEN_COMPACTIONS", 2)
    log = StateLog(str(tmp_path), sorted_by="key")
    log.append_once(
        make_keyed_range(spark, 100_000, 200_000).repartitionByRange(10, "key"), 0
    )
    (old_segment,) = tmp_path.glob("write_*")
    for batch_id in range(1, 7):
        log.append_once(make_keyed_range(spark, batch_id, batch_id + 1), batch_id)
    segment_dirs = {path.split("/")[-2] for path in log.read(spark).inputFiles()}
    assert (
        old_segment.name in segment_dirs
        and len(segment_dirs) == 3
        and log.read(spark).count() == 100_006
    )
    assert (
        count_scanned_rows(
            prefilter_by_keys(log.read(spark), keys(spark, "3", "150000"), "key")
        )
        < 20_000
    )
