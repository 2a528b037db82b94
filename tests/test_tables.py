"""Tests for output tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millweir.plans import settings
from millweir.session import run_concurrently, session_settings
from millweir.sources import files, scratch
from millweir.sources.tables import BatchTable, VersionedTable
from millweir.sources.warehouse import LookupTable
from millweir.streaming import upserts
from tests.support import assert_rows, create_df, read_stored_text

SCHEMA = "hour int, text string"


def make_failing_df(spark):
    return create_df(spark, [(1, "x")], SCHEMA).withColumn(
        "text", F.raise_error("stopped").cast("string")
    )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(f"{tmp_path}/table")
    assert_rows(table.read(spark, SCHEMA), [])
    with pytest.raises(PySparkException):
        table.append_once(make_failing_df(spark), 0)
    assert_rows(table.read(spark, SCHEMA), [])
    for batch_id, text in [(0, "first"), (0, "again"), (1, "second")]:
        table.append_once(create_df(spark, [(1, text)], SCHEMA), batch_id)
    assert_rows(spark.read.parquet(table.path), [(1, "first", 0), (1, "second", 1)])
    assert_rows(table.read_batch(spark, SCHEMA, 0), [(1, "first")])


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(str(tmp_path))
    table.replace(create_df(spark, [(1, "old")], SCHEMA))
    snapshot_df = table.read(spark)
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    table.append(create_df(spark, [(2, "added")], SCHEMA))
    assert_rows(table.read(spark), [(1, "old"), (2, "added")])
    table.replace(table.read(spark).where("hour = 2"))
    assert_rows(table.read(spark), [(2, "added")])
    assert_rows(snapshot_df, [(1, "old")])


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(str(tmp_path), "hour")
    table.replace(create_df(spark, [(-1, "a"), (2, "b"), (3, "c")], SCHEMA))
    table.replace(create_df(spark, [(2, "new")], SCHEMA), partitions=[2, 3])
    with pytest.raises(ValueError, match="part=9"):
        table.replace(create_df(spark, [(9, "stray")], SCHEMA), partitions=[2])
    assert_rows(table.read(spark), [(-1, "a"), (2, "new")])
    assert_rows(table.read(spark, partitions=[2, 3]), [(2, "new")])
    assert table.partitions(spark) == {-1, 2, 3}


def test_remove_superseded_deletes_only_folders_from_current_run(spark, tmp_path):
    VersionedTable(str(tmp_path), "hour").replace(
        create_df(spark, [(1, "earlier run")], SCHEMA)
    )
    table = VersionedTable(str(tmp_path), "hour")
    table.replace(create_df(spark, [(1, "superseded"), (2, "kept")], SCHEMA))
    table.replace(create_df(spark, [(1, "current")], SCHEMA), partitions=[1])
    (remaining_folder,) = table.remove_superseded(spark)
    assert_rows(
        spark.read.schema(SCHEMA).parquet(remaining_folder).select("text"),
        [("earlier run",)],
    )
    assert "superseded" not in read_stored_text(tmp_path)
    assert_rows(table.read(spark), [(1, "current"), (2, "kept")])


@pytest.mark.parametrize(
    ("max_rewrite_bytes", "appends"), [(10**9, [0, 0, 0, 0]), (0, [0, 1, 2, 0])]
)
def test_upsert_is_idempotent_with_immediate_or_deferred_merge(
    spark, tmp_path, monkeypatch, max_rewrite_bytes, appends
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    monkeypatch.setattr(upserts, "MAX_UNFOLDED_BATCHES", 2)
    table = upserts.UpsertTable(
        str(tmp_path),
        "key int, total bigint",
        F.col("key"),
        sum_by_key,
        max_rewrite_bytes,
    )
    for batch_id, expected_appends in enumerate(appends):
        for _ in range(2):
            table.fold_in(
                create_df(spark, [(1, 2), (1, 3)], "key int, total bigint"), batch_id
            )
        assert_rows(table.read(spark), [(1, 5 * (batch_id + 1))])
        assert VersionedTable(str(tmp_path)).most_appends(spark) == expected_appends


def test_lookup_table_rejects_null_keys_and_create_is_idempotent(spark, tmp_path):
    table = LookupTable("people", "users", f"{tmp_path}/it's", "user_id", ["name"])
    table.create(spark)
    table.insert(create_df(spark, [("a", None)], "user_id string, name string"))
    with pytest.raises(PySparkException, match="must not be null"):
        table.insert(
            create_df(spark, [("b", "B"), (None, "C")], "user_id string, name string")
        )
    table.create(spark)
    assert_rows(table.read(spark), [("a", None)])


def test_list_folder_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b} ü"
    assert files.list_folder(spark, str(folder)) == []
    folder.mkdir()
    assert files.list_folder(spark, str(folder)) == []
    for name in ("x,y}", "part=1"):
        (folder / name).mkdir()
    assert files.list_folder(spark, f"{folder}/") == ["part=1", "x,y}"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scope_cleans_up_data_materialized_on_other_threads(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        assert scoped_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_production_never_falls_back_to_sample_keys(spark):
    with session_settings(spark, {"spark.millweir.production": "true"}):
        with pytest.raises(LookupError, match="secret.cipherKey"):
            settings.get_token_keys(spark)
        # Dummy keys for testing.
        key_config = {
            "spark.millweir.secret.cipherKey": "aa" * 32,
            "spark.millweir.secret.hmacKey": "bb" * 32,
        }
        with session_settings(spark, key_config):
            assert settings.get_token_keys(spark).cipher_key == b"\xaa" * 32
