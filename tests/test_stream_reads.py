"""Tests that enrichment avoids recomputation when the lookup file is too large to broadcast. All names are synthetic."""

import pytest

from millweir.operators.lookups import collect_version_ids
from millweir.plans import enrichment_streams
from millweir.plans.inputs import get_lookup_archive
from millweir.session import session_settings
from millweir.sources import scratch
from millweir.sources.datasets import stream_table
from millweir.streaming import enrichment, snapshots
from millweir.streaming.on_change import ReloadOnChange
from millweir.streaming.runner import JobFolders
from tests.odd_tables import build_edge_case_rows, write_tables
from tests.support import add_file, assert_rows, at, create_df
from tests.test_specifications import check_against_sql
from tests.test_streams import line, message


@pytest.fixture
def crowd(spark):
    """Yield enough lookup lines to exceed a lowered broadcast threshold that tick and reload lists still fit under."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield [line(f"user{i}", f"Name{i}") for i in range(3_000)]


@pytest.fixture
def crowded_dir(tmp_path, crowd):
    """Write the edge cases plus the large lookup and its messages, each duplicated, with 20% skewed to one user."""
    tables = build_edge_case_rows()
    upload_ids = {upload_id for upload_id, _, _ in tables["lookup_lines"]}
    lookup_lines = [
        (upload_id, line_no, text)
        for upload_id in upload_ids
        for line_no, text in enumerate(crowd, 1_000)
    ]
    messages = [
        message(100_000 + i, 4 * i, user_id=f"user{i}" if i % 5 else "a")
        for i in range(len(crowd))
    ]
    extra_rows = {"lookup_lines": lookup_lines, "queue_messages": messages * 2}
    return write_tables(
        tmp_path / "in",
        tables | {name: [*tables[name], *rows] for name, rows in extra_rows.items()},
    )


@pytest.fixture
def copied_columns(monkeypatch):
    """Record the names of columns written to scratch files."""
    column_names = set()
    original_write_table = scratch.write_table

    def spy_write_table(df, path):
        column_names.update(df.columns)
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    return column_names


@pytest.mark.parametrize(
    "name", ["stream_enrich_periodic_snapshot", "stream_enrich_on_change"]
)
def test_events_are_not_written_to_scratch_files(
    spark, crowded_dir, copied_columns, name
):
    check_against_sql(spark, crowded_dir, name)
    assert "payload" not in copied_columns


def is_cache_materialized(df):
    return (
        df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .cacheBuilder()
        .isCachedColumnBuffersLoaded()
    )


@pytest.mark.parametrize(
    ("module", "step"), [(enrichment, "accepted"), (snapshots, "entries_of")]
)
def test_parsed_rows_are_materialized_before_reuse(
    spark, crowded_dir, monkeypatch, module, step
):
    materialized_flags = []
    original_step = getattr(module, step)

    def spy_step(validated_df, *args):
        materialized_flags.append(is_cache_materialized(validated_df.select("reason")))
        return original_step(validated_df, *args)

    monkeypatch.setattr(module, step, spy_step)
    check_against_sql(spark, crowded_dir, "stream_enrich_ttl_reload")
    assert materialized_flags == [True]


def test_version_search_runs_once_before_join(spark, crowded_dir, monkeypatch):
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def spy_collect(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", spy_collect)
    check_against_sql(spark, crowded_dir, "stream_enrich_ttl_reload")
    binary_search_marker = "aggregate(transform("
    assert sum(plan.count(binary_search_marker) for plan in plans) == 1


@pytest.mark.parametrize(
    ("ids", "expected"), [([], []), ([None], []), ([0, None, 7, 7, 0], [0, 7])]
)
def test_collect_version_ids_returns_distinct_non_null_ids(spark, ids, expected):
    assert (
        sorted(collect_version_ids(create_df(spark, zip(ids), "upload_id bigint")))
        == expected
    )


def test_messages_and_notifications_share_one_cache(spark, odd_dir, monkeypatch):
    df_class = type(spark.range(0))
    cached_columns = []
    original_persist = df_class.persist

    def spy_persist(df):
        cached_columns.extend(df.columns)
        return original_persist(df)

    monkeypatch.setattr(df_class, "persist", spy_persist)
    check_against_sql(spark, odd_dir, "stream_enrich_on_change")
    assert cached_columns.count("payload") == 1


def test_notifications_are_counted_once_and_not_emitted_unless_timestamp_is_null(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "lookup_uploads",
        [(1, "users.ndjson", at(0), at(1))] * 2 + [(2, "other", at(2), None)],
    )
    add_file(tmp_path, "lookup_lines", [(1, 1, line("a", "A"))])
    invalid_messages = [message(2, 5, user_id=None), (3, at(5), None, None)]
    add_file(
        tmp_path,
        "queue_messages",
        [message(1, 5, user_id="a", notified_ts="own")] * 2 + invalid_messages,
    )
    job = ReloadOnChange(
        get_lookup_archive(str(tmp_path)), JobFolders.under(f"{tmp_path}/out")
    )
    messages_df, notifications_df = (
        stream_table(spark, str(tmp_path), name)
        for name in ("queue_messages", "lookup_uploads")
    )
    query = job.start_enriching(messages_df, notifications_df, ["notified_ts"])
    query.awaitTermination()

    assert query.recentProgress[0].observedMetrics["notifications"].received == 3
    result_df = spark.read.parquet(job.folders.results)
    dead_letters_df = spark.read.parquet(job.folders.dead_letters)
    added_columns = [
        "user_id",
        "notified_ts",
        "reload_ts",
        "upload_id",
        "matched",
        "first_name",
        "last_name",
        "batch_id",
    ]
    assert sorted(result_df.columns) == sorted(messages_df.columns + added_columns)
    assert_rows(
        result_df.select("message_id", "notified_ts", "first_name"),
        [(1, "own", "A")] * 2,
    )
    expected_reasons = [
        (2, "missing key"),
        (3, "malformed json"),
        (None, "malformed json"),
    ]
    assert_rows(dead_letters_df.select("message_id", "reason"), expected_reasons)


def test_empty_batch_preserves_buffered_duplicate_and_null_timestamp_events(
    spark, tmp_path, crowd
):
    add_file(tmp_path, "lookup_uploads", [(1, "users.ndjson", at(50), at(50))])
    add_file(
        tmp_path,
        "lookup_lines",
        [(1, line_no, text) for line_no, text in enumerate(crowd)],
    )
    early_messages = [message(i, 70, user_id=f"user{i}") for i in range(len(crowd))] * 2
    edge_case_messages = [
        (-1, None, None, '{"user_id":"user1"}'),
        message(-2, 70, user_id=None),
        (-3, at(70), None, None),
    ]
    for batch in (
        early_messages + edge_case_messages,
        [],
        [message(-4, 115, user_id="")],
    ):
        add_file(tmp_path, "queue_messages", batch)
        result_df = enrichment_streams.stream_enrich_periodic_snapshot(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    expected_matched = [(i, 1, f"Name{i}") for i in range(len(crowd))] * 2
    expected_unmatched = [(-1, None, "unknown"), (-4, 1, "unknown")]
    assert_rows(
        result_df.select("message_id", "upload_id", "first_name"),
        expected_matched + expected_unmatched,
    )
