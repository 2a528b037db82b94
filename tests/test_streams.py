"""Tests for streaming jobs across micro-batches, restarts and failures."""

import functools
import json
import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millweir.operators.remote import NameService
from millweir.plans import enrichment_streams
from millweir.plans.inputs import get_lookup_archive
from millweir.plans.registry import discover_jobs
from millweir.session import session_settings
from millweir.sources.datasets import SCHEMAS, stream_files, stream_table
from millweir.sources.lookup_files import ReplacedFile, VersionFolders
from millweir.sources.name_service import offline_name_service
from millweir.sources.tables import BatchTable
from millweir.streaming import state_log, upserts
from millweir.streaming.enrichment import start_enrichment
from millweir.streaming.file_lookups import LoadOnce, TimeToLive
from millweir.streaming.keyed_lookups import Caching, RemoteLookup
from millweir.streaming.landing import start_ingestion
from millweir.streaming.on_change import ReloadOnChange
from millweir.streaming.periodic import PeriodicSnapshot
from millweir.streaming.runner import JobFolders
from millweir.streaming.snapshots import SnapshotStore
from millweir.streaming.state_log import StateLog
from tests import plain
from tests.odd_tables import build_edge_case_rows, write_tables
from tests.recording import read_call_arguments, record_calls
from tests.support import (
    add_file,
    assert_rows,
    at,
    read_rows,
    started_together,
    collect_tuples,
)

STREAMED_TABLE = {
    "stream_dead_letters": "queue_messages",
    "stream_dedupe_redeliveries": "queue_messages",
    "stream_deidentify_notes": "support_notes",
    "stream_enrich_and_protect": "queue_messages",
    "stream_enrich_cache_expiry": "queue_deliveries",
    "stream_enrich_load_once": "queue_messages",
    "stream_enrich_on_change": "queue_messages",
    "stream_enrich_periodic_snapshot": "queue_messages",
    "stream_enrich_remote_cached": "queue_messages",
    "stream_enrich_remote_call": "queue_messages",
    "stream_enrich_table_cached": "queue_messages",
    "stream_enrich_table_lookup": "queue_messages",
    "stream_enrich_ttl_reload": "queue_messages",
    "stream_hold_and_merge": "queue_deliveries",
    "stream_inference": "forum_questions",
    "stream_reload_on_notice": "lookup_uploads",
    "stream_saved_query_catalog": "saved_query_log",
    "stream_window_outcomes": "queue_messages",
}
BATCH_DEPENDENT_COLUMNS = ("cache_hits", "called")


def message(message_id, seconds, **fields):
    return message_id, at(seconds), None, json.dumps(fields)


def line(user_id, first_name):
    return json.dumps({"user_id": user_id, "first_name": first_name, "last_name": None})


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after the outputs were written."""
    commits_dir = output_dir / "state" / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def check_resuming(spark, odd_dir, root, name):
    tmp_path = root / name
    job = discover_jobs()[name]
    table = STREAMED_TABLE[name]
    tables = build_edge_case_rows()
    rows = (
        sorted(tables[table], key=lambda row: (row[1], row[0]))
        if table == "queue_deliveries"
        else tables[table]
    )
    split_index = 4 if table == "lookup_uploads" else len(rows) // 3
    data_dir = write_tables(tmp_path / "in", tables | {table: rows[:split_index]})
    output_dir = tmp_path / "out"

    job(spark, data_dir, str(output_dir))
    add_file(tmp_path / "in", table, rows[split_index:])
    job(spark, data_dir, str(output_dir))
    remove_last_commit(output_dir)
    resumed_df = job(spark, data_dir, str(output_dir))
    assert_rows(
        resumed_df.drop(*BATCH_DEPENDENT_COLUMNS),
        collect_tuples(job(spark, odd_dir).drop(*BATCH_DEPENDENT_COLUMNS)),
    )


class TestEveryStream:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(spark, odd_dir, tmp_path_factory):
        check = functools.partial(
            check_resuming, spark, odd_dir, tmp_path_factory.mktemp("resumed")
        )
        with started_together(check, STREAMED_TABLE) as futures:
            yield futures

    @pytest.mark.parametrize("name", STREAMED_TABLE)
    def test_results_match_single_run_after_restarts_and_crash(self, checks, name):
        checks[name].result()


def test_each_delivery_is_written_to_exactly_one_table_with_its_payload(
    spark, odd_dir, tmp_path
):
    enrichment_streams.stream_enrich_load_once(spark, odd_dir, str(tmp_path))
    tables = [BatchTable(f"{tmp_path}/{name}") for name in ("results", "dead_letters")]
    written_rows = [
        row
        for table in tables
        for row in collect_tuples(
            table.rows(spark, "message_id bigint, payload string")
        )
    ]
    assert_rows(
        written_rows,
        [
            (row["message_id"], row["payload"])
            for row in read_rows(odd_dir, "queue_messages")
        ],
    )


@pytest.mark.parametrize(
    ("policy", "later_name"),
    [(LoadOnce, "Old"), (TimeToLive, "New"), (PeriodicSnapshot, "New")],
)
def test_lookup_file_replaced_mid_stream_follows_reload_policy(
    spark, tmp_path, policy, later_name
):
    lookup_file = tmp_path / "users.ndjson"
    folders = JobFolders.under(f"{tmp_path}/out")

    def write_lookup_file(name, seconds):
        lookup_file.write_text(line("a", "Overridden") + "\r\n" + line("a", name))
        os.utime(lookup_file, (at(seconds).timestamp(),) * 2)

    write_lookup_file("Old", 30)
    add_file(tmp_path, "queue_messages", [message(1, 0, user_id="a")])
    lookup = policy(ReplacedFile(str(lookup_file), f"{tmp_path}/history"))
    query = start_enrichment(
        stream_table(spark, str(tmp_path), "queue_messages"),
        lookup,
        folders,
        every="0 seconds",
    )
    try:
        query.processAllAvailable()
        write_lookup_file("New", 100)
        add_file(
            tmp_path,
            "queue_messages",
            [message(2, 200, user_id="a"), message(3, 50, user_id="a")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    names_df = BatchTable(folders.results).rows(
        spark, "message_id bigint, first_name string"
    )
    assert_rows(names_df, [(1, "Old"), (2, later_name), (3, "Old")])


def test_snapshot_keeps_last_line_per_key_across_splits_and_files_and_quarantines_bad_lines(
    spark, tmp_path
):
    folder = tmp_path / "versions" / "upload_id=7"
    folder.mkdir(parents=True)
    (folder / "a.ndjson").write_text(
        "\n".join(line(f"u{i % 3}", str(i)) for i in range(3_000))
    )
    (folder / "b.ndjson").write_text(line("u0", "second file") + "\n\n{}\n")
    snapshots = SnapshotStore(
        VersionFolders("unused", str(folder.parent), "users.ndjson"),
        f"{tmp_path}/state",
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "7000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        entries_df = snapshots.load(spark, [7])
    assert_rows(
        entries_df.select("user_id", "first_name"),
        [("u0", "second file"), ("u1", "2998"), ("u2", "2999")],
    )
    quarantined_df = snapshots.quarantine.read(spark).select("reason", "line_text")
    assert_rows(quarantined_df, [("malformed", ""), ("incomplete", "{}")])


def test_periodic_snapshot_skips_unused_version_but_records_its_ticks(spark, tmp_path):
    add_file(
        tmp_path,
        "lookup_uploads",
        [(n, "users.ndjson", at(100 * n + 5), at(100 * n + 5)) for n in (0, 1, 2)],
    )
    add_file(tmp_path, "lookup_lines", [(n, 1, line("a", str(n))) for n in (0, 1, 2)])
    output_dir = f"{tmp_path}/out"
    for message_id, seconds in [(1, 0), (2, 250)]:
        add_file(
            tmp_path, "queue_messages", [message(message_id, seconds, user_id="a")]
        )
        enrichment_streams.stream_enrich_periodic_snapshot(
            spark, str(tmp_path), output_dir
        )
    assert SnapshotStore(
        get_lookup_archive(str(tmp_path)), f"{output_dir}/state"
    ).entries.partitions(spark) == {0, 2}
    ticks_df = (
        StateLog(f"{output_dir}/state/ticks")
        .read(spark, "tick_ts timestamp, upload_id bigint")
        .drop("batch_id")
    )
    assert_rows(
        ticks_df, [(at(5), 0), (at(65), 0), (at(125), 1), (at(185), 1), (at(245), 2)]
    )


def test_lookup_miss_raises_in_error_mode_and_is_omitted_in_drop_mode(spark, tmp_path):
    (tmp_path / "users.ndjson").write_text(line("a", "A"))
    add_file(
        tmp_path,
        "queue_messages",
        [message(1, 0, user_id="a"), message(2, 0, user_id="stranger")],
    )
    source = ReplacedFile(f"{tmp_path}/users.ndjson", f"{tmp_path}/history")

    def run_enrichment(on_miss):
        folders = JobFolders.under(f"{tmp_path}/{on_miss}")
        messages_df = stream_table(spark, str(tmp_path), "queue_messages")
        start_enrichment(
            messages_df, LoadOnce(source, on_miss=on_miss), folders
        ).awaitTermination()
        return BatchTable(folders.results).rows(spark, "message_id bigint")

    assert_rows(run_enrichment("drop"), [(1,)])
    with pytest.raises(StreamingQueryException, match="no lookup entry for stranger"):
        run_enrichment("error")


def test_buffered_events_are_released_by_first_notification_in_same_hour(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_log, "BATCHES_BETWEEN_COMPACTIONS", 1)
    add_file(tmp_path, "lookup_lines", [(1, 1, line("a", "A"))])
    add_file(
        tmp_path,
        "queue_messages",
        [message(1, 10, user_id="a"), message(2, 3_700, user_id="a")],
    )

    def run_with_notification(*upload):
        add_file(tmp_path, "lookup_uploads", [upload])
        result_df = enrichment_streams.stream_enrich_on_change(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return result_df.select("message_id", "held", "reload_ts", "first_name")

    buffered_row = (2, True, None, None)
    assert_rows(
        run_with_notification(1, "users.ndjson", at(-9), at(-8)),
        [(1, True, None, None), buffered_row],
    )
    assert_rows(
        run_with_notification(4, "other", at(-7), at(-6)),
        [(1, True, None, None), buffered_row],
    )
    assert_rows(
        run_with_notification(2, "other", at(20), at(21)),
        [(1, False, at(21), "A"), buffered_row],
    )
    remove_last_commit(tmp_path / "out")
    assert_rows(
        run_with_notification(3, "other", at(30), at(31)),
        [(1, False, at(21), "A"), buffered_row],
    )


def test_notifications_are_counted_in_observed_metrics(spark, odd_dir, tmp_path):
    job = ReloadOnChange(get_lookup_archive(odd_dir), JobFolders.under(str(tmp_path)))
    query = job.start_reloading(stream_table(spark, odd_dir, "lookup_uploads"))
    query.awaitTermination()
    assert query.recentProgress[0].observedMetrics["notifications"].received == len(
        build_edge_case_rows()["lookup_uploads"]
    )


def test_uncached_table_lookup_sees_new_rows_but_cached_lookup_retains_miss(
    spark, tmp_path
):
    add_file(tmp_path, "user_accounts", [])
    for run_number in (1, 2):
        add_file(
            tmp_path,
            "queue_messages",
            [message(run_number, 0, user_id="a")] * run_number,
        )
        uncached_df = enrichment_streams.stream_enrich_table_lookup(
            spark, str(tmp_path), f"{tmp_path}/uncached"
        )
        cache_df = enrichment_streams.stream_enrich_table_cached(
            spark, str(tmp_path), f"{tmp_path}/cached"
        )
        add_file(
            tmp_path, "user_accounts", [{"account_id": run_number, "user_id": "a"}]
        )
    assert_rows(
        uncached_df.select("message_id", "account_id"), [(1, None), (2, 1), (2, 1)]
    )
    assert_rows(cache_df, [("a", None, None, None, 3, 2)])


def test_cache_stores_latest_account_per_user_and_matches_uncached_results(
    spark, data_dir, tmp_path
):
    accounts = plain.get_latest_accounts(read_rows(data_dir, "user_accounts"))
    request_counts = Counter(
        plain.member(row["payload"], "user_id")
        for row in read_rows(data_dir, "queue_messages")
    )
    del request_counts[None]
    columns = ("account_id", "first_name", "last_name")
    expected = [
        (user_id, *(accounts.get(user_id, {}).get(c) for c in columns), count, 0)
        for user_id, count in request_counts.items()
    ]
    assert_rows(
        enrichment_streams.stream_enrich_table_cached(
            spark, data_dir, f"{tmp_path}/cached"
        ),
        expected,
    )

    enrichment_streams.stream_enrich_table_lookup(
        spark, data_dir, f"{tmp_path}/uncached"
    )
    cached_df, uncached_df = (
        spark.read.parquet(f"{tmp_path}/{name}/results")
        for name in ("cached", "uncached")
    )
    assert_rows(cached_df, collect_tuples(uncached_df))


@pytest.mark.parametrize(
    ("caching", "calls"),
    [(None, "AABC"), (Caching(), "ABC"), (Caching(timedelta(milliseconds=1)), "AABC")],
)
def test_service_is_called_once_per_name_per_batch_or_cache_ttl(
    spark, tmp_path, caching, calls
):
    for names in ("AAB", "AC"):
        keyed_messages = [message(1, 0, first_name=name) for name in names]
        add_file(
            tmp_path,
            "queue_messages",
            [message(0, 0, last_name="keyless"), *keyed_messages],
        )
    messages_df = stream_files(
        spark,
        f"{tmp_path}/queue_messages.parquet",
        SCHEMAS["queue_messages"],
        files_per_batch=1,
    )
    service = NameService(record_calls(offline_name_service, tmp_path / "calls"))
    folders = JobFolders.under(f"{tmp_path}/out")
    start_enrichment(
        messages_df, RemoteLookup(service, caching=caching), folders
    ).awaitTermination()
    remove_last_commit(tmp_path / "out")
    start_enrichment(
        messages_df, RemoteLookup(service, caching=caching), folders
    ).awaitTermination()
    assert sorted(read_call_arguments(tmp_path / "calls")) == list(calls)
    assert (
        BatchTable(folders.results).rows(spark, "gender string").dropna().count() == 5
    )


def test_service_is_not_called_for_prewarmed_names(spark, odd_dir, tmp_path):
    service = NameService(record_calls(offline_name_service, tmp_path))
    enrichment_streams.stream_enrich_remote_cached(spark, odd_dir, service=service)
    assert read_call_arguments(tmp_path) == ["Zoë"]


def test_state_is_compacted_across_batches_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_log, "BATCHES_BETWEEN_COMPACTIONS", 1)
    monkeypatch.setattr(upserts, "MAX_UNFOLDED_BATCHES", 1)
    for message_id in range(8):
        add_file(
            tmp_path,
            "queue_messages",
            [message(n, 9_000 * (n % 2), first_name=str(n)) for n in (0, message_id)],
        )
    messages_df = stream_files(
        spark,
        f"{tmp_path}/queue_messages.parquet",
        SCHEMAS["queue_messages"],
        files_per_batch=1,
    )
    lookup = RemoteLookup(
        NameService(record_calls(offline_name_service, tmp_path / "calls")),
        caching=Caching(),
    )
    for query in (
        start_enrichment(messages_df, lookup, JobFolders.under(f"{tmp_path}/enriched")),
        start_ingestion(
            messages_df,
            "message_id",
            "publish_ts",
            JobFolders.under(f"{tmp_path}/landed"),
        ),
    ):
        query.awaitTermination()

    assert sorted(read_call_arguments(tmp_path / "calls")) == list("01234567")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/landed/results").select("message_id"),
        [(n,) for n in range(8)],
    )
    for state_dir in ("enriched/state/cache", "landed/state/keys"):
        assert 0 < len(list((tmp_path / state_dir).glob("write_*"))) <= 4
