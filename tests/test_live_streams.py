"""Tests that incremental stream processing matches a full replay. All names in the test data are fictional."""

import json
import random
from datetime import timedelta

import pytest

from millweir.operators.remote import NameService
from millweir.plans import enrichment_streams
from millweir.plans.specifications import prepend_shared_ctes
from millweir.sources.datasets import stream_table
from millweir.sources.name_service import offline_name_service
from millweir.sources.tables import BatchTable
from millweir.streaming import state_log
from millweir.streaming.enrichment import start_enrichment
from millweir.streaming.expiring_cache import ExpiringRemoteLookup
from millweir.streaming.runner import JobFolders
from millweir.streaming.state_log import StateLog
from tests import plain
from tests.odd_tables import build_edge_case_rows, write_tables
from tests.recording import read_call_arguments, record_calls
from tests.support import (
    add_file,
    assert_rows,
    at,
    connect_duckdb,
    read_rows,
    collect_tuples,
)
from tests.test_streams import remove_last_commit, line, message


def test_periodic_snapshot_uses_version_uploaded_between_event_and_tick(
    spark, tmp_path
):
    def run(upload, message_times):
        add_file(tmp_path, "lookup_uploads", [upload])
        add_file(
            tmp_path,
            "queue_messages",
            [message(seconds, seconds, user_id="a") for seconds in message_times],
        )
        enriched_df = enrichment_streams.stream_enrich_periodic_snapshot(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return enriched_df.select("message_id", "tick_ts", "first_name")

    add_file(
        tmp_path, "lookup_lines", [(1, 1, line("a", "One")), (2, 1, line("a", "Two"))]
    )
    assert_rows(run((1, "users.ndjson", at(50), at(50)), [70]), [(70, at(110), "One")])
    assert (
        BatchTable(f"{tmp_path}/out/results").rows(spark, "message_id bigint").isEmpty()
    )
    result_df = run((2, "users.ndjson", at(90), at(90)), [115, 55])
    assert_rows(
        result_df, [(55, at(50), "One"), (70, at(110), "Two"), (115, at(110), "Two")]
    )
    assert (
        BatchTable(f"{tmp_path}/out/results").rows(spark, "message_id bigint").count()
        == 3
    )
    assert_rows(
        StateLog(f"{tmp_path}/out/state/ticks").read(spark).drop("batch_id"),
        [(at(50), 1), (at(110), 2)],
    )


def test_reload_is_recomputed_when_version_arrives_late(spark, tmp_path):
    add_file(tmp_path, "lookup_lines", [(2, 1, line("a", "Two"))])
    for uploads in (
        [(1, "users.ndjson", at(0), at(1)), (3, "other", at(30), at(30))],
        [(2, "users.ndjson", at(20), at(50))],
    ):
        add_file(tmp_path, "lookup_uploads", uploads)
        reloads_df = enrichment_streams.stream_reload_on_notice(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows(
        reloads_df.select("notice_upload_id", "loaded_upload_id", "entry_count"),
        [(1, 1, 0), (3, 2, 1), (2, 2, 1)],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_out_of_order_notifications_and_messages_match_single_batch_result(
    spark, odd_dir, tmp_path, seed
):
    tables = build_edge_case_rows()
    rng = random.Random(seed)
    data_dir = write_tables(tmp_path, {"lookup_lines": tables["lookup_lines"]})
    shuffled = {
        name: rng.sample(tables[name], len(tables[name]))
        for name in ("lookup_uploads", "queue_messages")
    }
    for batch_index in range(4):
        for name, rows in shuffled.items():
            add_file(tmp_path, name, rows[batch_index::4])
        incremental_df = enrichment_streams.stream_enrich_on_change(
            spark, data_dir, f"{tmp_path}/out"
        )
        if batch_index == 2:
            remove_last_commit(tmp_path / "out")
    assert_rows(
        incremental_df,
        collect_tuples(enrichment_streams.stream_enrich_on_change(spark, odd_dir)),
    )
    assert not spark.read.parquet(f"{tmp_path}/out/results_corrections").isEmpty()


def test_deliveries_are_buffered_until_tick_and_emitted_with_merged_payload(
    spark, data_dir
):
    def run_query(query):
        return collect_tuples(
            connect_duckdb(data_dir)
            .sql(prepend_shared_ctes(f"-- uses: entries\n{query}"))
            .to_arrow_table()
        )

    versions = sorted(run_query("SELECT uploaded_ts, upload_id FROM versions"))
    entries = {
        row[:2]: row[2]
        for row in run_query(
            "SELECT upload_id, user_id, [first_name, last_name] FROM entries"
        )
    }
    deliveries = read_rows(data_dir, "queue_deliveries")
    first_upload_ts = versions[0][0]
    expected = {}
    max_arrival_ts = max(row["arrival_ts"] for row in deliveries)
    for row in (
        row for row in deliveries if plain.member(row["payload"], "user_id") is not None
    ):
        minute_start = row["publish_ts"].replace(second=0, microsecond=0)
        tick_ts = minute_start.replace(
            second=first_upload_ts.second, microsecond=first_upload_ts.microsecond
        )
        due_ts = (
            tick_ts
            if tick_ts >= first_upload_ts
            else minute_start + timedelta(minutes=1)
        )
        upload_id = max(
            (version for version in versions if version[0] <= tick_ts),
            default=(None, None),
        )[1]
        name = entries.get(
            (upload_id, plain.member(row["payload"], "user_id")), "unknown"
        )
        merged_payload = plain.parse_json_object(row["payload"]) | {"user_name": name}
        emitted_row = (
            False,
            upload_id,
            max(due_ts, row["arrival_ts"]),
            plain.to_compact_json(name),
            merged_payload,
        )
        expected[row["delivery_id"]] = (
            (True, None, None, None, None) if due_ts > max_arrival_ts else emitted_row
        )

    rows = collect_tuples(enrichment_streams.stream_hold_and_merge(spark, data_dir))
    assert (
        len(rows) == len(expected)
        and {row[0]: (*row[1:5], plain.parse_json_object(row[5])) for row in rows}
        == expected
    )
    keys_per_payload = (
        [key for key, _ in json.loads(row[5], object_pairs_hook=list)]
        for row in rows
        if not row[1]
    )
    assert all(keys.count("user_name") == 1 for keys in keys_per_payload)


def expected_cached_answers(deliveries, ttl):
    fetched_at = {}
    for row in sorted(
        deliveries, key=lambda row: (row["arrival_ts"], row["delivery_id"])
    ):
        if (name := plain.member(row["payload"], "first_name")) is not None:
            if (
                is_cache_miss := name not in fetched_at
                or row["publish_ts"] >= fetched_at[name] + ttl
            ):
                fetched_at[name] = row["publish_ts"]
            response = json.loads(
                offline_name_service(name).body or '{"gender": "unknown"}'
            )
            yield row["delivery_id"], name, is_cache_miss, fetched_at[name], response[
                "gender"
            ], response.get("probability")


def test_cache_entries_expire_by_publish_time(spark, data_dir):
    expected = expected_cached_answers(
        read_rows(data_dir, "queue_deliveries"), timedelta(hours=1)
    )
    assert_rows(
        enrichment_streams.stream_enrich_cache_expiry(spark, data_dir), expected
    )


def test_hot_key_makes_expected_calls_without_duplicates_after_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_log, "BATCHES_BETWEEN_COMPACTIONS", 1)
    rng = random.Random(4)
    folders = JobFolders.under(f"{tmp_path}/out")
    lookup = ExpiringRemoteLookup(
        NameService(record_calls(offline_name_service, tmp_path / "calls")),
        20,
        max_in_one_row=15,
    )
    for start in (0, 100, 200):
        payloads = (
            json.dumps({"first_name": name})
            for name in rng.choices("ABC", [8, 1, 1], k=100)
        )
        rows = [
            (n, at(n // 3), n, at(n // 2 - rng.randrange(25)), payload)
            for n, payload in enumerate(payloads, start)
        ]
        add_file(tmp_path, "queue_deliveries", rows)
        start_enrichment(
            stream_table(spark, str(tmp_path), "queue_deliveries"), lookup, folders
        ).awaitTermination()
        if start == 100:
            remove_last_commit(tmp_path / "out")
    expected = list(
        expected_cached_answers(
            read_rows(tmp_path, "queue_deliveries"), timedelta(seconds=20)
        )
    )
    output_df = spark.read.parquet(folders.results)
    assert_rows(
        output_df.select(
            "delivery_id", "first_name", "called", "fetched_ts", "gender", "probability"
        ),
        expected,
    )
    assert sorted(read_call_arguments(tmp_path / "calls")) == sorted(
        row[1] for row in expected if row[2]
    )
