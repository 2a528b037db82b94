"""Tests for the tables written by the lookup maintenance and batch enrichment jobs."""

from datetime import timedelta

from millweir.operators.backfill import EnrichedArchive
from millweir.plans import enrichment_batches, lookup_maintenance
from millweir.plans.inputs import get_lookup_archive
from millweir.sources.datasets import read_table
from millweir.sources.tables import VersionedTable
from tests.odd_tables import build_edge_case_rows, write_tables
from tests.support import assert_rows, at, collect_tuples


def test_backfill_rerun_overwrites_only_requested_hour(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    initial_rows = collect_tuples(
        enrichment_batches.enrich_backfill_as_of(spark, odd_dir, output_dir)
    )
    messages = [
        (1, at(3_601), None, '{"user_id":"a"}'),
        (2, at(5), None, '{"user_id":"a"}'),
    ]
    changed_dir = write_tables(
        tmp_path / "in", build_edge_case_rows() | {"queue_messages": messages}
    )

    rerun_df = enrichment_batches.enrich_backfill_as_of(
        spark, changed_dir, output_dir, hours=[at(3_600)]
    )
    unchanged_rows = [
        row for row in initial_rows if not at(3_600) <= row[1] < at(7_200)
    ]
    assert_rows(
        rerun_df, [*unchanged_rows, (1, at(3_601), "a", 12, True, "First", "Last")]
    )
    dead_letter_times = {
        ts
        for (ts,) in collect_tuples(
            EnrichedArchive(output_dir).dead_letters.read(spark).select("publish_ts")
        )
    }
    assert at(0) in dead_letter_times and at(3_600) not in dead_letter_times


def test_partial_backfill_matches_full_backfill_for_selected_hours(spark, odd_dir):
    all_rows = collect_tuples(enrichment_batches.enrich_backfill_as_of(spark, odd_dir))
    partial_df = enrichment_batches.enrich_backfill_as_of(
        spark, odd_dir, hours=[at(0), at(7_200)]
    )
    assert_rows(
        partial_df,
        [
            row
            for row in all_rows
            if row[1] < at(3_600) or at(7_200) <= row[1] < at(10_800)
        ],
    )


def test_chunked_backfill_matches_single_pass_and_clears_stale_hours(
    spark, odd_dir, tmp_path
):
    lookup = get_lookup_archive(odd_dir)
    queue_df = read_table(spark, odd_dir, "queue_messages")
    single_pass = EnrichedArchive(f"{tmp_path}/whole")
    chunked = EnrichedArchive(f"{tmp_path}/ranged", hours_at_once=2)
    stale_df = queue_df.where(queue_df.publish_ts < at(3_600)).withColumn(
        "publish_ts", queue_df.publish_ts - timedelta(days=9)
    )
    for archive, messages_df in (
        (single_pass, queue_df),
        (chunked, stale_df),
        (chunked, queue_df),
    ):
        archive.backfill(messages_df, lookup.versions(spark), lookup.all_entries(spark))
    assert single_pass.events.version(spark) == 1 and chunked.events.version(spark) > 2
    assert_rows(
        chunked.events.read(spark), collect_tuples(single_pass.events.read(spark))
    )
    assert_rows(
        chunked.dead_letters.read(spark),
        collect_tuples(single_pass.dead_letters.read(spark)),
    )


def test_repair_updates_only_unmatched_rows_and_is_idempotent(spark, odd_dir, tmp_path):
    enrichment_batches.enrich_backfill_as_of(spark, odd_dir, str(tmp_path))
    events = EnrichedArchive(str(tmp_path)).events
    matched_rows = collect_tuples(events.read(spark).where("matched"))
    total_count = events.read(spark).count()
    repaired_rows = collect_tuples(
        enrichment_batches.unknown_events_repair(spark, odd_dir, str(tmp_path))
    )
    assert_rows(
        enrichment_batches.unknown_events_repair(spark, odd_dir, str(tmp_path)),
        repaired_rows,
    )
    assert_rows(events.read(spark).where("matched"), matched_rows)
    assert len(matched_rows) + len(repaired_rows) == total_count


def test_strict_lookup_does_not_write_default_names(spark, odd_dir, tmp_path):
    report_rows = enrichment_batches.enrich_strict_lookup(
        spark, odd_dir, str(tmp_path)
    ).collect()
    events_df = spark.read.parquet(f"{tmp_path}/events")
    assert events_df.where(
        "first_name = 'unknown' OR (outcome = 'enriched' AND NOT matched)"
    ).isEmpty()
    assert (
        events_df.where("outcome = 'enriched'").count()
        == sum(row.enriched for row in report_rows)
        > 0
    )


def test_strict_load_does_not_publish_failed_versions(spark, odd_dir, tmp_path):
    report_df = lookup_maintenance.lookup_file_strict_load(
        spark, odd_dir, str(tmp_path)
    )
    entry_counts_df = (
        VersionedTable(f"{tmp_path}/entries", "upload_id")
        .read(spark)
        .groupBy("upload_id")
        .count()
    )
    assert_rows(
        entry_counts_df,
        collect_tuples(
            report_df.where("status = 'loaded' AND key_count > 0").select(
                "upload_id", "key_count"
            )
        ),
    )
    failed_df = report_df.where("status = 'failed'")
    assert_rows(
        failed_df.select("upload_id", "first_bad_line", "serving_upload_id"),
        [(10, 3, None), (12, 13, 11)],
    )


def test_lookup_merge_is_idempotent(spark, odd_dir, tmp_path):
    initial_rows = collect_tuples(
        lookup_maintenance.lookup_table_merge(spark, odd_dir, str(tmp_path)).drop(
            "outcome"
        )
    )
    rerun_df = lookup_maintenance.lookup_table_merge(spark, odd_dir, str(tmp_path))
    assert_rows(
        rerun_df.where("outcome IN ('kept', 'unchanged')").drop("outcome"), initial_rows
    )


def test_seeding_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    tables = build_edge_case_rows()
    data_dir = write_tables(
        tmp_path / "in", tables | {"lookup_uploads": tables["lookup_uploads"][:4]}
    )
    for _ in range(2):
        lookup_df = lookup_maintenance.lookup_table_create_and_seed(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert_rows(lookup_df, [("a", "First", "Last")])
    assert VersionedTable(f"{tmp_path}/out/quarantine").read(spark).count() == 5
