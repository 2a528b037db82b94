"""Tests for stored results and pagination."""

import json

import pytest
from pyspark.sql import functions as F

from millweir.functions.json_text import row_json
from millweir.operators.paging import InvalidPageToken, ResultStore, UnknownResult
from millweir.operators.totals import RunningTotals
from millweir.plans import paged_results
from millweir.plans.specifications import load_specifications
from millweir.session import session_settings
from tests import plain
from tests.support import (
    add_file,
    assert_rows,
    connect_duckdb,
    create_df,
    get_query_plans,
    collect_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    """Yield a result store with partition coalescing disabled, so multiple tasks write even small results."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield ResultStore(str(tmp_path))


def read_exported_pages(output_dir):
    pages = [
        json.loads(line)
        for path in output_dir.glob("pages/*/*/part-*")
        for line in path.read_bytes().splitlines()
    ]
    return sorted(pages, key=lambda page: page["page_no"])


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, [0]), (20, [10, 10]), (25, [10, 10, 5])]
)
def test_token_pagination_returns_all_rows_in_order(spark, store, count, sizes):
    result_id = store.save(spark.range(count), [F.desc("id")]).result_id
    pages = [store.fetch_page(spark, result_id)]
    while pages[-1].next_token is not None:
        pages.append(store.fetch_page(spark, result_id, token=pages[-1].next_token))
    rows_by_page = [collect_tuples(page.rows) for page in pages]
    assert [len(page) for page in rows_by_page] == sizes
    assert sum(rows_by_page, []) == list(enumerate(reversed(range(count))))


def test_exported_token_fetches_page_with_predicate_pushdown(spark, store):
    result = store.save(spark.range(100), ["id"])
    token = (
        result.pages(row_json(["id"]), size=30)
        .where("page_no = 1")
        .first()
        .next_page_token
    )
    page_df = result.page(2, token).rows
    assert collect_tuples(page_df) == [(60, 60), (61, 61)]
    assert "GreaterThanOrEqual(_place" in get_query_plans(page_df)


def test_rejects_invalid_page_tokens_and_result_ids(spark, store):
    result, other_result = (store.save(spark.range(30), ["id"]) for _ in range(2))
    token = result.page().next_token
    for invalid_value in (
        other_result.page().next_token,
        "",
        "nonsense",
        token[:-1],
        "B" + token[1:],
        token + "\n",
    ):
        with pytest.raises(InvalidPageToken):
            result.page(token=invalid_value)
    for invalid_value in ("result_0", f"../{result.result_id}"):
        with pytest.raises(UnknownResult):
            store.fetch_page(spark, invalid_value)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, store):
    result = store.save(
        spark.range(0, 8_000, numPartitions=8).select(F.lit(1).alias("same")), ["same"]
    )
    assert sorted(collect_tuples(result.rows().select("row_pos"))) == [
        (i,) for i in range(8_000)
    ]
    assert len(result.manifest["task_starts"]) > 4


def test_batch_merge_is_idempotent_and_old_tokens_stay_valid(spark, store):
    totals = RunningTotals(store, "name", "number", "total")
    schema = "name string, number bigint"
    old_result = totals.merge(create_df(spark, [("a", 2), ("b", 1)], schema), "first")
    token = old_result.page(1).next_token
    for _ in range(2):
        new_result = totals.merge(
            create_df(spark, [("b", 5), (None, None)], schema), "second"
        )
    assert_rows(new_result.rows(), [(0, "b", 6), (1, "a", 2), (2, None, None)])
    assert_rows(
        store.fetch_page(spark, old_result.result_id, token=token).rows, [(1, "b", 1)]
    )


def test_stored_totals_include_result_id_in_column_metadata(spark, odd_dir, store):
    totals_df = paged_results.name_totals_stored_result(spark, odd_dir, store.folder)
    assert (
        store.open(spark, totals_df.schema["row_pos"].metadata["result_id"]).row_count
        == totals_df.count()
    )


def test_concatenated_exported_pages_match_full_result(spark, data_dir, tmp_path):
    totals = (
        connect_duckdb(data_dir)
        .sql(load_specifications()["name_totals_stored_result"])
        .order("row_pos")
        .fetchall()
    )
    expected = [{"name": name, "total_people": total} for _, name, total in totals]
    pages = (
        paged_results.name_totals_paged_export(spark, data_dir, str(tmp_path))
        .orderBy("page_no")
        .collect()
    )
    assert [row for page in pages for row in page.page_rows] == [
        plain.to_compact_json(row) for row in expected
    ]
    assert (
        all(page.has_next and page.row_count == 1_000 for page in pages[:-1])
        and not pages[-1].has_next
    )
    assert len({page.next_page_token for page in pages}) == len(pages)

    exported_pages = read_exported_pages(tmp_path)
    assert [row for page in exported_pages for row in page["rows"]] == expected
    assert [page.get("next_page_token") for page in exported_pages] == [
        page.next_page_token for page in pages
    ]
    assert "next_page_token" not in exported_pages[-1]


def test_table_export_preserves_row_order(spark, odd_dir, tmp_path):
    rows = (
        paged_results.table_paged_json_export(spark, odd_dir, str(tmp_path))
        .orderBy("row_pos")
        .collect()
    )
    assert read_exported_pages(tmp_path) == [
        {"page_no": 0, "rows": [json.loads(row.row_json) for row in rows]}
    ]


def test_export_partition_depends_only_on_page_number(spark, store, tmp_path):
    result = store.save(spark.range(250), ["id"])
    result.export(result.pages(row_json(["id"]), size=1), f"{tmp_path}/out")
    exported_df = spark.read.json(f"{tmp_path}/out").select("page_no", "first_page")
    assert_rows(
        exported_df, [(page_no, page_no // 100 * 100) for page_no in range(250)]
    )


def test_incremental_merge_ingests_new_files_and_matches_full_recompute(
    spark, tmp_path
):
    def merge_totals(**options):
        merged_df = paged_results.name_totals_incremental_merge(
            spark, str(tmp_path), f"{tmp_path}/out", **options
        )
        return collect_tuples(merged_df.select("total_people", "old_total"))

    add_file(
        tmp_path,
        "birth_names",
        [(None, None, 2000, "a", 1), (None, None, 2010, "a", 10)],
    )
    (first_file,) = tmp_path.glob("birth_names.parquet/*")
    assert merge_totals() == [(11, 1)]
    add_file(
        tmp_path,
        "birth_names",
        [(None, None, 2011, "a", 100), (None, None, 1999, "a", 1_000)],
    )
    assert merge_totals() == [(1_111, 1_001)]
    result_dirs = set(tmp_path.glob("out/result_*"))
    assert (
        merge_totals() == [(1_111, 1_001)]
        and set(tmp_path.glob("out/result_*")) == result_dirs
    )
    assert merge_totals(first_new_year=2011) == [(1_111, 1_011)]
    first_file.unlink()
    assert merge_totals() == [(1_100, 1_000)]
