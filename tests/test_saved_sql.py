"""Tests for modifying and running saved queries."""

import re
import shutil
import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from millweir.operators.paging import ResultStore
from millweir.operators.reports import run_reports
from millweir.operators.saved_queries import (
    AmbiguousQueryName,
    QueryLog,
    UnknownQueryName,
    find_query,
    build_version_history,
)
from millweir.plans import saved_sql
from millweir.plans.specifications import prepend_shared_ctes
from millweir.sources.tables import PurgeIncomplete, VersionedTable
from tests.support import (
    assert_rows,
    connect_duckdb,
    create_df,
    read_rows,
    read_stored_text,
    collect_tuples,
)

NEW_QUERY_SCHEMA = (
    "project_name string, region_name string, display_name string, sql_text string"
)


def listed(data_dir, condition):
    columns = "query_id, project_name, display_name, sql_text"
    query = prepend_shared_ctes(
        f"-- uses: listed\nSELECT {columns} FROM listed WHERE {condition}"
    )
    return connect_duckdb(data_dir).sql(query).fetchall()


def expected_report_rows(data_dir, sql_text):
    """Return the report's sorted rows from DuckDB, or None if the query fails or lacks `label` or `total`."""
    try:
        connection = connect_duckdb(data_dir)
        connection.execute(f"CREATE VIEW report AS\n{sql_text}")
        return connection.sql(
            "SELECT label, total FROM report ORDER BY total DESC, label"
        ).fetchall()
    except duckdb.Error:
        return None


def test_saved_query_lifecycle(spark, tmp_path):
    log = QueryLog(str(tmp_path))
    qualified_name = ("p", "r", "daily")
    with pytest.raises(UnknownQueryName):
        find_query(log.read(spark), *qualified_name)

    first_id = (
        log.create(
            create_df(spark, [(*qualified_name, "SELECT 'draft'")], NEW_QUERY_SCHEMA),
            "me",
            "new",
        )
        .first()
        .query_id
    )
    updates_df = create_df(
        spark,
        [(first_id, "SELECT 'final'"), ("absent", "")],
        "query_id string, sql_text string",
    )
    saved_df = log.save(updates_df, "you", "fix")
    assert_rows(saved_df.select("query_id", "version"), [(first_id, 2)])
    assert find_query(log.read(spark), *qualified_name) == (first_id, "SELECT 'final'")
    assert_rows(
        build_version_history(log.read(spark)).select("version", "author"),
        [(1, "me"), (2, "you")],
    )

    second_id = (
        log.create(
            create_df(spark, [(*qualified_name, None)], NEW_QUERY_SCHEMA),
            "me",
            "namesake",
        )
        .first()
        .query_id
    )
    with pytest.raises(AmbiguousQueryName) as exc_info:
        find_query(log.read(spark), *qualified_name)
    assert_rows(exc_info.value.candidates, [(first_id,), (second_id,)])

    log.delete(saved_df, "me", "gone")
    assert find_query(log.read(spark), *qualified_name) == (second_id, None)
    assert "SELECT" not in read_stored_text(tmp_path)


def test_copied_queries_get_new_ids_despite_name_collisions(spark, data_dir):
    source_queries = listed(data_dir, "region_name = 'west-2' AND sql_text IS NOT NULL")
    name_counts = Counter(
        query[1:3]
        for query in source_queries + listed(data_dir, "region_name = 'north-1'")
    )
    created_df = saved_sql.saved_query_create(spark, data_dir)
    assert_rows(
        created_df.drop("new_query_id"),
        [(*query, 1, name_counts[query[1:3]]) for query in source_queries],
    )
    new_ids = {str(uuid.UUID(row.new_query_id)) for row in created_df.collect()}
    assert len(
        new_ids
        - {change["query_id"] for change in read_rows(data_dir, "saved_query_log")}
    ) == len(source_queries)
    assert new_ids == {row.new_query_id for row in created_df.collect()}


def test_rename_preserves_version_history_and_is_idempotent(spark, odd_dir, tmp_path):
    saved_count = saved_sql.saved_query_save(spark, odd_dir, str(tmp_path)).count()
    assert saved_sql.saved_query_save(spark, odd_dir, str(tmp_path)).isEmpty()
    log_df = QueryLog(str(tmp_path)).read(spark)
    assert log_df.count() == len(read_rows(odd_dir, "saved_query_log")) + saved_count
    assert (
        "raw.user_activity raw.user_activity,raw.user_logs"
        in find_query(log_df, "p", "north-1", "reader")[1]
    )


def test_delete_leaves_single_tombstone_and_is_idempotent(spark, odd_dir, tmp_path):
    saved_sql.saved_query_delete(spark, odd_dir, str(tmp_path))
    text_after_first_run = read_stored_text(tmp_path)
    assert "SELECT * FROM m.x'" not in text_after_first_run
    rerun_df = saved_sql.saved_query_delete(spark, odd_dir, str(tmp_path))
    assert_rows(
        rerun_df.select("query_id", "outcome"), [("x", "ambiguous"), ("y", "ambiguous")]
    )
    assert read_stored_text(tmp_path) == text_after_first_run
    tombstone_df = QueryLog(str(tmp_path)).read(spark).where("query_id = 'alone'")
    assert_rows(tombstone_df.select("change_type", "sql_text"), [("delete", None)])


def test_executes_report_by_name(spark, data_dir):
    ((*_, sql_text),) = listed(
        data_dir, "region_name = 'north-1' AND display_name = 'people by name'"
    )
    assert_rows(
        saved_sql.saved_query_execute(spark, data_dir),
        expected_report_rows(data_dir, sql_text),
    )


@pytest.mark.parametrize("name", ["no such name", "", "command", "columns"])
def test_unrunnable_report_is_logged_and_returns_no_rows(spark, odd_dir, caplog, name):
    assert saved_sql.saved_query_execute(spark, odd_dir, display_name=name).isEmpty()
    assert f"{name!r} was not run" in caplog.text


def test_runs_all_reports_despite_individual_failures(spark, data_dir, tmp_path):
    expected = []
    for query_id, _, name, sql_text in listed(
        data_dir, "project_name = 'shared-reports' AND region_name = 'north-1'"
    ):
        rows = expected_report_rows(data_dir, sql_text)
        expected += [
            (query_id, name, "ok", i, i // 10, *row) for i, row in enumerate(rows or [])
        ]
        if not rows:
            expected.append(
                (
                    query_id,
                    name,
                    "failed" if rows is None else "empty",
                    None,
                    None,
                    None,
                    None,
                )
            )
    assert_rows(
        saved_sql.saved_query_run_all_paged(spark, data_dir, str(tmp_path)), expected
    )
    for run in VersionedTable(f"{tmp_path}/runs").read(spark).collect():
        assert (
            run.error
            if run.status == "failed"
            else ResultStore(str(tmp_path)).open(spark, run.result_id)
        )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT 1 / (id - 3) AS total FROM range(5)",
        "WITH t AS (SELECT 1 AS total) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM t",
        "SELECT 1 AS total; SELECT 2 AS total",
    ],
)
def test_report_fails_on_runtime_error_or_disallowed_sql(spark, tmp_path, text):
    query = ("id", "name", text.format(folder=tmp_path / "written"))
    queries_df = create_df(
        spark, [query], "query_id string, display_name string, sql_text string"
    )
    runs_df = run_reports(
        queries_df, {}, ResultStore(str(tmp_path)), [F.col("total")], [F.col("total")]
    )
    assert runs_df.first().status == "failed" and not (tmp_path / "written").exists()


def test_ambiguous_name_error_reports_all_matching_ids(spark, tmp_path):
    log = QueryLog(str(tmp_path))
    created_df = log.create(
        create_df(spark, 150 * [("p", "r", "daily", None)], NEW_QUERY_SCHEMA),
        "me",
        "new",
    )
    with pytest.raises(AmbiguousQueryName, match="150 saved queries") as exc_info:
        find_query(log.read(spark), "p", "r", "daily")
    candidates_path = re.search(r"all ids are in (\S+),", str(exc_info.value))[1]
    assert_rows(
        spark.read.parquet(candidates_path),
        collect_tuples(created_df.select("query_id")),
    )


def test_delete_fails_while_files_from_previous_run_contain_query_text(
    spark, odd_dir, tmp_path
):
    for name in ("scratch", "daily"):
        QueryLog(str(tmp_path)).create(
            create_df(spark, [("p", "r", name, f"SELECT '{name}'")], NEW_QUERY_SCHEMA),
            "me",
            "new",
        )
    for _ in range(2):
        with pytest.raises(PurgeIncomplete) as exc_info:
            saved_sql.saved_query_delete(spark, odd_dir, str(tmp_path))
    (unpurged_dir,) = exc_info.value.folders
    shutil.rmtree(unpurged_dir)
    assert saved_sql.saved_query_delete(spark, odd_dir, str(tmp_path)).isEmpty()
    assert "SELECT 'scratch'" not in read_stored_text(tmp_path)
    assert (
        find_query(QueryLog(str(tmp_path)).read(spark), "p", "r", "daily")[1]
        == "SELECT 'daily'"
    )
