"""Tests that each job matches its SQL specification and handles empty input."""

import functools

import pytest

from millweir.plans.registry import discover_jobs
from millweir.plans.specifications import load_specifications
from millweir.session import session_settings
from tests.support import assert_rows, connect_duckdb, started_together, collect_tuples

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name != "batch_inference_hosted_summaries"
}
SPECIFICATIONS = load_specifications()
ROWS_FOR_EMPTY_INPUT = {
    "name_totals_paged_export": 1,
    "pii_column_profile": 13,
    "pii_detector_quality": 2,
}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "false",
}


def check_against_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(SPECIFICATIONS[name]).to_arrow_table()
    result_df = JOBS[name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_tuples(expected))
    assert len(expected) > 0


class TestAgainstSql:
    @pytest.fixture(
        scope="class",
        params=[
            ("sample_dir", {}),
            ("dirty_sample_dir", {}),
            ("odd_dir", {}),
            ("odd_dir", NON_DEFAULT_SESSION_CONF),
        ],
        ids=["sample", "dirty sample", "odd", "unusual session"],
    )
    @staticmethod
    def checks(spark, request):
        data_fixture, session_conf = request.param
        check = functools.partial(
            check_against_sql, spark, request.getfixturevalue(data_fixture)
        )
        with session_settings(spark, session_conf), started_together(
            check, SPECIFICATIONS
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", SPECIFICATIONS)
    def test_job_matches_sql_specification(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(spark, empty_dir):
        def check_row_count(name):
            assert len(
                JOBS[name](spark, empty_dir).collect()
            ) == ROWS_FOR_EMPTY_INPUT.get(name, 0)

        with started_together(check_row_count, JOBS) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_empty_input(self, checks, name):
        checks[name].result()
