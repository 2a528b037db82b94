"""Run saved queries and store their results for pagination."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession

from millweir.functions.arrays import literal_dataframe
from millweir.operators.paging import ResultStore
from millweir.operators.saved_queries import find_query
from millweir.operators.sql_jobs import run_read_only_query, create_sql_session
from millweir.session import run_concurrently
from millweir.sources.scratch import new_temporary_path
from millweir.sources.tables import BatchTable

QUERY_ERRORS = (PySparkException, Py4JJavaError, ValueError)
RUN_SCHEMA = """
    query_id string, display_name string, status string, result_id string, task_starts array<bigint>, error string"""
_QUERIES_PER_FETCH = 256

Tables = Mapping[str, Callable[[SparkSession], DataFrame]]


def _create_session_with_tables(spark: SparkSession, tables: Tables) -> SparkSession:
    session = create_sql_session(spark)
    for name, read_table in tables.items():
        read_table(session).createTempView(name)
    return session


def _run_sql(session: SparkSession, sql_text: str | None) -> DataFrame:
    if sql_text is None:
        raise ValueError("the saved query has no text")
    return run_read_only_query(session, sql_text)


def execute_saved_query(
    log_df: DataFrame,
    project: str,
    region: str,
    display_name: str,
    tables: Tables,
    query_id: str | None = None,
) -> DataFrame:
    """Return a lazy DataFrame for the named query, resolved against the catalog and ``tables``."""
    _, sql_text = find_query(log_df, project, region, display_name, query_id)
    return _run_sql(_create_session_with_tables(log_df.sparkSession, tables), sql_text)


def run_reports(
    queries_df: DataFrame,
    tables: Tables,
    store: ResultStore,
    columns: Sequence[Column],
    order_by: Sequence[Column],
) -> DataFrame:
    """Run each query and store its ``columns`` sorted by ``order_by``. A failed query doesn't stop the others.

    Returns one row per query: ``ok`` or ``empty`` with a ``result_id``, or ``failed`` with an
    ``error``. Only the query definitions are fetched to the driver for planning, a few hundred at a time.
    """
    session = _create_session_with_tables(queries_df.sparkSession, tables)

    def run_query(query: Row) -> dict:
        outcome = {"query_id": query.query_id, "display_name": query.display_name}
        try:
            result = store.save(
                _run_sql(session, query.sql_text).select(*columns), order_by
            )
        except QUERY_ERRORS as error:
            return outcome | {"status": "failed", "error": str(error)}
        status = "ok" if result.row_count else "empty"
        return outcome | {
            "status": status,
            "result_id": result.result_id,
            "task_starts": result.task_starts,
        }

    spark = queries_df.sparkSession
    query_iter = queries_df.select(
        "query_id", "display_name", "sql_text"
    ).toLocalIterator()
    runs_table = BatchTable(new_temporary_path(spark, "runs"))
    batch_ids = itertools.count()
    while batch := list(itertools.islice(query_iter, _QUERIES_PER_FETCH)):
        outcomes = run_concurrently(
            session, [functools.partial(run_query, query) for query in batch]
        )
        runs_table.append_once(
            literal_dataframe(spark, outcomes, RUN_SCHEMA), next(batch_ids)
        )
    return runs_table.rows(spark, RUN_SCHEMA)
