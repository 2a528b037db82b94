"""Jobs that list, load, modify and run saved SQL queries. Jobs that modify the log use a copy at ``output``."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators import saved_queries
from millweir.operators.joins import lookup_join
from millweir.operators.paging import DEFAULT_PAGE_SIZE, ResultStore, page_number
from millweir.operators.query_lineage import find_upstream_queries, replace_table_name
from millweir.operators.reports import (
    QUERY_ERRORS,
    Tables,
    execute_saved_query,
    run_reports,
)
from millweir.operators.saved_queries import (
    FULL_NAME,
    NAMESPACE,
    QueryLog,
    in_namespace,
    list_queries,
    list_queries_where,
)
from millweir.operators.totals import ranking_order
from millweir.sources.datasets import read_table, stream_table
from millweir.sources.scratch import resolve_output_folder, materialize
from millweir.sources.tables import VersionedTable, create_empty_df
from millweir.streaming.catalog import QueryCatalog
from millweir.streaming.runner import JobFolders

logger = logging.getLogger(__name__)

REPORT_PROJECT = "shared-reports"
REPORT_REGION = "north-1"
REPORT_TABLES = ("birth_names", "forum_questions", "model_calls")
REPORT_SCHEMA = "label string, total bigint"
TOOL_AUTHOR = "migration@tools.example"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_query_log")


def _init_query_log_copy(
    spark: SparkSession, data_dir: str, output: str | None
) -> QueryLog:
    return QueryLog(resolve_output_folder(spark, output, "query_log")).start_from(
        _log(spark, data_dir)
    )


def _get_report_tables(data_dir: str) -> Tables:
    return {
        name: functools.partial(read_table, data_dir=data_dir, name=name)
        for name in REPORT_TABLES
    }


def _report_columns() -> list[Column]:
    return [
        F.col("label").cast("string").alias("label"),
        F.col("total").cast("bigint").alias("total"),
    ]


def saved_query_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved SQL queries of every project and region, with their ids grouped by display name."""
    return saved_queries.group_ids_by_name(_log(spark, data_dir))


def saved_query_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every display name in the log to its current SQL, or report why it can't be resolved."""
    log_df = _log(spark, data_dir)
    return saved_queries.resolve_names(
        log_df, log_df.select(*FULL_NAME).dropna().distinct()
    )


def saved_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numbered version history of every active query for point-in-time lookups."""
    return saved_queries.build_version_history(_log(spark, data_dir))


def saved_query_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's direct and transitive dependencies, for review before running or modifying it."""
    return find_upstream_queries(
        list_queries(_log(spark, data_dir), [*NAMESPACE, "sql_text"])
    )


def stream_saved_query_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of active queries from the change log, handling out-of-order changes."""
    catalog = QueryCatalog(
        JobFolders.under(resolve_output_folder(spark, output, "query_catalog"))
    )
    catalog.start(stream_table(spark, data_dir, "saved_query_log")).awaitTermination()
    return catalog.read(spark)


def saved_query_execute(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = REPORT_PROJECT,
    region: str = REPORT_REGION,
    display_name: str = "people by name",
) -> DataFrame:
    """Run a saved report by name. If the name is unknown or ambiguous, or the query fails, log the error and return no rows."""
    report_table = VersionedTable(resolve_output_folder(spark, output, "report"))
    try:
        result = execute_saved_query(
            _log(spark, data_dir),
            project,
            region,
            display_name,
            _get_report_tables(data_dir),
        )
        report_table.replace(result.select(_report_columns()))
    except (LookupError, *QUERY_ERRORS) as error:
        logger.error("the saved query %r was not run: %s", display_name, error)
        return create_empty_df(spark, REPORT_SCHEMA)
    return report_table.read(spark)


def saved_query_run_all_paged(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    project: str = REPORT_PROJECT,
    region: str = REPORT_REGION,
) -> DataFrame:
    """Run all reports in a project and store the results for pagination.

    Returns each report's rows, or one placeholder row for a report that has none.
    The table ``<output>/runs`` records each report's result id or error.
    """
    store = ResultStore(resolve_output_folder(spark, output, "reports"))
    queries = list_queries_where(
        _log(spark, data_dir), in_namespace(project, region), [*FULL_NAME, "sql_text"]
    )
    runs = run_reports(
        queries,
        _get_report_tables(data_dir),
        store,
        _report_columns(),
        ranking_order("total", "label"),
    )
    VersionedTable(f"{store.folder}/runs").append(runs)

    result_rows = store.rows_of(runs.where(F.col("status") == "ok"), REPORT_SCHEMA)
    reports = result_rows.unionByName(
        runs.where(F.col("status") != "ok"), allowMissingColumns=True
    )
    page_no = page_number(DEFAULT_PAGE_SIZE).alias("page_no")
    return reports.select(
        "query_id", "display_name", "status", "row_pos", page_no, "label", "total"
    )


def saved_query_create(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_region: str = "west-2",
    to_region: str = REPORT_REGION,
) -> DataFrame:
    """Copy one region's queries to another with new ids; ``name_count`` shows any resulting name collisions."""
    query_log = _init_query_log_copy(spark, data_dir, output)
    source_queries = list_queries(
        query_log.read(spark), [*FULL_NAME, "sql_text"]
    ).where(F.col("region_name") == from_region)
    copies = source_queries.dropna(subset="sql_text").withColumnRenamed(
        "query_id", "source_query_id"
    )
    created_queries = query_log.create(
        copies.withColumn("region_name", F.lit(to_region)),
        TOOL_AUTHOR,
        f"copy from {from_region}",
    )

    # Wrap the join key in an array to make the join null-safe.
    full_name = F.array(*FULL_NAME).alias("full_name")
    name_counts = (
        list_queries(query_log.read(spark), FULL_NAME)
        .groupBy(full_name)
        .agg(F.count("*").alias("name_count"))
    )
    return lookup_join(
        created_queries.select("*", full_name), name_counts, ["full_name"]
    ).select(
        "source_query_id",
        F.col("query_id").alias("new_query_id"),
        "project_name",
        "display_name",
        "sql_text",
        F.lit(1).alias("version"),
        "name_count",
    )


def saved_query_save(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    old_table: str = "raw.user_log",
    new_table: str = "raw.user_activity",
) -> DataFrame:
    """Save and return a new version of every active query that references a renamed table."""
    query_log = _init_query_log_copy(spark, data_dir, output)
    updated_sql = replace_table_name("sql_text", old_table, new_table)
    affected_queries = list_queries(query_log.read(spark), ["sql_text"]).where(
        updated_sql != F.col("sql_text")
    )
    saved_versions = query_log.save(
        affected_queries.withColumn("sql_text", updated_sql),
        TOOL_AUTHOR,
        "rename table",
    )
    return saved_versions.select(
        "query_id", "version", "display_name", "sql_text", "author", "commit_message"
    )


def saved_query_delete(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    display_name: str = "scratch",
) -> DataFrame:
    """Delete the named query and its version history in each project and region where the name is unique."""
    query_log = _init_query_log_copy(spark, data_dir, output)
    matches = materialize(
        list_queries_where(
            query_log.read(spark),
            F.col("display_name") == display_name,
            FULL_NAME,
            count_versions=True,
        )
    )
    matches_with_counts = lookup_join(
        matches, matches.groupBy(*NAMESPACE).count(), NAMESPACE
    )
    is_unique = F.col("count") == 1
    query_log.delete(
        matches_with_counts.where(is_unique), TOOL_AUTHOR, f"delete {display_name}"
    )

    versions = query_log.read(spark).where(F.col("change_type") != "delete")
    remaining_versions = lookup_join(
        versions, matches.select("query_id"), ["query_id"], "semi"
    )
    remaining_counts = remaining_versions.groupBy("query_id").agg(
        F.count_distinct("change_id").alias("remaining")
    )
    return matches_with_counts.join(remaining_counts, "query_id", "left").select(
        "query_id",
        *NAMESPACE,
        F.when(is_unique, "deleted").otherwise("ambiguous").alias("outcome"),
        F.col("versions").alias("versions_before"),
        F.coalesce("remaining", F.lit(0)).alias("versions_after"),
    )
