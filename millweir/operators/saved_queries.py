"""Saved SQL queries, stored as a change log.

Each change is a full snapshot of its query. A query is *live* unless the log has a ``delete`` for it,
its *state* is its change with the highest ``change_id``, and it is *listed* if it is live and
labelled as SQL. Display names are not necessarily unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join
from millweir.operators.ordering import with_window_columns
from millweir.sources.datasets import SCHEMAS
from millweir.sources.scratch import resolve_output_folder, materialize, write_table
from millweir.sources.tables import VersionedTable, as_struct_type

# Label key and value that identify an asset as a saved SQL query.
ASSET_TYPE_LABEL = "single-file-asset-type"
SQL_ASSET = "sql"

NAMESPACE = ("project_name", "region_name")
FULL_NAME = (*NAMESPACE, "display_name")
_MAX_IDS_IN_ERROR = 20


class UnknownQueryName(LookupError):
    """No listed query has this display name."""


class AmbiguousQueryName(LookupError):
    """Multiple listed queries share this display name. The stored ``candidates`` table contains all their ids."""

    def __init__(self, message: str, candidates: DataFrame):
        super().__init__(message)
        self.candidates = candidates


def asset_type() -> Column:
    """Return the asset type from a change's ``labels``, or null if absent."""
    return F.try_element_at("labels", F.lit(ASSET_TYPE_LABEL))


def get_query_states(
    log_df: DataFrame, columns: Sequence[str], count_versions: bool = False
) -> DataFrame:
    """Return each query's ``deleted`` flag and its latest ``change_id``, ``asset_type`` and ``columns``.

    If ``count_versions`` is set, also adds ``versions``, the number of distinct changes.
    """
    state = F.struct("change_id", asset_type().alias("asset_type"), *columns)
    version_aggs = (
        [F.count_distinct("change_id").alias("versions")] if count_versions else []
    )
    states_df = log_df.groupBy("query_id").agg(
        F.bool_or(F.col("change_type") == "delete").alias("deleted"),
        F.max_by(state, "change_id").alias("_state"),
        *version_aggs,
    )
    return states_df.select("*", "_state.*").drop("_state")


def list_queries(
    log_df: DataFrame, columns: Sequence[str], count_versions: bool = False
) -> DataFrame:
    """Return the current state of each listed query. See :func:`get_query_states`."""
    states_df = get_query_states(log_df, columns, count_versions)
    is_listed = ~F.col("deleted") & (F.col("asset_type") == SQL_ASSET)
    return states_df.where(is_listed).drop("deleted", "asset_type", "change_id")


def list_queries_where(
    log_df: DataFrame,
    condition: Column,
    columns: Sequence[str],
    count_versions: bool = False,
) -> DataFrame:
    """Return the listed queries whose state matches ``condition``, which may only reference ``columns``.

    Only queries with at least one matching change are aggregated, to avoid shuffling the whole log.
    """
    candidate_ids_df = log_df.where(condition).select("query_id").distinct()
    return list_queries(
        lookup_join(log_df, candidate_ids_df, ["query_id"], "semi"),
        columns,
        count_versions,
    ).where(condition)


def in_namespace(project: str, region: str) -> Column:
    """Return whether a change or state belongs to the given project and region."""
    return (F.col("project_name") == project) & (F.col("region_name") == region)


def group_ids_by_name(log_df: DataFrame) -> DataFrame:
    """Return the sorted ``query_ids`` of listed queries for each project, region and display name."""
    return (
        list_queries(log_df, FULL_NAME)
        .groupBy(*FULL_NAME)
        .agg(
            F.sort_array(F.collect_list("query_id")).alias("query_ids"),
            F.count("*").alias("query_count"),
        )
    )


def resolve_names(log_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``status`` and a ``candidates`` count to ``names_df``, plus the query id and SQL for unique matches."""
    per_name_df = (
        list_queries(log_df, [*FULL_NAME, "sql_text"])
        .groupBy(*FULL_NAME)
        .agg(
            F.count("*").alias("candidates"),
            F.min(F.struct("query_id", "sql_text")).alias("query"),
        )
    )
    match_count = F.coalesce("candidates", F.lit(0))
    unique_match = F.when(match_count == 1, F.col("query"))
    return names_df.join(per_name_df, list(FULL_NAME), "left").select(
        *names_df.columns,
        F.when(match_count == 0, "not found")
        .when(match_count == 1, "ok")
        .otherwise("ambiguous")
        .alias("status"),
        match_count.alias("candidates"),
        unique_match["query_id"].alias("query_id"),
        unique_match["sql_text"].alias("sql_text"),
    )


def find_query(
    log_df: DataFrame,
    project: str,
    region: str,
    display_name: str,
    query_id: str | None = None,
) -> tuple[str, str | None]:
    """Return the id and current SQL of the listed query with this name. ``query_id`` disambiguates duplicates."""
    condition = in_namespace(project, region) & (F.col("display_name") == display_name)
    if query_id is not None:
        condition &= F.col("query_id") == query_id
    matches_df = list_queries_where(log_df, condition, [*FULL_NAME, "sql_text"])
    rows = matches_df.select("query_id", "sql_text").take(2)
    query_label = f"{display_name!r} in {project}/{region}"
    if not rows:
        raise UnknownQueryName(f"no saved query is named {query_label}")
    if len(rows) > 1:
        path = resolve_output_folder(log_df.sparkSession, None, "candidates")
        candidates_df = write_table(matches_df.select("query_id"), path)
        first_ids = ", ".join(
            row.query_id
            for row in candidates_df.orderBy("query_id").take(_MAX_IDS_IN_ERROR)
        )
        count = candidates_df.count()
        message = f"{count} saved queries are named {query_label}; all ids are in {path}, and they begin: {first_ids}"
        raise AmbiguousQueryName(message, candidates_df)
    return rows[0].query_id, rows[0].sql_text


def build_version_history(log_df: DataFrame) -> DataFrame:
    """Return the numbered versions of every live query, each valid until the next one starts (SCD Type 2)."""
    deleted_ids_df = (
        log_df.where(F.col("change_type") == "delete").select("query_id").distinct()
    )
    valid_from = F.col("changed_ts").alias("valid_from")
    changes_df = log_df.select(
        "query_id", "change_id", valid_from, "display_name", "sql_text", "author"
    )
    versions_df = with_window_columns(
        lookup_join(changes_df, deleted_ids_df, ["query_id"], "anti").distinct(),
        ["query_id"],
        ["change_id"],
        sums={"version": F.lit(1)},
        previous={"previous_text": F.col("sql_text")},
        following={"valid_to": F.col("valid_from")},
    )
    text_changed = (F.col("version") == 1) | ~F.col("sql_text").eqNullSafe(
        F.col("previous_text")
    )
    return versions_df.select(
        "query_id",
        F.col("version").cast("int"),
        "change_id",
        "valid_from",
        "valid_to",
        "display_name",
        "sql_text",
        "author",
        text_changed.alias("text_changed"),
    )


class QueryLog:
    """A persistent change log with bulk operations that each take one row per query."""

    def __init__(self, path: str):
        self._table = VersionedTable(path)

    def start_from(self, changes_df: DataFrame) -> QueryLog:
        """Seed this log with another log's changes, unless it already exists."""
        if not self._table.exists(changes_df.sparkSession):
            self._table.append(changes_df)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot of all changes currently in the log."""
        return self._table.read(spark, SCHEMAS["saved_query_log"])

    def create(self, queries_df: DataFrame, author: str, message: str) -> DataFrame:
        """Create a query from each row's full name and ``sql_text``, even if the name already exists.

        Returns the rows with their new ``query_id``.
        """
        created_df = materialize(queries_df.withColumn("query_id", F.uuid()))
        labels = F.create_map(F.lit(ASSET_TYPE_LABEL), F.lit(SQL_ASSET))
        self._append(created_df.withColumn("labels", labels), "create", author, message)
        return created_df

    def save(self, updates_df: DataFrame, author: str, message: str) -> DataFrame:
        """Update the ``sql_text`` of each listed ``query_id``, preserving the rest of its state.

        Returns the new states with their ``version``.
        """
        log_df = lookup_join(
            self.read(updates_df.sparkSession),
            updates_df.select("query_id"),
            ["query_id"],
            "semi",
        )
        states_df = list_queries(log_df, [*FULL_NAME, "labels"], count_versions=True)
        changes_df = states_df.join(
            updates_df.select("query_id", "sql_text"), "query_id"
        )
        saved_df = materialize(
            changes_df.withColumn("version", (F.col("versions") + 1).cast("int")).drop(
                "versions"
            )
        )
        self._append(saved_df, "save", author, message)
        return saved_df.withColumns(
            {"author": F.lit(author), "commit_message": F.lit(message)}
        )

    def delete(self, queries_df: DataFrame, author: str, message: str) -> None:
        """Replace the entire history of each ``query_id`` with a single ``delete`` tombstone with no content.

        ``queries_df`` must also contain the project and region. The library never removes files from earlier
        runs. If those files still contain versions purged by this or any earlier deletion, the deletion takes
        effect but then raises :class:`~millweir.sources.tables.PurgeIncomplete`, listing the folders that
        their owner must remove.
        """
        spark = queries_df.sparkSession
        has_content = F.col("change_type") != "delete"

        def find_purged_changes(changes_df: DataFrame) -> DataFrame:
            retained_ids_df = (
                self.read(spark).where(has_content).select("query_id").distinct()
            )
            return lookup_join(
                changes_df.where(has_content), retained_ids_df, ["query_id"], "anti"
            )

        if not queries_df.isEmpty():
            retained_df = lookup_join(
                self.read(spark), queries_df.select("query_id"), ["query_id"], "anti"
            )
            tombstones_df = self._as_changes(
                queries_df.select("query_id", *NAMESPACE), "delete", author, message
            )
            self._table.replace(retained_df.unionByName(tombstones_df))
        self._table.finish_purge(spark, find_purged_changes)

    def _append(
        self, states_df: DataFrame, change_type: str, author: str, message: str
    ) -> None:
        self._table.append(self._as_changes(states_df, change_type, author, message))

    def _as_changes(
        self, states_df: DataFrame, change_type: str, author: str, message: str
    ) -> DataFrame:
        """Convert query states to change log rows.

        New ids exceed all existing ones but aren't consecutive, so tasks don't need to coordinate.
        """
        max_change_id = (
            self.read(states_df.sparkSession).agg(F.max("change_id")).scalar()
        )
        exprs = {
            **{name: F.col(name) for name in states_df.columns},
            "change_id": F.coalesce(max_change_id, F.lit(0))
            + 1
            + F.monotonically_increasing_id(),
            "changed_ts": F.current_timestamp(),
            "change_type": F.lit(change_type),
            "author": F.lit(author),
            "commit_message": F.lit(message),
        }
        schema = as_struct_type(SCHEMAS["saved_query_log"])
        return states_df.select(
            *(
                exprs.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
                for c in schema
            )
        )
