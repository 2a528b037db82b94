"""A catalog of saved queries, maintained from a change stream that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millweir.operators.saved_queries import FULL_NAME, get_query_states
from millweir.streaming.runner import JobFolders, start_batches
from millweir.streaming.upserts import UpsertTable

DEFAULT_BUCKETS = 16
_STATE_COLUMNS = ("change_id", *FULL_NAME, "asset_type", "sql_text")
_SCHEMA = """
    query_id string, deleted boolean, change_id bigint, project_name string, region_name string,
    display_name string, asset_type string, sql_text string"""


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per query. Deleted queries remain as tombstones so late changes can't restore them."""
    is_deleted = F.bool_or("deleted")
    latest_state = F.when(~is_deleted, F.max_by(F.struct(*_STATE_COLUMNS), "change_id"))
    merged = states.groupBy("query_id").agg(
        is_deleted.alias("deleted"), latest_state.alias("state")
    )
    return merged.select("query_id", "deleted", "state.*")


class QueryCatalog:
    """A hash-partitioned table with one row per query. ``buckets`` must not change for an existing catalog."""

    def __init__(self, folders: JobFolders, buckets: int = DEFAULT_BUCKETS):
        self._folders = folders
        bucket = F.pmod(F.xxhash64("query_id"), F.lit(buckets))
        self._table = UpsertTable(folders.results, _SCHEMA, bucket, _get_latest_states)

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start upserting a stream of change log records into the catalog."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.fold_in(
                get_query_states(batch_df, [*FULL_NAME, "sql_text"]), batch_id
            )

        return start_batches(changes, process_batch, self._folders, every)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current state of every query that hasn't been deleted."""
        return self._table.read(spark).where(~F.col("deleted")).drop("deleted")
