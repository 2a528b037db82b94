"""Ingestion of an at-least-once stream into a deduplicated table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millweir.functions.times import HOUR, period_number
from millweir.sources.tables import BatchTable
from millweir.streaming.runner import JobFolders, start_batches
from millweir.streaming.upserts import UpsertTable


def start_ingestion(
    stream: DataFrame,
    key: str,
    time_col: str,
    folders: JobFolders,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    period_s: int = HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` and append each ``key`` once, no matter how late a row or its duplicates arrive.

    A watermark would drop late rows or miss late duplicates, and a state store without one grows
    unbounded. Ingested keys are therefore tracked in a table partitioned by period of ``time_col``.
    Duplicates share a timestamp, so a batch reads only the partitions its rows fall in.
    ``transform`` must preserve both the ``key`` and ``time_col`` columns.
    """
    results_table = BatchTable(folders.results)
    key_schema = stream.select(key, time_col).schema
    seen_keys = UpsertTable(
        f"{folders.state}/keys",
        key_schema,
        period_number(time_col, period_s),
        max_rewrite_bytes=0,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = batch_df.distinct()
        if batch_id > 0:
            seen_keys.fold_in(
                results_table.read_batch(
                    batch_df.sparkSession, key_schema, batch_id - 1
                ),
                batch_id - 1,
            )
            new_rows = new_rows.join(
                seen_keys.read_partitions_of(batch_df), key, "anti"
            )
        results_table.append_once(transform(new_rows), batch_id)

    return start_batches(stream, process_batch, folders, every)
