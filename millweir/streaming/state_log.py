"""Streaming state persisted across micro-batches in a periodically compacted table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.sources.tables import Schema, VersionedTable, with_batch_id

# Spark lists up to 32 directories on the driver and launches a listing job above that.
BATCHES_BETWEEN_COMPACTIONS = 30


class StateLog:
    """A log of rows tagged with their ``batch_id``. Each batch is appended at most once.

    A job reads its state in every batch, so the log must not accumulate thousands of small directories.
    Small writes are compacted periodically, retaining only the rows returned by ``keep``. If ``sorted_by``
    is set, compacted rows are sorted by that column to enable data skipping for selective reads.
    """

    def __init__(
        self,
        path: str,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        sorted_by: str | None = None,
    ):
        self._table = VersionedTable(path)
        self._keep = keep
        self._sorted_by = sorted_by

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read all columns, or those in ``schema`` plus ``batch_id``. With a schema, an unwritten log reads as empty."""
        return self._table.read(
            spark, None if schema is None else with_batch_id(schema)
        )

    def last_batch(self, spark: SparkSession) -> int | None:
        """Return the ID of the latest appended batch."""
        return self._table.last_batch(spark)

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. If it is already committed, ``rows`` is not evaluated."""
        spark = rows.sparkSession
        if self._table.has_batch(spark, batch_id):
            return
        if self._table.most_appends(spark) >= BATCHES_BETWEEN_COMPACTIONS:
            # ``rows`` may read the directories being compacted, so they are retained until the next compaction.
            self._table.remove_superseded(spark)
            self._table.merge_small_writes(spark, self._compacted)
        self._table.append(
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return (
            self._keep(rows).orderBy(self._sorted_by)
            if self._sorted_by
            else self._keep(rows)
        )
