"""Exactly-once upserts of streaming micro-batches into a persisted table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from millweir.operators.layout import cached, estimate_size_bytes
from millweir.sources.tables import Schema, VersionedTable

MAX_REWRITE_BYTES = 1024**3
MAX_UNFOLDED_BATCHES = 64


class UpsertTable:
    """A partitioned table where ``merge_fn`` reduces existing and new rows, which share a schema, to the rows to keep.

    ``partition_expr`` is a low-cardinality integer expression over the key, such as a day or a hash
    bucket. A batch rewrites only the affected partitions. If those exceed ``max_rewrite_bytes``, the
    batch is appended and merged on read instead, which amortizes a later rewrite over many batches.
    """

    def __init__(
        self,
        path: str,
        schema: Schema,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_rewrite_bytes: int = MAX_REWRITE_BYTES,
    ):
        self._table = VersionedTable(path, "partition")
        self._schema = schema
        self._partition = partition_expr
        self._fold = merge_fn
        self._max_rewrite_bytes = max_rewrite_bytes

    def read(
        self, spark: SparkSession, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        df = self._table.read(spark, self._schema, partitions)
        return self._fold(df) if self._table.most_appends(spark, partitions) else df

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that ``rows`` map to."""
        return self.read(rows.sparkSession, self._partitions_of(rows))

    def fold_in(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if it is already committed."""
        spark = rows.sparkSession
        if self._table.has_batch(spark, batch_id):
            return
        # Remove superseded files before the write rather than after, so readers have a full batch to finish.
        self._table.remove_superseded(spark)
        with cached(rows):
            affected_partitions = self._partitions_of(rows)
            existing_df = self._table.read(spark, self._schema, affected_partitions)
            exceeds_rewrite_limit = (
                estimate_size_bytes(existing_df) > self._max_rewrite_bytes
            )
            if (
                exceeds_rewrite_limit
                and self._table.most_appends(spark, affected_partitions)
                < MAX_UNFOLDED_BATCHES
            ):
                self._table.append(self._folded(rows), batch_id)
            else:
                self._table.replace(
                    self._folded(existing_df.unionByName(rows)),
                    affected_partitions,
                    batch_id,
                )

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def _folded(self, rows: DataFrame) -> DataFrame:
        return self._fold(rows).withColumn("partition", self._partition)
