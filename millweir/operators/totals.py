"""Ranked totals per key, computed in a single pass or updated incrementally."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.constants import is_in
from millweir.operators.paging import ResultStore, StoredResult
from millweir.sources import files


def ranking_order(total: str, key: str) -> list[Column]:
    """Sort by total descending, then by key, with nulls last. The key breaks ties so pagination is deterministic."""
    return [F.desc_nulls_last(total), F.asc_nulls_last(key)]


@dataclass(frozen=True)
class RunningTotals:
    """Incremental sum of ``value`` per ``key``, published as a new sorted result after every batch.

    A merge reads only the previous result and the new batch, never earlier input rows. Published results are
    immutable, so readers can keep paginating them. Totals with a different ``name`` can share a store.
    """

    store: ResultStore
    key: str
    value: str
    total: str
    name: str = "all"

    def merge(self, batch: DataFrame, batch_name: str) -> StoredResult:
        """Merge a batch into the totals and return the result it produced. Idempotent per ``batch_name``."""
        spark = batch.sparkSession
        state = self._ledger(batch.sparkSession)
        if batch_name not in state["batches"]:
            state["batches"][batch_name] = state["result"] = self._fold(
                batch, state["result"]
            )
            self._record(spark, state)
        return self.store.open(spark, state["batches"][batch_name])

    def catch_up(
        self,
        table: DataFrame,
        partition_filters: Mapping[str, Column],
        start: RunningTotals | None = None,
    ) -> StoredResult:
        """Refresh the totals over the partitions of a file-based table given by named, disjoint ``partition_filters``.

        The state tracks the processed files per partition, so only new data is read. If a processed file was modified
        or deleted, the totals are fully recomputed. The first call resumes from the state of ``start``, if given.
        """
        spark, state = table.sparkSession, self._ledger(table.sparkSession)
        if state["result"] is None and start is not None:
            state = start._ledger(spark)
        modified_ms = F.unix_millis("_metadata.file_modification_time")
        file_signature = F.concat_ws(
            " ", "_metadata.file_path", "_metadata.file_size", modified_ms
        )
        current_files = {
            row[0] for row in table.select(file_signature).distinct().collect()
        }
        if any(
            partition not in partition_filters
            or not current_files.issuperset(processed)
            for partition, processed in state["files"].items()
        ):
            state = _empty_state()

        new_files = {
            partition: current_files.difference(state["files"].get(partition, ()))
            for partition in partition_filters
        }
        if state["result"] is None or any(new_files.values()):
            is_new = F.array(
                *(
                    is_in(file_signature, new_files[partition]) & predicate
                    for partition, predicate in partition_filters.items()
                )
            )
            batch = table.where(
                is_in(file_signature, set().union(*new_files.values()))
                & F.array_contains(is_new, True)
            )
            state |= {
                "result": self._fold(batch, state["result"]),
                "files": dict.fromkeys(partition_filters, sorted(current_files)),
            }
            self._record(spark, state)
        return self.store.open(spark, state["result"])

    def _fold(self, batch: DataFrame, previous_result_id: str | None) -> str:
        amounts = batch.select(self.key, F.col(self.value).alias(self.total))
        if previous_result_id is not None:
            amounts = amounts.unionByName(
                self.store.open(batch.sparkSession, previous_result_id)
                .rows()
                .drop("row_pos")
            )
        totals = amounts.groupBy(self.key).agg(F.sum(self.total).alias(self.total))
        return self.store.save(totals, ranking_order(self.total, self.key)).result_id

    @property
    def _ledger_folder(self) -> str:
        return f"{self.store.folder}/_ledger_{self.total}_by_{self.key}_{self.name}"

    def _ledger(self, spark: SparkSession) -> dict:
        return files.read_last_json(spark, self._ledger_folder) or _empty_state()

    def _record(self, spark: SparkSession, state: dict) -> None:
        version = len(files.list_folder(spark, self._ledger_folder))
        files.write_json(spark, f"{self._ledger_folder}/{version:012d}.json", state)


def _empty_state() -> dict:
    return {"result": None, "batches": {}, "files": {}}
