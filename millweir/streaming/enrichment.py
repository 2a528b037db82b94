"""The enrichment job: validate each message, look up its key, and write results and dead letters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millweir.operators.layout import cached
from millweir.operators.messages import accepted, validate_messages, dead_letters
from millweir.session import run_concurrently
from millweir.sources.tables import BatchTable
from millweir.streaming.runner import JobFolders, start_batches

EnrichFn = Callable[[DataFrame, int], DataFrame]


class Lookup(Protocol):
    """A source of enrichment data, keyed by the payload field ``key``."""

    @property
    def key(self) -> str:
        """The payload field used as the lookup key. Messages without it are rejected."""

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        """Initialize the lookup and return its per-batch enrichment function.

        Data that must survive a restart is stored in the ``state`` directory.
        """


@dataclass(frozen=True)
class ValidateOnly:
    """A no-op lookup that passes valid messages through unchanged."""

    key: str

    def open(self, spark: SparkSession, state: str) -> EnrichFn:
        return lambda events, batch_id: events


@dataclass(frozen=True)
class MessageRouter:
    """Routes each message in a batch to either the results table or the dead-letter table.

    Result rows include the full ``payload``, plus columns for the key and the payload fields in ``members``.
    If ``keep_payloads`` is false, those columns are the only payload data written to either table.
    """

    key: str
    folders: JobFolders
    members: Sequence[str] = ()
    keep_payloads: bool = True

    def route(
        self,
        messages: DataFrame,
        batch_id: int,
        enrich: EnrichFn,
        is_signal: Column | None = None,
    ) -> None:
        """Validate, enrich and write a batch. Validation runs first to avoid lookups for invalid messages.

        Rows matching ``is_signal`` are control records. They are never rejected, and ``enrich`` must filter them out.
        """
        drop_cols = () if self.keep_payloads else ("payload", "message")
        results_table = BatchTable(self.folders.results)
        dead_letter_table = BatchTable(self.folders.dead_letters)
        validated = validate_messages(messages, self.key, self.members)
        if is_signal is not None:
            validated = validated.withColumn(
                "reason", F.when(is_signal, None).otherwise(F.col("reason"))
            )
        with cached(validated):
            writes = [
                lambda: dead_letter_table.append_once(
                    dead_letters(validated).drop(*drop_cols), batch_id
                ),
                lambda: results_table.append_once(
                    enrich(accepted(validated), batch_id).drop(*drop_cols), batch_id
                ),
            ]
            # Run sequentially so the dead-letter write populates the cache before the lookup starts.
            run_concurrently(messages.sparkSession, writes, at_once=1)


def start_enrichment(
    messages: DataFrame,
    lookup: Lookup,
    folders: JobFolders,
    members: Sequence[str] = (),
    *,
    keep_payloads: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Start enriching a stream of queue messages from a lookup. See :class:`MessageRouter` for the outputs."""
    enrich = lookup.open(messages.sparkSession, folders.state)
    router = MessageRouter(lookup.key, folders, members, keep_payloads)
    return start_batches(
        messages,
        lambda batch_df, batch_id: router.route(batch_df, batch_id, enrich),
        folders,
        every,
    )
