"""Replay messages from the dead-letter table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from millweir.operators.joins import lookup_join
from millweir.operators.messages import DEAD_LETTER_SCHEMA, recover_events
from millweir.sources.scratch import materialize
from millweir.sources.tables import VersionedTable


def replay_dead_letters(
    incoming_df: DataFrame,
    dead_letter_table: VersionedTable,
    results_table: VersionedTable,
    enrich: Callable[[DataFrame], DataFrame],
    key: str,
    misspellings: Sequence[str],
    fields: Sequence[str] = (),
) -> None:
    """Append recoverable events to ``results_table`` and keep the other messages in ``dead_letter_table``.

    Replays the stored dead letters plus any in ``incoming_df`` that aren't stored yet. Results are written
    first and skip existing message ids, so a replay is idempotent and can be rerun after any interruption.
    """
    spark = incoming_df.sparkSession

    def exclude_recovered(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            results_table.read(spark, "message_id bigint").distinct(),
            ["message_id"],
            "anti",
        )

    existing_df = dead_letter_table.read(spark, DEAD_LETTER_SCHEMA)
    new_df = materialize(
        lookup_join(
            incoming_df,
            existing_df.select("message_id").distinct(),
            ["message_id"],
            "anti",
        )
    )
    rejected_df = existing_df.unionByName(new_df)
    results_table.append(
        enrich(
            exclude_recovered(recover_events(rejected_df, key, misspellings, fields))
        )
    )
    dead_letter_table.replace(exclude_recovered(rejected_df))
